"""Score raw stays with the additive clinical rule and evaluate it against the recorded labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from wardlens.functions.bands import equal_width_bin, root_band
from wardlens.functions.draws import uniform
from wardlens.functions.risk_rule import (
    POINTS_PER_UNIT,
    age_points,
    risk_probability,
    stay_points,
    impute_age,
)
from wardlens.functions.stays import OUTCOME_NAMES, flag, readmitted
from wardlens.operators import classification
from wardlens.operators.distributions import with_group_aggregate
from wardlens.plans.hospital import RawHospital
from wardlens.sources.scratch import stage

LABEL_SEED = 7
RISK_BINS = 10

# Decision threshold: scores at or above this (probability 0.5) predict a readmission.
THRESHOLD_POINTS = 0


def with_risk(hospital: RawHospital) -> DataFrame:
    """Return every stay with ``age_used``, its score in ``points`` and its ``risk_probability``."""
    stays = hospital.table("admissions").withColumn("points", stay_points())
    stays_with_age = hospital.with_recorded_age(stays).withColumn(
        "age_used", impute_age(col("age"))
    )
    scored = stays_with_age.withColumn(
        "points", col("points") + age_points(col("age_used"))
    )
    return scored.withColumn("risk_probability", risk_probability(col("points")))


def with_simulated_label(hospital: RawHospital, seed: int = LABEL_SEED) -> DataFrame:
    """Extend ``with_risk`` with a reproducible ``drawn_label`` that is 1 with the stay's risk probability."""
    return with_risk(hospital).withColumn(
        "drawn_label", drawn_label(col("risk_probability"), seed)
    )


def drawn_label(probability: Column, seed: int = LABEL_SEED) -> Column:
    """Sample a Bernoulli label that is deterministic per seed and admission_id. A null probability gives 0."""
    return flag(uniform(seed, "admission_id") < probability)


def confusion_matrix(hospital: RawHospital) -> DataFrame:
    return classification.confusion_matrix(
        _compute_confusion_counts(hospital)
    ).withColumnRenamed("count", "stay_count")


def class_report(hospital: RawHospital) -> DataFrame:
    report = classification.classification_report(
        _compute_confusion_counts(hospital), OUTCOME_NAMES
    )
    return report.select(
        "class_name",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
        "accuracy",
    )


def roc_curve(hospital: RawHospital) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as a threshold."""
    threshold = (col("score").cast("decimal(14,0)") / POINTS_PER_UNIT).cast(
        "decimal(14,3)"
    )
    return _compute_roc_points(hospital).select(
        threshold.alias("threshold"), "true_positives", "false_positives", "tpr", "fpr"
    )


def compute_metrics(hospital: RawHospital) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC-AUC in one pass over the stays."""
    summary = _compute_roc_points(hospital).agg(
        *classification.confusion_counts_at_threshold(THRESHOLD_POINTS),
        classification.area_under_curve().alias("roc_auc")
    )
    return classification.unpivot_metrics(
        classification.with_metrics(summary), [], "metric_value"
    )


def compute_calibration(hospital: RawHospital) -> DataFrame:
    """Compare expected and observed readmission rates in ten equal-width probability bins, numbered from 0."""
    risk_bin = equal_width_bin(col("risk_probability"), lit(0), lit(1), RISK_BINS)
    grouped = with_risk(hospital).groupBy(risk_bin.alias("risk_band"))
    return grouped.agg(
        count("*").alias("stay_count"),
        avg("risk_probability").alias("expected_rate"),
        avg(readmitted()).alias("observed_rate"),
    ).orderBy("risk_band")


def observed_to_expected_ratio(hospital: RawHospital) -> DataFrame:
    """Compute the observed-to-expected readmission ratio for each known department.

    Expected counts are scaled to sum to the observed total, so a ``ratio`` of 1 is the hospital average.
    """
    aggregates = (count("*").alias("stay_count"), F.sum(readmitted()).alias("observed"))
    totals = (
        with_risk(hospital)
        .groupBy("department_id")
        .agg(*aggregates, F.sum("risk_probability").alias("risk"))
    )
    known_departments = stage(hospital.departments.join(totals, "department_id"))
    scaled = with_group_aggregate(
        known_departments, [], "scale", try_divide(F.sum("observed"), F.sum("risk"))
    )
    expected = scaled.withColumn("expected", col("risk") * col("scale")).drop(
        "risk", "scale"
    )
    return expected.withColumn("ratio", try_divide("observed", "expected"))


def _compute_confusion_counts(hospital: RawHospital) -> DataFrame:
    predicted = flag(col("points") >= THRESHOLD_POINTS)
    return with_risk(hospital).agg(
        *classification.confusion_counts(readmitted(), predicted)
    )


def _compute_roc_points(hospital: RawHospital) -> DataFrame:
    counts = stage(
        classification.count_labels_by_score(
            with_risk(hospital), col("points"), readmitted()
        )
    )
    return classification.compute_roc_points(counts, root_band(col("score")))
