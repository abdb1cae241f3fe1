"""30-day readmissions derived from each patient's admission history.

Dates are used as delivered, so overlapping stays count as readmissions and an open stay is never flagged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit

from wardlens.functions.money import total_or_zero, percent
from wardlens.functions.stays import READMISSION_WINDOW_DAYS, flag, readmitted
from wardlens.operators.classification import confusion_counts
from wardlens.operators.sequences import aggregate_runs, with_next_row
from wardlens.operators.skew import HotKeys

STAY_ORDER = ("admission_date", "admission_id")


def patient_hot_keys(stays: DataFrame) -> HotKeys:
    return HotKeys(stays, "patient_id", spread_by="admission_id")


def days_to_next_stay() -> Column:
    """Return the days from discharge to the ``next`` admission; negative if the stays overlap."""
    return datediff("next.admission_date", "discharge_date")


def with_next_stay(admissions: DataFrame) -> DataFrame:
    """Add the patient's ``next`` stay and the ``gap_days`` until it starts."""
    return with_next_row(
        admissions, STAY_ORDER, patient_hot_keys(admissions)
    ).withColumn("gap_days", days_to_next_stay())


def readmission_flag() -> Column:
    """Return 1 if the next stay starts within the readmission window, else 0."""
    return flag(col("gap_days") <= READMISSION_WINDOW_DAYS)


def derive_readmission_flags(admissions: DataFrame) -> DataFrame:
    """Return each stay's next admission, readmission window end date and derived readmission flag."""
    return with_next_stay(admissions).select(
        "admission_id",
        "patient_id",
        col("next.admission_id").alias("next_admission_id"),
        date_add("discharge_date", READMISSION_WINDOW_DAYS).alias("window_end"),
        "gap_days",
        readmission_flag().alias("history_flag"),
    )


def compute_label_agreement(admissions: DataFrame) -> DataFrame:
    """Compute the confusion matrix of recorded labels against derived readmission flags per department_id."""
    by_department = with_next_stay(admissions).groupBy("department_id")
    return by_department.agg(
        *confusion_counts(readmitted(), readmission_flag()), count("*").alias("stays")
    ).select(
        "department_id",
        col("tp").alias("both_count"),
        col("fn").alias("label_only"),
        col("fp").alias("history_only"),
        col("tn").alias("neither_count"),
        percent(col("tp") + col("tn"), col("stays")).alias("agreement_pct"),
    )


def build_episodes(admissions: DataFrame) -> DataFrame:
    """Return one row per episode: an initial stay and any number of readmissions. Every stay is in exactly one."""
    hot_keys = patient_hot_keys(admissions)
    stays_with_next = with_next_row(admissions, STAY_ORDER, hot_keys)
    stays = stays_with_next.withColumns(
        {"gap_days": days_to_next_stay(), "stay_count": lit(1)}
    )
    aggregations = {
        "discharge_date": F.max,
        "stay_count": F.sum,
        "billing_amount": F.sum,
    }
    return aggregate_runs(
        stays, STAY_ORDER, hot_keys, readmission_flag() == 0, aggregations
    ).select(
        col("admission_id").alias("first_admission_id"),
        "patient_id",
        col("admission_date").alias("start_date"),
        col("discharge_date").alias("end_date"),
        "stay_count",
        total_or_zero("billing_amount").alias("total_billed"),
    )
