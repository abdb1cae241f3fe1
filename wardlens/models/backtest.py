"""Yearly walk-forward backtest of whether patient history improves readmission prediction.

Each year is scored by two class-weighted logistic models trained on data available as of 1 January:
stays from earlier years whose readmission window had closed by then. The ``snapshot`` model uses
the nine stay-level features; the ``history`` model adds features from the patient's prior stays.
"""

from collections import Counter
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, floor, greatest, lit, log1p

from wardlens.functions.stays import READMISSION_WINDOW_DAYS
from wardlens.models.evaluation import SCORE_BUCKETS, HIGH_PRECISION_LOGISTIC
from wardlens.models.features import EXAMPLE_KEY, FEATURES
from wardlens.models.scaling import Scaling
from wardlens.models.training import TrainingDataset, with_class_weights
from wardlens.operators import classification
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.parallel import run_concurrently
from wardlens.plans import earlier_stays
from wardlens.plans.hospital import Hospital
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import stage

MODEL_FEATURES = {
    "snapshot": FEATURES,
    "history": (*FEATURES, *earlier_stays.COUNT_FEATURES, "recency"),
}
SCORES_SCHEMA = (
    "admission_id bigint, patient_row_seq bigint, test_year int, label int, "
    "snapshot_probability double, history_probability double"
)


class Backtest:
    """A backtest over examples with history features. ``years`` maps each test year to its training label counts.

    Years whose training data lacks either class, such as the first year, are skipped.
    """

    def __init__(self, hospital: Hospital):
        self.rows = stage(_build_backtest_examples(hospital))
        self.spark = self.rows.sparkSession
        counts = (
            self.rows.groupBy("test_year", "settled_year", "label").count().collect()
        )
        train_counts = {row.test_year: Counter() for row in counts}
        for year, label_counts in train_counts.items():
            for row in counts:
                if row.settled_year < year:
                    label_counts[row.label] += row["count"]
        self.years = {
            year: train_counts[year]
            for year in sorted(train_counts)
            if len(train_counts[year]) == 2
        }

    def scores(self) -> DataFrame:
        """Return each test year's examples with the readmission probabilities from that year's models."""
        scored = run_concurrently(
            self.spark, {year: partial(self._score_year, year) for year in self.years}
        )
        return reduce(
            DataFrame.unionByName,
            scored.values(),
            create_literal_df(self.spark, [], SCORES_SCHEMA),
        )

    def comparison(self, scores: DataFrame) -> DataFrame:
        """Return train/test row counts and exact ``roc_auc`` per year and model. AUC is null for single-class years."""
        group_cols = ["test_year", "model"]
        probabilities = [
            col(f"{model}_probability").alias(model) for model in MODEL_FEATURES
        ]
        unpivoted = scores.unpivot(
            ["test_year", "label"], probabilities, "model", "probability"
        )
        counts = classification.count_labels_by_score(
            unpivoted, col("probability"), col("label"), group_cols
        )
        roc_points = classification.compute_roc_points(
            counts, floor(col("score") * SCORE_BUCKETS), group_cols
        )
        metrics = roc_points.groupBy(*group_cols).agg(
            F.sum(col("positives") + col("negatives")).alias("test_rows"),
            classification.area_under_curve().alias("roc_auc"),
        )
        train_sizes = [
            (year, label_counts.total()) for year, label_counts in self.years.items()
        ]
        train_sizes_df = create_literal_df(
            self.spark, train_sizes, "test_year int, train_rows bigint"
        )
        return (
            metrics.join(train_sizes_df, "test_year")
            .select(*group_cols, "train_rows", "test_rows", "roc_auc")
            .orderBy(*group_cols)
        )

    def _score_year(self, year: int) -> DataFrame:
        train = self.rows.filter(col("settled_year") < year)
        label_counts = self.years[year]
        scaling = Scaling.fit(train, MODEL_FEATURES["history"])
        standardized = scaling.apply(
            repartition_for_parallelism(train, *EXAMPLE_KEY, source=self.rows)
        )
        fit_jobs = {
            name: partial(
                HIGH_PRECISION_LOGISTIC.estimator(label_counts.total()).fit,
                with_class_weights(standardized, label_counts, features),
            )
            for name, features in MODEL_FEATURES.items()
        }
        test = scaling.apply(self.rows.filter(col("test_year") == year))
        for name, model in run_concurrently(self.spark, fit_jobs).items():
            scored = HIGH_PRECISION_LOGISTIC.predict(model, test, MODEL_FEATURES[name])
            test = scored.withColumnRenamed("probability", f"{name}_probability")
        return test.select(
            *EXAMPLE_KEY,
            "test_year",
            "label",
            *(f"{name}_probability" for name in MODEL_FEATURES),
        )


def _build_backtest_examples(hospital: Hospital) -> DataFrame:
    """Build both models' features, with the admission year and the ``settled_year`` in which the label became final."""
    admission_year = F.year("admission_date")
    window_end_year = F.year(date_add("discharge_date", READMISSION_WINDOW_DAYS))
    histories = earlier_stays.with_history_features(
        hospital.stays.select(*earlier_stays.INPUT_COLUMNS)
    ).select(
        "admission_id",
        admission_year.alias("test_year"),
        greatest(admission_year, window_end_year).alias("settled_year"),
        *earlier_stays.HISTORY_FEATURES,
    )
    dataset = TrainingDataset(hospital)
    joined = (
        dataset.encoded(dataset.rows).drop("patient_id").join(histories, "admission_id")
    )
    # Derive the doubles after the join: small integers take less space in the shuffle.
    log_counts = {name: log1p(name) for name in earlier_stays.COUNT_FEATURES}
    recency = coalesce(1 / (1.0 + col("days_since_discharge")), lit(0.0))
    return joined.withColumns(log_counts | {"recency": recency}).drop(
        "days_since_discharge"
    )
