"""Evaluate fitted models on held-out stays, and report feature importances and odds ratios."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, floor, lit

from wardlens.functions.stays import OUTCOME_NAMES
from wardlens.models.classifiers import LOGISTIC, Logistic
from wardlens.models.features import FEATURES
from wardlens.models.risk_model import HIGH_RISK_THRESHOLD, RiskModel
from wardlens.models.training import TrainingDataset, label_counts
from wardlens.operators import classification
from wardlens.parallel import run_concurrently
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import scratch_scope, stage

# Reported coefficients need a tight tolerance for full precision. Scoring alone doesn't need the extra iterations.
HIGH_PRECISION_LOGISTIC = Logistic(tolerance=1e-10)

# Maximum number of tasks used to rank one model's scores.
SCORE_BUCKETS = 4096


class ModelComparison:
    """Model metrics on a shared test set, ranked by descending ROC-AUC. Ties for ``best`` go to the earlier model."""

    def __init__(self, models: Mapping[str, RiskModel], test: DataFrame):
        spark = test.sparkSession
        results = run_concurrently(
            spark,
            {name: partial(measure, model, test) for name, model in models.items()},
        )
        ranking = sorted(results, key=lambda name: -(results[name].roc_auc or 0.0))
        self.best = models[ranking[0]]
        self._results = create_literal_df(
            spark,
            [(name, *results[name], name == self.best.name) for name in ranking],
            "model string, tp bigint, fp bigint, fn bigint, tn bigint, roc_auc double, is_best boolean",
        )

    def table(self) -> DataFrame:
        metrics = classification.with_metrics(self._results)
        return metrics.select(
            "model", *classification.CONFUSION_CELLS, *classification.METRICS, "is_best"
        )

    def long_table(self) -> DataFrame:
        return classification.unpivot_metrics(self.table(), ["model"], "score")

    def best_confusion_matrix(self) -> DataFrame:
        return classification.confusion_matrix(self._results.filter("is_best"))

    def best_class_report(self) -> DataFrame:
        report = classification.classification_report(
            self._results.filter("is_best"), OUTCOME_NAMES
        )
        return report.select(
            "class_name", lit(self.best.name).alias("model_name"), *report.columns[1:]
        )


def measure(model: RiskModel, test: DataFrame) -> Row:
    """Compute the confusion matrix counts and exact ``roc_auc``, which is None unless both classes are present."""
    with scratch_scope():
        scored = model.score(test.select("label", *FEATURES))
        counts = stage(
            classification.count_labels_by_score(
                scored, col("probability"), col("label")
            )
        )
        roc_points = classification.compute_roc_points(
            counts, floor(col("score") * SCORE_BUCKETS)
        )
        roc_auc = classification.area_under_curve().alias("roc_auc")
        return roc_points.agg(
            *classification.confusion_counts_at_threshold(HIGH_RISK_THRESHOLD), roc_auc
        ).first()


def compute_feature_importance(spark: SparkSession, forest: RiskModel) -> DataFrame:
    """Return each feature's importance (normalized mean decrease in impurity), with its rank in ``place``."""
    importances = zip(
        forest.scaling.features, forest.classifier.featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, place int"
    )


def compute_odds_ratios(dataset: TrainingDataset) -> DataFrame:
    """Return each feature's odds ratio per standard deviation, from a logistic model fitted on all examples.

    The result is empty unless both classes are present.
    """
    terms = {}
    if len(label_counts(dataset.rows)) == 2:
        model = dataset.fit(
            dataset.rows, [LOGISTIC], {LOGISTIC: HIGH_PRECISION_LOGISTIC}
        )[LOGISTIC].classifier
        terms = {
            "intercept": model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray())),
        }
    rows = [(term, math.exp(coefficient)) for term, coefficient in terms.items()]
    return create_literal_df(
        dataset.rows.sparkSession, rows, "term string, odds_ratio double"
    )
