"""Evaluation metrics for binary classification."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wardlens.operators.running import with_running_totals_desc

# The cells of a confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Metric column names mapped to their display names in long-format tables.
METRICS = {
    "accuracy": "Accuracy",
    "precision_score": "Precision",
    "recall_score": "Recall",
    "f1_score": "F1-Score",
    "roc_auc": "ROC-AUC",
}


class ClassScores(NamedTuple):
    precision_score: Column
    recall_score: Column
    f1_score: Column


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for the confusion counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        count_if((actual == y_true) & (predicted == y_pred)).alias(cell)
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot a row of confusion counts into four rows of ``actual``, ``predicted`` and ``count``."""
    rows = (
        struct(
            lit(y_true).alias("actual"),
            lit(y_pred).alias("predicted"),
            col(cell).alias("count"),
        )
        for cell, (y_true, y_pred) in sorted(
            CONFUSION_CELLS.items(), key=lambda item: item[1]
        )
    )
    return counts.select(inline(array(*rows)))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and the precision, recall and F1 of the positive class to the confusion counts."""
    tp, fp, fn, _ = map(col, CONFUSION_CELLS)
    return counts.withColumns(
        {"accuracy": _accuracy(), **_compute_class_scores(tp, fp, fn)._asdict()}
    )


def unpivot_metrics(
    metrics: DataFrame, id_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot the metric columns into one row per ``metric``."""
    metric_cols = [
        col(name).alias(display_name) for name, display_name in METRICS.items()
    ]
    return metrics.select(*id_cols, *metric_cols).unpivot(
        list(id_cols), None, "metric", value_col
    )


def classification_report(counts: DataFrame, class_names: tuple[str, str]) -> DataFrame:
    """Compute per-class metrics and their macro and weighted averages from a row of confusion counts."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    negative_scores = _compute_class_scores(tn, fn, fp)
    positive_scores = _compute_class_scores(tp, fp, fn)
    pairs = list(zip(negative_scores, positive_scores))
    macro_avg = ClassScores(*((neg + pos) / 2 for neg, pos in pairs))
    weighted_avg = ClassScores(
        *(
            _divide_or_zero(neg * (tn + fp) + pos * (tp + fn), tp + fp + fn + tn)
            for neg, pos in pairs
        )
    )

    def build_report_row(
        name: str, predicted_no: Column, predicted_yes: Column, scores: ClassScores
    ) -> Column:
        return struct(
            lit(name).alias("class_name"),
            (predicted_no + predicted_yes).alias("support"),
            predicted_no.alias("predicted_no"),
            predicted_yes.alias("predicted_yes"),
            *(score.alias(column) for column, score in scores._asdict().items()),
            _accuracy().alias("accuracy"),
        )

    report_rows = array(
        build_report_row(class_names[0], tn, fp, negative_scores),
        build_report_row(class_names[1], fn, tp, positive_scores),
        build_report_row("macro avg", tn + fn, fp + tp, macro_avg),
        build_report_row("weighted avg", tn + fn, fp + tp, weighted_avg),
    )
    return counts.select(inline(report_rows))


def count_labels_by_score(
    df: DataFrame, score: Column, actual: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` for each distinct ``score``."""
    counts = (
        count_if(actual == 1).alias("positives"),
        count_if(actual == 0).alias("negatives"),
    )
    return df.groupBy(*group_cols, score.alias("score")).agg(*counts)


def compute_roc_points(
    score_counts: DataFrame, bucket: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``true_positives``, ``false_positives``, ``tpr`` and ``fpr``, using each score as the threshold.

    ``score_counts`` comes from count_labels_by_score and is read twice. ``bucket`` partitions the
    scores across tasks and must be non-decreasing in the score.
    """
    cumulative = with_running_totals_desc(
        score_counts,
        group_cols,
        "score",
        bucket,
        {"true_positives": "positives", "false_positives": "negatives"},
    )
    tpr = try_divide("true_positives", "all_positives")
    fpr = try_divide("false_positives", "all_negatives")
    return cumulative.withColumns({"tpr": tpr, "fpr": fpr})


def area_under_curve() -> Column:
    """Return an aggregate expression for the exact ROC-AUC over the output of compute_roc_points.

    This is the fraction of correctly ranked (positive, negative) pairs, with ties counting half, or null
    if there are no pairs. Pairs are counted as decimals because the count can overflow a bigint.
    """
    negatives = col("negatives").cast("decimal(17,0)")
    doubled_concordant_pairs = F.sum(
        negatives * (2 * col("true_positives") - col("positives"))
    )
    doubled_total_pairs = F.sum(negatives * (2 * col("all_positives")))
    return try_divide(
        doubled_concordant_pairs.cast("double"), doubled_total_pairs.cast("double")
    )


def confusion_counts_at_threshold(threshold: float) -> list[Column]:
    """Return aggregate expressions for the confusion counts over the output of count_labels_by_score.

    Scores at or above ``threshold`` are predicted positive.
    """
    predicted = (col("score") >= threshold).cast("int")
    return [
        coalesce(
            F.sum(
                when(predicted == y_pred, col("positives" if y_true else "negatives"))
            ),
            lit(0),
        ).alias(cell)
        for cell, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]


def _compute_class_scores(tp: Column, fp: Column, fn: Column) -> ClassScores:
    return ClassScores(
        precision_score=_divide_or_zero(tp, tp + fp),
        recall_score=_divide_or_zero(tp, tp + fn),
        f1_score=_divide_or_zero(2 * tp, 2 * tp + fp + fn),
    )


def _accuracy() -> Column:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return _divide_or_zero(tp + tn, tp + fp + fn + tn)


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
