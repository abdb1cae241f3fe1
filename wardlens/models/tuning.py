"""Decision tree depth tuning by cross-validation.

Trees grow greedily from the root, so a shallow tree is a truncation of a deeper one. Each fold
therefore fits only the deepest tree and evaluates the shallower depths by merging its leaves.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from wardlens.models.classifiers import Tree
from wardlens.models.features import assemble_features
from wardlens.models.split import assign_fold
from wardlens.models.training import TrainingDataset, with_class_weights, label_counts
from wardlens.models.tree_rows import MAX_FIT_ROWS, tree_rows
from wardlens.operators.classification import area_under_curve, compute_roc_points
from wardlens.parallel import run_concurrently
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import create_scratch_dir

DEPTHS = (2, 4, 6, 8, 10)
FOLDS = 3


def tune_depth(
    dataset: TrainingDataset,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = FOLDS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Return the mean, minimum and maximum validation ROC-AUC per ``max_depth``.

    ``is_best`` marks the depth with the highest mean. Ties go to the shallowest tree.
    """
    per_depth = cross_validate_depths(dataset, depths, num_folds, max_fit_rows).groupBy(
        "max_depth"
    )
    results = sorted(
        per_depth.agg(
            avg("auc").alias("mean_auc"), F.min("auc"), F.max("auc")
        ).collect()
    )
    best = max(results, key=lambda result: result.mean_auc or 0.0)
    return create_literal_df(
        dataset.rows.sparkSession,
        [(*result, result is best) for result in results],
        "max_depth int, mean_auc double, min_auc double, max_auc double, is_best boolean",
    )


def cross_validate_depths(
    dataset: TrainingDataset,
    depths: Sequence[int],
    num_folds: int,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Cross-validate on the training set and return the validation ``auc`` per ``fold`` and ``max_depth``.

    Splits are fitted on at most ``max_fit_rows`` rows. Leaf scores and the ``auc`` use the full training set.
    """
    spark = dataset.rows.sparkSession
    train = dataset.encoded(dataset.train).withColumn("fold", assign_fold(num_folds))
    with tree_rows(
        train, dataset.train.count(), max_fit_rows, also=["fold"]
    ) as tree_sample:
        fold_tasks = {
            fold: partial(_count_rows_per_leaf, train, tree_sample, fold, depths)
            for fold in range(1, num_folds + 1)
        }
        leaf_counts = reduce(
            DataFrame.unionByName, run_concurrently(spark, fold_tasks).values()
        )

    trial_cols = ("fold", "max_depth")
    # Class weights would change a node's positive rate, but not the ranking of the nodes.
    node_scores = leaf_counts.groupBy(*trial_cols, "node").agg(
        (F.sum("fitted_positives") / F.sum("fitted")).alias("score"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    )
    score_counts = node_scores.groupBy(*trial_cols, "score").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    # A tree has at most 2^depth distinct scores, so a single bucket is enough.
    return (
        compute_roc_points(score_counts, lit(0), trial_cols)
        .groupBy(*trial_cols)
        .agg(area_under_curve().alias("auc"))
    )


def _count_rows_per_leaf(
    train: DataFrame, drawn: DataFrame, fold: int, depths: Sequence[int]
) -> DataFrame:
    """Fit a tree on the sample ``drawn`` with ``fold`` held out, and count training and validation rows per leaf.

    Returns one row per leaf and depth, where ``node`` is the node that the leaf merges into at that depth.
    """
    is_held_out = col("fold") == fold
    is_positive = col("label") == 1
    train_sample = drawn.filter(~is_held_out)
    counts = label_counts(train_sample)
    tree = (
        Tree(max(depths))
        .estimator(sum(counts.values()))
        .fit(with_class_weights(train_sample, counts))
    )
    per_leaf = tree.transform(assemble_features(train)).groupBy(col("leaf").cast("int"))
    conditions = (
        ~is_held_out,
        ~is_held_out & is_positive,
        is_held_out & is_positive,
        is_held_out & ~is_positive,
    )
    paths = _extract_leaf_paths(train.sparkSession, tree)
    rows = [
        (fold, depth, paths[leaf][: depth + 1][-1], *leaf_counts)
        for leaf, *leaf_counts in per_leaf.agg(*map(count_if, conditions)).collect()
        for depth in depths
    ]
    schema = "fold int, max_depth int, node int, fitted long, fitted_positives long, positives long, negatives long"
    return create_literal_df(train.sparkSession, rows, schema)


def _extract_leaf_paths(
    spark: SparkSession, tree: DecisionTreeRegressionModel
) -> list[list[int]]:
    """Return the root-to-leaf paths, left to right. PySpark exposes the tree structure only in the saved model."""
    model_path = f"{create_scratch_dir(spark, 'tree')}/model"
    tree.save(model_path)
    nodes = spark.read.schema("id int, leftChild int, rightChild int").parquet(
        f"{model_path}/data"
    )
    children = {
        node: (left, right) for node, left, right in nodes.collect() if left >= 0
    }

    def iter_leaf_paths(path: list[int]) -> Iterator[list[int]]:
        if path[-1] not in children:
            yield path
        for child in children.get(path[-1], ()):
            yield from iter_leaf_paths([*path, child])

    return list(iter_leaf_paths([0]))
