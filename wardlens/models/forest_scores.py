"""Batch inference for MLlib tree models: a column expression for a single tree, a pandas UDF for a forest.

``transform`` builds a vector per row and traverses every tree with it, stalling on memory access at most
nodes. However, a forest has only a few hundred distinct splits. The UDF evaluates each split once per
batch into a bitmask with one bit per row, then traverses each tree level by level for all rows at once.
"""

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, when

# toDebugString lists nodes in preorder (node, left, right), with full-precision numbers.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def predict_leaf_index(
    tree: DecisionTreeRegressionModel, feature_cols: Sequence[Column]
) -> Column:
    """Return each row's leaf index (zero-based, left to right), given the tree's continuous feature columns."""
    nodes = iter(_NODE_PATTERN.findall(tree.toDebugString))
    leaf_indices = itertools.count()

    def build_subtree() -> Column:
        feature, threshold, value = next(nodes)
        return (
            lit(next(leaf_indices))
            if value
            else when(
                feature_cols[int(feature)] <= float(threshold), build_subtree()
            ).otherwise(build_subtree())
        )

    return build_subtree()


def predict_with_forest(
    forest: RandomForestRegressionModel, feature_cols: Sequence[Column]
) -> Column:
    """Compute the same ``prediction`` as ``forest.transform`` from the continuous feature columns.

    Intended for shallow trees, as the cost doubles with each level.
    """
    splits, trees = _forest_to_arrays(forest)

    def mean_leaf_value(*columns: pd.Series) -> pd.Series:
        values = [column.to_numpy() for column in columns]
        num_rows = len(columns[0])
        split_masks = [
            np.zeros(num_rows, bool),
            *(~(values[feature] <= threshold) for feature, threshold in splits),
        ]
        goes_right = np.packbits(split_masks, axis=1)
        totals = np.zeros(num_rows)
        for levels, leaf_values in trees:
            node_masks = ~goes_right[:1]
            node_indices = np.zeros(num_rows, np.min_scalar_type(len(leaf_values) - 1))
            for split_ids in levels:
                right_masks = node_masks & goes_right.take(split_ids, axis=0)
                node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
                node_indices |= np.unpackbits(
                    np.bitwise_or.reduce(right_masks), count=num_rows
                ) * node_indices.dtype.type(len(split_ids))
            totals += leaf_values.take(node_indices)
        return pd.Series(totals / len(trees))

    return pandas_udf(mean_leaf_value, "double")(*feature_cols)


def _forest_to_arrays(
    forest: RandomForestRegressionModel,
) -> tuple[list[tuple[int, float]], list[tuple]]:
    """Return the distinct (feature, threshold) splits and, for each tree, its split IDs per level and leaf values.

    Split IDs start at 1; ID 0 sends every row left and pads the levels below a leaf. A left child has
    the same index within its level as its parent, and a right child adds the width of the parent's level.
    """
    nodes = iter(_NODE_PATTERN.findall(forest.toDebugString))
    split_ids = {}
    trees = []

    def traverse(level: int, node_index: int) -> Iterator[tuple[int, int, int, str]]:
        feature, threshold, value = next(nodes)
        yield level, node_index, (
            0
            if value
            else split_ids.setdefault(
                (int(feature), float(threshold)), len(split_ids) + 1
            )
        ), value
        if not value:
            yield from traverse(level + 1, node_index)
            yield from traverse(level + 1, node_index + 2**level)

    for _ in forest.treeWeights:
        tree = list(traverse(0, 0))
        depth = max(level for level, *_ in tree)
        levels = [np.zeros(2**level, int) for level in range(depth)]
        leaf_values = np.zeros(2**depth)
        for level, node_index, split_id, value in tree:
            if value:
                leaf_values[node_index] = float(value)
            else:
                levels[level][node_index] = split_id
        trees.append((levels, leaf_values))
    return list(split_ids), trees
