"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the length of the longest path, and no step increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wardlens.operators.skew import HotKeys, join_skewed
from wardlens.sources.scratch import stage


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map every ``node`` that has an edge to another node to its ``root``, the smallest node in its component."""
    pairs = input_edges.filter(col(src_col) != col(dst_col))
    edges = stage(
        pairs.select(
            least(src_col, dst_col).alias("low"),
            greatest(src_col, dst_col).alias("high"),
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(
            _small_star(_large_star(edges), HotKeys(edges, "high", spread_by="low"))
        )
    roots = edges.select("low").distinct()
    return (
        edges.select("high", "low")
        .union(roots.select("low", "low"))
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_smaller"), count("*").alias("degree")
    )
    return nodes.filter((col("has_smaller") == 1) & (col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Every edge keeps its ``high`` endpoint."""
    joined = join_skewed(
        edges,
        _find_min_neighbours(edges, "low"),
        HotKeys(edges, "low", spread_by="high"),
        "left",
    )
    return joined.select(coalesce("smallest", "low").alias("low"), "high")


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    joined = join_skewed(edges, _find_min_neighbours(edges, "high"), hot_keys)
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        col("smallest").alias("low"), new_high.alias("high")
    ).distinct()
