"""Deduplication to one row per key.

These operators use aggregations rather than windows to handle skew: with partial aggregation, even a key
with a third of all rows shuffles only one row per task. Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, max_by, min_by, struct

from wardlens.operators.lookup import broadcast_if_small


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: str, **instead: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` value for each key. Only identical rows may tie on ``order``.

    Columns are aggregated separately so that the optimizer can prune unused ones.
    ``instead`` overrides the named columns with custom aggregates over all rows of the key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, order)]
    aggregates = [
        instead.get(name, min_by(name, order)).alias(name) for name in value_cols
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.min(order).alias(order), *aggregates)
        .select(rows.columns)
    )


def keep_first_full_row(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like keep_first, for callers that need non-key string columns. ``order`` must be unique.

    To aggregate a string column, Spark sorts all rows by key twice. It is cheaper to find only
    the first ``order`` value per key and fetch the full rows with a semi join.
    """
    first_rows = keep_first(rows.select(order, *keys), keys, order)
    return rows.join(first_rows.select(order), order, "left_semi").select(rows.columns)


def drop_duplicates(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate like keep_first_full_row, for a table that is cheap to rescan.

    The ``order`` values of the duplicates are computed eagerly. If they can be broadcast, no full rows are shuffled.
    """
    non_null_rows = rows.filter(isnotnull(order))
    first_rows = keep_first(non_null_rows.select(order, *keys), keys, order)
    duplicate_ids = non_null_rows.select(order).join(
        first_rows.select(order), order, "left_anti"
    )
    return non_null_rows.join(
        broadcast_if_small(duplicate_ids), order, "left_anti"
    ).select(rows.columns)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **instead: Column
) -> DataFrame:
    """Return the last row for each key, sorting by the ``order`` columns with nulls first.

    ``instead`` overrides the named columns with custom aggregates over all rows of the key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *instead)]
    last_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    deduplicated = rows.groupBy(*keys).agg(
        last_row, *(aggregate.alias(name) for name, aggregate in instead.items())
    )
    return deduplicated.select(*keys, "_last.*", *instead).select(rows.columns)
