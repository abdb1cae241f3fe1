"""Ordered windows per key, where a hot key may have too many rows to sort in a single task.

A hot key's rows are split into consecutive slices, and windows run within each slice. As in a range
partitioner, the boundaries are randomly sampled rows, so slices are balanced for any value distribution.

The key and order columns must be non-null integers or dates, and together they must uniquely
identify a row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    get,
    isnull,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StructField

from wardlens import settings
from wardlens.functions.draws import uniform
from wardlens.operators.skew import HotKeys
from wardlens.sources.literals import create_literal_df, literal_value

SLICE_COLUMN = "_slice"


def with_next_row(df: DataFrame, order: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Add a ``next`` struct with the order columns of the next row per ``hot_keys.key``, or null for the last row.

    Each slice is padded with a temporary copy of the next slice's first row, so one shuffle is enough.
    The result keeps its ``_slice`` ids, which are null for non-hot keys.
    """
    fields = [df.schema[name] for name in (hot_keys.key, *order)]
    sort_key = array(*(_encode_as_long(field) for field in fields))
    boundaries = (
        _sample_slice_boundaries(
            df.filter(hot_keys.is_heavy()), sort_key, hot_keys.total_size
        )
        if hot_keys.sizes
        else []
    )

    sliced = _assign_slice_ids(
        df.withColumn(SLICE_COLUMN, when(hot_keys.is_heavy(), 0)), sort_key, boundaries
    )
    boundary_rows = create_literal_df(
        df.sparkSession, enumerate(boundaries), f"{SLICE_COLUMN} int, cut array<bigint>"
    ).select(
        SLICE_COLUMN,
        lit(True).alias("_lent"),
        *(_decode_from_long(col("cut")[i], field) for i, field in enumerate(fields)),
    )
    next_row = lead(struct(*order)).over(
        Window.partitionBy(hot_keys.key, SLICE_COLUMN).orderBy(*order)
    )
    paired = sliced.unionByName(boundary_rows, allowMissingColumns=True).withColumn(
        "next", next_row
    )
    return paired.filter(isnull("_lent")).drop("_lent")


def aggregate_runs(
    df: DataFrame,
    order: Sequence[str],
    hot_keys: HotKeys,
    is_run_end: Column,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row, with the key and order columns of its first row.

    ``df`` comes from with_next_row, whose shuffle is reused. A run ends at a row where ``is_run_end`` is
    true. ``aggregates`` maps each column to a function that can also merge its own partial results, such
    as ``sum`` or ``max``: runs are first aggregated within each slice, then the runs at the slice boundaries
    (at most two per slice) are merged with those of the key's other slices.
    """

    def aggregate_within_slices(segments: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(hot_keys.key, SLICE_COLUMN).orderBy(*order)
        run_id = count_if("_ends").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered = segments.withColumns(
            {"_run": run_id, "_place": row_number().over(slice_window)}
        )
        return numbered.groupBy(hot_keys.key, SLICE_COLUMN, "_run").agg(
            bool_or("_ends").alias("_ends"),
            *(min_by(name, "_place").alias(name) for name in order),
            *(aggregate(name).alias(name) for name, aggregate in aggregates.items()),
        )

    flagged = df.withColumn("_ends", is_run_end)
    non_hot_runs = aggregate_within_slices(flagged.filter(~hot_keys.is_heavy()))
    partial_runs = aggregate_within_slices(flagged.filter(hot_keys.is_heavy()))
    is_interior_run = (col("_run") > 0) & col("_ends")
    hot_runs = aggregate_within_slices(
        partial_runs.withColumn(SLICE_COLUMN, when(is_interior_run, col(SLICE_COLUMN)))
    )
    return non_hot_runs.unionByName(hot_runs).select(hot_keys.key, *order, *aggregates)


def _sample_slice_boundaries(
    hot_rows: DataFrame, sort_key: Column, row_count: int
) -> list[list[int]]:
    num_slices = settings.get_hot_key_split_count(hot_rows.sparkSession)
    candidates = hot_rows.select(sort_key.alias("place")).withColumn(
        "draw", uniform(0, "place")
    )
    sample = (
        candidates.filter(col("draw") < 2 * num_slices / row_count)
        .orderBy("draw")
        .limit(num_slices)
    )
    return sorted(row.place for row in sample.collect())


def _assign_slice_ids(
    df: DataFrame, sort_key: Column, boundaries: list[list[int]]
) -> DataFrame:
    """Set ``_slice`` to the number of boundaries at or before each row by binary search, one bit per step."""
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = literal_value(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], "array<array<bigint>>"
        )
        bit_value = when(get(midpoints, col(SLICE_COLUMN)) <= sort_key, 1).otherwise(0)
        df = df.withColumn(SLICE_COLUMN, 2 * col(SLICE_COLUMN) + bit_value)
    return df


def _encode_as_long(field: StructField) -> Column:
    return (
        unix_date(field.name)
        if isinstance(field.dataType, DateType)
        else col(field.name)
    ).cast("long")


def _decode_from_long(encoded: Column, field: StructField) -> Column:
    value = (
        date_from_unix_date(encoded)
        if isinstance(field.dataType, DateType)
        else encoded.cast(field.dataType)
    )
    return value.alias(field.name)
