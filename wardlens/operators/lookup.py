"""Size-aware broadcasting and materialization of lookup tables."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, struct, when

from wardlens import settings
from wardlens.operators.sizing import fits_broadcast, estimate_input_bytes
from wardlens.sources.scratch import stage

MAX_LOOKUP_BYTES = 32 * 2**20

# Results that read more input than this are staged before the size check, so that they are computed only once.
CHEAP_INPUT_BYTES = 64 * 2**20


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a typically small result for reuse in later steps.

    The result is held in driver memory if it is small, and staged to shared storage otherwise.
    """
    return _materialize_by_size(rows)[0]


def broadcast_if_small(rows: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Add a broadcast hint to a typically small join input if it fits; otherwise leave it to be shuffled.

    The hint is added directly if the input file sizes or the caller's row count bound ``at_most`` show
    that it fits. Otherwise the input is materialized and measured first. Adaptive query execution would
    learn its size only after shuffling the large side.
    """
    if at_most <= settings.get_lookup_max_rows(rows.sparkSession) or fits_broadcast(
        rows
    ):
        return broadcast(rows)
    materialized, is_small = _materialize_by_size(rows)
    return broadcast(materialized) if is_small else materialized


def _materialize_by_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the rows in memory or on shared storage. Return the result and whether it is in memory."""
    is_expensive = estimate_input_bytes(rows) > CHEAP_INPUT_BYTES
    rows = stage(rows) if is_expensive else rows
    local_df = _try_collect_local(rows)
    if local_df is not None:
        return local_df, True
    return rows if is_expensive else stage(rows), False


def _try_collect_local(rows: DataFrame) -> DataFrame | None:
    """Collect the rows into a local DataFrame, or return None if there are too many or any is too large.

    Rows over the per-row byte budget are replaced with null, so they never reach the driver.
    """
    spark = rows.sparkSession
    max_rows = settings.get_lookup_max_rows(spark)
    row_struct = struct("*").cast(rows.schema.toNullable())
    row_or_null = when(
        octet_length(row_struct.cast("string")) <= MAX_LOOKUP_BYTES // (max_rows + 1),
        row_struct,
    )
    (collected,) = rows.select(row_or_null).limit(max_rows + 1).toArrow().columns
    if len(collected) > max_rows or collected.null_count:
        return None
    return spark.createDataFrame(
        pa.table(collected.flatten(), rows.columns), rows.schema
    )
