"""DataFrame size estimates from Spark's plan statistics, computed without running a job."""

import math

from pyspark.sql import DataFrame

# Below the first size, task overhead outweighs the gain. Above the second, Spark splits the scan on its own.
MIN_TASK_BYTES = 128 * 2**10
SPLITTABLE_BYTES_PER_CORE = 16 * 2**20

# Rows that are exploded and then sorted or grouped can take up to 50x their Parquet size in memory.
SWELLING_BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 2**17

# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which assumes filters and aggregations remove no rows."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total estimated size of the source tables in the DataFrame's plan."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_partitions_for_expansion(rows: DataFrame) -> int:
    """Return a partition count that keeps per-task memory stable when rows expand after a shuffle.

    Adaptive query execution (AQE) sizes partitions by compressed shuffle bytes and can't account for later expansion.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(input_bytes / SWELLING_BYTES_PER_TASK),
        ),
        MAX_TASKS,
    )


def repartition_for_parallelism(
    rows: DataFrame, *key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition by the unique ``key`` before expensive per-row work if the scan would leave cores idle.

    This happens when the input is a few small files, because each Parquet row group is read by one task.
    Large inputs are never repartitioned. If ``rows`` is derived from a scan, pass that scan as ``source``.
    """
    scan = rows if source is None else source
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(scan)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    if (
        num_partitions < 2
        or size_bytes > cores * SPLITTABLE_BYTES_PER_CORE
        or len(scan.inputFiles()) >= num_partitions
    ):
        return rows
    return rows.repartition(num_partitions, *key)
