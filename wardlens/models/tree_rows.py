"""Sampling of the training rows used to fit MLlib tree splits, as fit time and memory grow with row count."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import DataFrame

from wardlens.models.features import EXAMPLE_KEY, FEATURES
from wardlens.models.split import SEED, stratified_sample_condition

# Training a forest takes about 2 kB of memory per row, so this is 4 GB across the cluster.
# A tree of depth 8 still gets about 8,000 rows per leaf.
MAX_FIT_ROWS = 2_000_000

# The task count is rounded up to a multiple of TASK_STEP to fully use each machine.
ROWS_PER_TASK, TASK_STEP = 50_000, 8

# Rows with equal values in these columns follow the same path through a tree. Sorting them together
# keeps the tree's counters in the CPU cache.
LEADING_SORT_COLUMNS = ("is_emergency", "discharge_status", "age", "length_of_stay")


@contextmanager
def tree_rows(
    encoded: DataFrame,
    size: int,
    max_fit_rows: int = MAX_FIT_ROWS,
    also: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield a persisted sample of at most ``max_fit_rows`` of the ``size`` examples, and unpersist it on exit.

    The sample is stratified by label using a seeded hash, and has the key, feature, ``label`` and ``also`` columns.

    MLlib samples by row position. Partitioning and sort order here depend only on the data, so the
    same examples give the same model on any cluster, and a lost partition is recomputed identically.
    """
    if max_fit_rows < 10:
        raise ValueError("max_fit_rows must be at least 10")
    is_sampled = stratified_sample_condition(
        encoded, Fraction(max_fit_rows, max(size, 1)), SEED + 1, at_most=True
    )
    sample = encoded.filter(is_sampled).select(*EXAMPLE_KEY, *FEATURES, "label", *also)
    num_partitions = TASK_STEP * max(
        1, math.ceil(min(size, max_fit_rows) / ROWS_PER_TASK / TASK_STEP)
    )
    sorted_sample = sample.repartition(
        num_partitions, *EXAMPLE_KEY
    ).sortWithinPartitions(*LEADING_SORT_COLUMNS, *EXAMPLE_KEY)
    try:
        yield sorted_sample.persist()
    finally:
        sorted_sample.unpersist()
