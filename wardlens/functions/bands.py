"""Column expressions for bucketing, binning and clipping numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

# Inclusive upper bound of each age group. The exclusive lower bound is the previous entry, or 0 for the first.
AGE_GROUPS = {
    "Child": 12,
    "Teen": 19,
    "Young Adult": 35,
    "Adult": 50,
    "Middle Age": 65,
    "Senior": 120,
}


def age_group(age: Column) -> Column:
    """Return the age group label, or null if the age is <= 0 or above the last group's upper bound."""
    group = when(age <= 0, lit(None).cast("string"))
    for label, max_age in AGE_GROUPS.items():
        group = group.when(age <= max_age, label)
    return group


def clip(
    value: Column, lowest: int | None = None, highest: int | None = None
) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest``, this preserves nulls."""
    return (
        when(value < lit(lowest), lit(lowest))
        .when(value > lit(highest), lit(highest))
        .otherwise(value)
    )


def equal_width_bin(
    value: Column, lowest: Column, highest: Column, num_bins: int
) -> Column:
    """Return the zero-based equal-width bin index over [lowest, highest]. The last bin includes its upper bound."""
    bin_index = floor(try_divide((value - lowest) * num_bins, highest - lowest))
    return least(coalesce(bin_index, lit(0)), lit(num_bins - 1)).cast("int")


def root_band(steps: Column) -> Column:
    """Bucket an integer value, such as cents, by its signed square root, preserving order.

    Values up to 10^12 map to at most two million buckets with at most two million distinct
    values each. Typical values map to far fewer, narrower buckets.
    """
    value = steps.cast("double")
    return (signum(value) * sqrt(F.abs(value))).cast("long")
