"""Exact sums and averages of monetary amounts.

Billing amounts stay exact until the final step. Floating-point sums depend on the order of
addition, so they would round differently across runs and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, try_divide
from pyspark.sql.types import DecimalType

# One more decimal place than a bill, because the median of two bills can end in half a cent.
AMOUNT_TYPE = DecimalType(13, 3)

# Precision is high enough for any total, and low enough that dividing by a count keeps a scale of 18.
TOTAL_TYPE = DecimalType(23, 3)


def split_units_and_mills(amount: Column) -> tuple[Column, Column]:
    """Split an ``AMOUNT_TYPE`` value into whole units and remaining mills (thousandths).

    Spark sums two bigints several times faster than one high-precision decimal, and summing mills alone
    could overflow a bigint. The intermediate cast to double is lossless, as an amount has only 13 digits.
    """
    mills = rint(amount.cast("double") * 1000).cast("long")
    return amount.cast("long"), mills % 1000


def combine_units_and_mills(units: Column, mills: Column) -> Column:
    """Combine the summed outputs of ``split_units_and_mills`` into a decimal total."""
    return (units.cast(TOTAL_TYPE) + mills.cast(TOTAL_TYPE) / 1000).cast(TOTAL_TYPE)


def exact_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` with enough scale to round like the exact quotient, or null if count is 0."""
    return try_divide(total.cast(TOTAL_TYPE), count)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (the accounting convention) and cast it to double."""
    return F.round(value, scale).cast("double")


def round_half_even(value: Column, scale: int) -> Column:
    """Round a decimal half to even (the dashboard convention) and cast it to double."""
    return bround(value, scale).cast("double")


def total_or_zero(total: Column | str) -> Column:
    """Cast a total to double without rounding, replacing null with 0."""
    return coalesce(total, lit(0)).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)
