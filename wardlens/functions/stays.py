"""Business definitions of length of stay, admission month, payer and outcome."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    nullif,
    substring_index,
    trunc,
    when,
)

# Sentinel value that wards enter for uninsured patients.
NO_INSURANCE = "None"
EMERGENCY = "Emergency"
READMISSION_WINDOW_DAYS = 30

# Display names for labels 0 and 1 in reports.
OUTCOME_NAMES = ("Not Readmitted", "Readmitted")


def month_start() -> Column:
    """Truncate the admission date to the month. Grouping by this is cheaper than formatting every date."""
    return trunc("admission_date", "month").alias("month")


def format_month(date_col: str = "month") -> Column:
    """Format a date column as ``yyyy-MM``, regardless of the session time zone."""
    return substring_index(col(date_col).cast("string"), "-", 2).alias("month")


def stay_length() -> Column:
    """Return the length of stay in days: 1 if discharge precedes admission, null if not yet discharged."""
    days = datediff("discharge_date", "admission_date")
    return when(days < 0, 1).otherwise(days)


def insurer() -> Column:
    """Return the insurance type, or null for uninsured patients."""
    return nullif("insurance_type", lit(NO_INSURANCE))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def readmitted() -> Column:
    """Return the readmission label as 1 or 0. A stay without follow-up counts as not readmitted."""
    return flag(col("readmitted_within_30_days") == 1)


def is_emergency() -> Column:
    return flag(col("admission_type") == EMERGENCY)
