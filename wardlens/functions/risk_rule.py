"""Additive clinical scoring rule for readmission risk."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, lit, when

from wardlens.functions.stays import EMERGENCY

# Coefficients are log-odds scaled by 1000. Integer arithmetic keeps scores exact, so ties and
# the threshold at 0 are unaffected by floating-point error.
POINTS_PER_UNIT = 1000
BASE_POINTS = -3600
POINTS_PER_YEAR_OF_AGE = 22
POINTS_PER_DAY_OF_STAY = 80
EXTRA_POINTS = (
    (
        "diagnosis",
        (
            "Heart Failure",
            "Chronic Kidney Disease",
            "COPD",
            "Lung Cancer",
            "Leukemia",
            "Lymphoma",
            "Breast Cancer",
            "Stroke",
            "Dialysis",
        ),
        1100,
    ),
    ("admission_type", (EMERGENCY,), 700),
    ("discharge_status", ("Left Against Advice",), 1300),
    ("discharge_status", ("Transferred",), 500),
)
DEFAULT_AGE = 45


def impute_age(age: Column) -> Column:
    """Replace null or negative ages with ``DEFAULT_AGE``."""
    return when(age >= 0, age).otherwise(DEFAULT_AGE)


def stay_points() -> Column:
    """Return the base score plus the points for the stay's attributes. Null attributes contribute 0."""
    days = coalesce("length_of_stay", lit(0)).cast("long")
    extra_points = (
        when(col(col_name).isin(*values), points).otherwise(0)
        for col_name, values, points in EXTRA_POINTS
    )
    return sum(extra_points, days * POINTS_PER_DAY_OF_STAY + BASE_POINTS)


def age_points(age: Column) -> Column:
    """Return the age component of the risk score."""
    return age.cast("long") * POINTS_PER_YEAR_OF_AGE


def risk_probability(points: Column) -> Column:
    """Convert a risk score to a probability with the logistic function."""
    return 1 / (1 + exp(-points / POINTS_PER_UNIT))
