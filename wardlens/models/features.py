"""Build the nine model features and ordinal-encode the three categorical ones."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnull,
    left,
    lit,
    month,
    struct,
    when,
)

from wardlens.functions.stays import is_emergency
from wardlens.operators.distributions import with_group_aggregate
from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.running import with_position
from wardlens.plans.cleaning import cast_bills_to_double
from wardlens.plans.hospital import Hospital

CATEGORICAL_FEATURES = ("gender", "insurance_type", "discharge_status")
FEATURES = (
    "age",
    "length_of_stay",
    "billing_amount",
    "department_id",
    "admission_month",
    "is_emergency",
    *CATEGORICAL_FEATURES,
)
EXAMPLE_KEY = ("admission_id", "patient_row_seq")

# Nulls form their own category, named to match the prediction form.
MISSING_CATEGORY = "None"

# Up to this many categories, a CASE expression is cheaper than a join, and is pruned if the column is unused.
MAX_INLINE_CODES = 48


def build_examples(hospital: Hospital) -> DataFrame:
    """Build one labeled, unencoded example per stay and patient row, dropping nulls in age, bill or length of stay."""
    derived_cols = {
        "admission_month": month("admission_date"),
        "is_emergency": is_emergency(),
        "label": col("readmitted_within_30_days"),
    }
    joined = hospital.with_patient(
        hospital.admissions.withColumns(derived_cols), "age", "gender"
    )
    complete = joined.dropna(subset=["age", "billing_amount", "length_of_stay"]).fillna(
        MISSING_CATEGORY, CATEGORICAL_FEATURES
    )
    return cast_bills_to_double(complete).select(
        *EXAMPLE_KEY, "patient_id", *FEATURES, "label"
    )


def category_codes(rows: DataFrame) -> DataFrame:
    """Return each ``feature``'s categories with zero-based codes in code point order, and their ``row_count``.

    Categories are free text, so ranking is bucketed by prefix to avoid running in a single task.
    """
    unpivoted = rows.unpivot(
        "patient_row_seq", list(CATEGORICAL_FEATURES), "feature", "category"
    )
    counts = unpivoted.groupBy("feature", "category").agg(
        count("patient_row_seq").alias("row_count")
    )
    ranked = with_position(counts, ["feature"], "category", left("category", lit(3)))
    return ranked.selectExpr(
        "feature", "category", "int(position) AS code", "row_count"
    )


def encode(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace categories with their codes. Unseen categories become null."""
    encoded, codes = rows, broadcast_if_small(codes)
    code_rows = codes.select("feature", "category", "code").take(MAX_INLINE_CODES + 1)
    if len(code_rows) <= MAX_INLINE_CODES:
        case_exprs = {
            feature: when(isnull(feature), lit(None).cast("int"))
            for feature in CATEGORICAL_FEATURES
        }
        for feature, category, code in code_rows:
            case_exprs[feature] = case_exprs[feature].when(
                col(feature) == category, code
            )
        return rows.withColumns(case_exprs)
    for feature in CATEGORICAL_FEATURES:
        feature_codes = codes.filter(col("feature") == feature).select(
            col("category").alias(feature), "code"
        )
        encoded = (
            encoded.join(feature_codes, feature, "left")
            .drop(feature)
            .withColumnRenamed("code", feature)
        )
    return encoded.select(rows.columns)


def cast_features_to_double(features: Sequence[str]) -> list[Column]:
    """Cast the encoded features to double, replacing nulls with 0."""
    return [expr(f"coalesce(double({name}), 0)") for name in features]


def assemble_features(
    encoded: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the ``features`` vector column, replacing nulls with 0."""
    return encoded.withColumn(
        "features", array_to_vector(array(*cast_features_to_double(features)))
    )


def class_balance(rows: DataFrame) -> DataFrame:
    """Return each label's ``row_count``, ``share`` of all rows and balanced class ``weight``."""
    counts = rows.groupBy("label").agg(count("patient_row_seq").alias("row_count"))
    totals = struct(F.sum("row_count").alias("rows"), count("*").alias("labels"))
    return with_group_aggregate(counts, [], "all", totals).select(
        "label",
        "row_count",
        (col("row_count") / col("all.rows")).alias("share"),
        (col("all.rows") / (col("all.labels") * col("row_count"))).alias("weight"),
    )
