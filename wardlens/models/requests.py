"""Validation and scoring of requests from the prediction form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    left,
    lit,
    struct,
    when,
)

from wardlens.functions.stays import EMERGENCY, flag, is_emergency
from wardlens.models.features import FEATURES
from wardlens.models.risk_model import RiskModel, is_high_risk
from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.running import with_position
from wardlens.sources.literals import create_literal_df

# Input values accepted by the form.
FORM_RANGES = {"age": (0, 100), "length_of_stay": (1, 30), "admission_month": (1, 12)}
FORM_ADMISSION_TYPES = (EMERGENCY, "Elective/Referral")

# The form's fixed menus, with options in display order.
FORM_MENUS = {
    "admission_type": FORM_ADMISSION_TYPES,
    "gender": ("Male", "Female", "Other"),
    "insurance_type": ("Government", "Private", "Corporate", "None"),
    "discharge_status": (
        "Discharged",
        "Transferred",
        "Deceased",
        "Left Against Advice",
    ),
}


def build_department_lookup(departments: DataFrame) -> DataFrame:
    """Build a lookup table that maps each department name to its lowest department id."""
    return broadcast_if_small(
        departments.groupBy("department_name").agg(
            F.min("department_id").alias("department_id")
        )
    )


def get_valid_form_choices(departments: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each valid ``choice`` per form ``field``: departments, admission types and known categories."""
    admission_types = [("admission_type", name) for name in FORM_ADMISSION_TYPES]
    admission_choices = create_literal_df(
        departments.sparkSession, admission_types, "field string, choice string"
    )
    department_choices = departments.select(
        lit("department_name"), "department_name"
    ).distinct()
    return (
        admission_choices.union(department_choices)
        .union(codes.select("feature", "category"))
        .orderBy("field", "choice")
    )


def build_form_options(departments: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the options for each ``field``, numbered from 1, with their encoded ``model_value``.

    ``on_form`` is true for fixed menu entries and all department names. Other categories in ``codes``
    are listed after the menu entries; these and the departments are sorted by code point. An option is
    valid in a request if and only if it has a model_value, which is null for categories unseen in the examples.
    """
    join_keys = ["field", "option_name"]
    entries = [
        (field, name, option_no)
        for field, menu in FORM_MENUS.items()
        for option_no, name in enumerate(menu, 1)
    ]
    menus = create_literal_df(
        departments.sparkSession,
        entries,
        "field string, option_name string, option_no int",
    )
    encoded_options = codes.selectExpr(
        "feature AS field", "category AS option_name", "bigint(code) AS model_value"
    )
    emergency_flag = when(
        col("field") == "admission_type", flag(col("option_name") == EMERGENCY)
    )
    fixed_options = menus.join(encoded_options, join_keys, "left").withColumns(
        {"model_value": coalesce("model_value", emergency_flag), "on_form": lit(True)}
    )

    department_options = departments.groupBy(
        lit("department_name"), "department_name"
    ).agg(F.min("department_id"))
    extra_options = encoded_options.join(menus, join_keys, "left_anti").union(
        department_options
    )
    menu_sizes = create_map(
        *(
            lit(item)
            for field, menu in FORM_MENUS.items()
            for item in (field, len(menu))
        )
    )
    option_no = coalesce(menu_sizes[col("field")], lit(0)) + col("position") + 1
    numbered_extras = with_position(
        extra_options, ["field"], "option_name", left("option_name", lit(3))
    ).withColumns(
        {
            "option_no": option_no.cast("int"),
            "on_form": col("field") == "department_name",
        }
    )
    options = fixed_options.unionByName(numbered_extras.drop("position")).orderBy(
        "field", "option_no"
    )
    return options.select("field", "option_no", "option_name", "on_form", "model_value")


def score_requests(
    requests: DataFrame, department_lookup: DataFrame, model: RiskModel
) -> DataFrame:
    """Deduplicate, validate and score requests. Those that are not ``valid`` get a ``reason`` instead of a score.

    ``department_lookup`` comes from build_department_lookup. Rows that share a request_id are exact duplicates.
    """
    distinct_requests = requests.distinct().join(
        department_lookup, "department_name", "left"
    )
    request_struct = struct(*requests.columns, "department_id").alias("request")
    inputs = distinct_requests.withColumn("is_emergency", is_emergency()).select(
        request_struct, *FEATURES
    )
    scored = model.score(inputs).select("request.*", "probability")
    validated = scored.withColumn("reason", _first_validation_error()).withColumn(
        "valid", isnull("reason")
    )
    results = validated.withColumn(
        "probability", when(col("valid"), col("probability"))
    )
    return results.withColumns(
        {"model_name": lit(model.name), "high_risk": is_high_risk()}
    )


def _first_validation_error() -> Column:
    checks = {
        f"{name} must be {lo} to {hi}": col(name).between(lo, hi)
        for name, (lo, hi) in FORM_RANGES.items()
    }
    checks["billing_amount must be 0 or more"] = col("billing_amount") >= 0
    checks["unknown admission_type"] = col("admission_type").isin(*FORM_ADMISSION_TYPES)
    checks["unknown department_name"] = isnotnull("department_id")
    checks["unknown gender, insurance_type or discharge_status"] = isnotnull(
        "probability"
    )
    return coalesce(
        *(
            when(is_valid, None).otherwise(message)
            for message, is_valid in checks.items()
        )
    )
