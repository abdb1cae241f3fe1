"""Parse incoming CSV lines and validate them against their declared record layout."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wardlens.functions.csv_fields import (
    field_text,
    split_fields,
    parse_value,
    well_quoted,
)
from wardlens.sources import schemas


@dataclass(frozen=True)
class RecordLayout:
    """The ordered schema and required fields of a record type."""

    name: str
    fields: StructType
    required: tuple[str, ...]


ADMISSION_LAYOUT = RecordLayout(
    "admissions",
    schemas.ADMISSION_SCHEMA,
    required=("admission_id", "patient_id", "department_id", "admission_date"),
)
PATIENT_LAYOUT = RecordLayout(
    "patients", schemas.PATIENT_SCHEMA, required=("patient_id",)
)


def parse_and_validate_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each line into typed fields and a rejection ``reason``, skipping headers and empty lines.

    The reason is null for valid records. Lines are processed independently, so there is no shuffle.
    """
    line = col("line_text")
    records = lines.filter(
        (line != "") & ~line.startswith(f"{layout.fields.names[0]},")
    )
    tokenized = records.withColumn(
        "_texts", when(well_quoted(line), transform(split_fields(line), field_text))
    )
    raw_values = {field.name: get("_texts", i) for i, field in enumerate(layout.fields)}
    parsed = tokenized.withColumns(
        {
            field.name: parse_value(raw_values[field.name], field.dataType)
            for field in layout.fields
        }
    )
    return parsed.select(
        *schemas.TEXT_LINE_SCHEMA.names,
        _first_validation_error(layout, raw_values).alias("reason"),
        *layout.fields.names,
    )


def _first_validation_error(
    layout: RecordLayout, raw_values: Mapping[str, Column]
) -> Column:
    expected_count = len(layout.fields)
    actual_count = array_size("_texts")
    error = when(isnull("_texts"), "stray double quote")
    error = error.when(actual_count < expected_count, "too few fields").when(
        actual_count > expected_count, "too many fields"
    )
    for field in layout.fields:
        if field.dataType != schemas.TEXT:
            parse_failed = isnull(field.name) & isnotnull(raw_values[field.name])
            error = error.when(
                parse_failed,
                f"{field.name} is not a valid {field.dataType.simpleString()}",
            )
        if field.name in layout.required:
            error = error.when(isnull(field.name), f"{field.name} is missing")
    return error
