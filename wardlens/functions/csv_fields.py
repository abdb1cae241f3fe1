"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates stray quotes, signs, spaces and exponents. Input lines containing
these must be quarantined, so fields are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "None")


def well_quoted(line: Column) -> Column:
    """Check that every double quote either encloses a whole field or is escaped by doubling in a quoted field."""
    return ~line.contains('"') | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote a field without trimming whitespace, and convert null markers to null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unquoted).otherwise(field)
    return when(~text.isin(*NULL_MARKERS), text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it fails strict format validation or is out of range."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]++"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    raise TypeError(f"No CSV form is defined for {data_type.simpleString()}")
