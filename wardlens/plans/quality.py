"""Data quality issues in the raw tables and their impact on the reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftright,
    stack,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampType,
)

from wardlens.functions.money import total_or_zero
from wardlens.functions.stays import stay_length
from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.plans.cleaning import first_per_person, compute_median_bills
from wardlens.plans.hospital import RawHospital
from wardlens.sources import schemas
from wardlens.sources.literals import create_literal_df
from wardlens.sources.raw import RawTables

PROFILE_COUNTS = ("row_count", "null_count", "distinct_count")


def profile_tables(raw: RawTables) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the four tables.

    Each table is read once and unpivoted into narrow rows. Equal values are aggregated map-side,
    so only distinct values are shuffled, and they are spread across all tasks. Numbers are packed
    into bitmaps, 64 consecutive values per word, which compresses the id columns.
    """
    columns, unpivoted = [], []
    for name in schemas.WAREHOUSE_TABLES:
        table = repartition_for_parallelism(
            raw[name], schemas.TABLE_SCHEMAS[name].names[0]
        )
        fields = list(enumerate(table.schema, start=len(columns)))
        columns += [(column_no, name, field.name) for column_no, field in fields]
        unpivoted.append(
            table.select(
                stack(
                    lit(len(fields)),
                    *(expr for entry in fields for expr in _encode_cell(*entry)),
                )
            )
        )

    values = reduce(DataFrame.union, unpivoted).toDF("column_no", "number", "text")
    word_index = shiftright("number", 6).alias("word")
    mask = F.expr("shiftleft(1L, int(coalesce(number & 63, 0)))")
    bitmaps = values.groupBy("column_no", word_index, "text").agg(
        count("*").alias("count"), bit_or(mask).alias("bits")
    )
    is_null = isnull("word") & isnull("text")
    counts = bitmaps.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        F.sum(when(~is_null, bit_count("bits"))).alias("distinct_count"),
    )
    column_lookup = create_literal_df(
        raw.spark, columns, "column_no int, table_name string, column_name string"
    )
    return (
        column_lookup.join(counts, "column_no", "left")
        .fillna(0, PROFILE_COUNTS)
        .drop("column_no")
    )


def _encode_cell(column_no: int, field: StructField) -> tuple[Column, Column, Column]:
    """Losslessly encode a value as its column number and either a long or a string."""
    number, text = col(field.name), lit(None)
    match field.dataType:
        case StringType():
            number, text = text, number
        case DateType():
            number = unix_date(number)
        case TimestampType():
            number = unix_micros(number)
        case DecimalType(scale=scale):
            number = number * 10**scale
    return lit(column_no), number.cast("long"), text.cast("string")


def audit_joins(hospital: RawHospital) -> DataFrame:
    """Return one row per stay and referential integrity issue, such as a join dropping or duplicating it."""
    raw_patients = hospital.table("patients")
    registered_ids = raw_patients.select("patient_id", lit(0).alias("kept"))
    retained_ids = first_per_person(raw_patients).select(
        "patient_id", lit(1).alias("kept")
    )
    retained_counts = (
        registered_ids.union(retained_ids)
        .groupBy("patient_id")
        .agg(F.sum("kept").alias("kept"))
    )
    doctors = hospital.doctors.select(
        "doctor_id", col("department_id").alias("own_department")
    )

    stays = hospital.join_stays(
        hospital.table("admissions"), doctors, "doctor_id", "left"
    )
    stays = hospital.join_stays(stays, retained_counts, "patient_id", "left")
    stays = stays.join(
        broadcast_if_small(hospital.departments), "department_id", "left"
    )

    department_finding = when(isnull("department_name"), "unknown_department")
    doctor_finding = when(isnull("own_department"), "no_doctor").when(
        col("own_department") != col("department_id"), "doctor_in_other_department"
    )
    patient_finding = (
        when(isnull("kept"), "unknown_patient")
        .when(col("kept") == 0, "patient_dropped")
        .when(col("kept") > 1, "patient_repeated")
    )
    findings = explode(
        array(department_finding, doctor_finding, patient_finding)
    ).alias("finding")
    return stays.select("admission_id", findings, "billing_amount").filter(
        isnotnull("finding")
    )


def summarize_bill_imputation(admissions: DataFrame) -> DataFrame:
    """Return known and missing bill counts, the median bill and the imputed revenue per department_id."""
    missing_count = count_if(isnull("billing_amount")).alias("missing_bills")
    counts = admissions.groupBy("department_id").agg(
        count("billing_amount").alias("known_bills"), missing_count
    )
    return counts.join(
        compute_median_bills(admissions), "department_id", "left"
    ).select(
        *counts.columns,
        col("median_bill").cast("double").alias("median_bill"),
        total_or_zero(col("median_bill") * col("missing_bills")).alias(
            "filled_revenue"
        ),
    )


def audit_length_of_stay(admissions: DataFrame) -> DataFrame:
    """Count stays per department_id by how the recorded length of stay compares with the one derived from dates."""
    recorded_days = col("length_of_stay")
    derived_days = datediff("discharge_date", "admission_date")
    finding = (
        when(derived_days.isNull(), "open_stay")
        .when(derived_days < 0, "dates_reversed")
        .when(recorded_days.isNull(), "not_typed")
        .when(recorded_days > derived_days, "typed_too_long")
        .when(recorded_days < derived_days, "typed_too_short")
        .otherwise("agrees")
    )
    return admissions.groupBy("department_id", finding.alias("finding")).agg(
        count("*").alias("stay_count"),
        F.sum(recorded_days).alias("typed_days"),
        F.sum(stay_length()).alias("cleaned_days"),
    )
