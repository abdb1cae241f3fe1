"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


PATIENT_SCHEMA = columns(
    patient_id=ID,
    name=TEXT,
    age=INT,
    gender=TEXT,
    blood_group=TEXT,
    city=TEXT,
    phone=TEXT,
    registration_date=DATE,
)

ADMISSION_SCHEMA = columns(
    admission_id=ID,
    patient_id=ID,
    doctor_id=ID,
    department_id=ID,
    diagnosis=TEXT,
    admission_type=TEXT,
    admission_date=DATE,
    discharge_date=DATE,
    length_of_stay=INT,
    billing_amount=MONEY,
    insurance_type=TEXT,
    discharge_status=TEXT,
    readmitted_within_30_days=INT,
)

TEXT_LINE_SCHEMA = columns(line_id=ID, file_name=TEXT, line_text=TEXT)

TABLE_SCHEMAS = {
    "departments": columns(department_id=ID, department_name=TEXT),
    "doctors": columns(
        doctor_id=ID,
        doctor_name=TEXT,
        department_id=ID,
        years_experience=INT,
        consultation_fee=INT,
    ),
    "patients": concat_schemas(columns(row_seq=ID), PATIENT_SCHEMA),
    "admissions": concat_schemas(ADMISSION_SCHEMA, columns(received_at=TIMESTAMP)),
    "admission_updates": concat_schemas(
        columns(update_id=ID, updated_at=TIMESTAMP), ADMISSION_SCHEMA
    ),
    "admission_lines": TEXT_LINE_SCHEMA,
    "patient_lines": TEXT_LINE_SCHEMA,
    "risk_requests": columns(
        request_id=ID,
        requested_at=TIMESTAMP,
        age=INT,
        length_of_stay=INT,
        billing_amount=MONEY,
        department_name=TEXT,
        admission_month=INT,
        admission_type=TEXT,
        gender=TEXT,
        insurance_type=TEXT,
        discharge_status=TEXT,
    ),
    "saved_filters": columns(
        filter_id=ID, department_name=TEXT, date_from=DATE, date_to=DATE
    ),
}

WAREHOUSE_TABLES = ("departments", "doctors", "patients", "admissions")
