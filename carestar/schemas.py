"""Column lists, typed schemas and declared constraints of the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Required raw columns of the three intake tables, in delivery order.
RAW_COLUMNS = {
    "patients": ("patient_id", "patient_name", "dob", "gender"),
    "appointments": ("appointment_id", "patient_id", "doctor_id", "start_time", "end_time"),
    "treatments": ("treatment_id", "appointment_id", "treatment_type", "duration_minutes", "cost"),
}

# Provenance columns carried by every intake row; (src_file, src_line) is file order.
SOURCE_ORDER = ("src_file", "src_line")
PROVENANCE = ("src_file", "src_line", "ingested_at")

STAR_TABLES = ("dim_patient", "dim_doctor", "dim_appointment", "fact_treatment")


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Typed gold tables; decimals are rounded half away from zero on load.
GOLD_SCHEMAS = {
    "dim_patient": _s(
        ("patient_id", LongType(), False),
        ("patient_name", StringType(), False),
        ("dob", DateType(), True),
        ("gender", StringType(), True),
        ("is_frequent_visitor", BooleanType(), True),
        ("signup_month", StringType(), True),
    ),
    "dim_doctor": _s(
        ("doctor_id", LongType(), False),
        ("doctor_name", StringType(), True),
    ),
    "dim_appointment": _s(
        ("appointment_id", LongType(), False),
        ("patient_id", LongType(), False),
        ("doctor_id", LongType(), False),
        ("start_time", TimestampNTZType(), False),
        ("end_time", TimestampNTZType(), False),
        ("visit_duration_minutes", DecimalType(10, 2), True),
        ("total_treatment_cost", DecimalType(12, 2), True),
        ("avg_treatment_cost", DecimalType(12, 2), True),
        ("treatment_count", LongType(), True),
        ("total_treatment_duration", DecimalType(12, 2), True),
        ("appointment_month", StringType(), True),
        ("has_overlap", BooleanType(), True),
    ),
    "fact_treatment": _s(
        ("treatment_id", LongType(), False),
        ("appointment_id", LongType(), False),
        ("treatment_type", StringType(), True),
        ("duration_minutes", DecimalType(10, 2), True),
        ("cost", DecimalType(12, 2), True),
        ("is_high_cost_outlier", BooleanType(), True),
        ("load_timestamp", TimestampNTZType(), True),
    ),
}

AUDIT_SCHEMA = _s(
    ("audit_id", LongType(), False),
    ("rows_extracted", LongType(), True),
    ("rows_transformed", LongType(), True),
    ("rows_loaded", LongType(), True),
    ("invalid_records", LongType(), True),
    ("duplicates_removed", LongType(), True),
    ("orphan_appointments", LongType(), True),
    ("orphan_treatments", LongType(), True),
    ("cascaded_treatments", LongType(), True),
    ("created_at", TimestampNTZType(), True),
)

METRIC_COLUMNS = (
    "rows_extracted",
    "rows_transformed",
    "rows_loaded",
    "invalid_records",
    "duplicates_removed",
    "orphan_appointments",
    "orphan_treatments",
    "cascaded_treatments",
)

# Declared keys of the star: (table, column) primary keys,
# (table, column, parent table, parent column) foreign keys, (table, column) not-null.
PRIMARY_KEYS = (
    ("dim_patient", "patient_id"),
    ("dim_doctor", "doctor_id"),
    ("dim_appointment", "appointment_id"),
    ("fact_treatment", "treatment_id"),
)
FOREIGN_KEYS = (
    ("dim_appointment", "patient_id", "dim_patient", "patient_id"),
    ("dim_appointment", "doctor_id", "dim_doctor", "doctor_id"),
    ("fact_treatment", "appointment_id", "dim_appointment", "appointment_id"),
)
NOT_NULL = (
    ("dim_patient", "patient_name"),
    ("dim_appointment", "patient_id"),
    ("dim_appointment", "doctor_id"),
    ("dim_appointment", "start_time"),
    ("dim_appointment", "end_time"),
    ("fact_treatment", "appointment_id"),
)
