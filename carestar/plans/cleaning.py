"""Coerce, validate and deduplicate the three intake tables.

Each table goes through the same three steps: coerce every text column to its
type (null on failure), give each row the first rule it fails (or none), then
keep the first valid row per key in file order, ``(src_file, src_line)``.
Filters run before deduplication, so the first *valid* row wins.

The rule lists drive the cleaning, the invalid-record report and the
quarantine alike, so the three can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coerce import coerce_date, coerce_key, coerce_number, coerce_timestamp
from ..functions.text import normalize_gender, normalize_name
from ..functions.timefn import minutes_between
from ..operators.dedupe import keep_first
from ..schemas import PROVENANCE, RAW_COLUMNS, SOURCE_ORDER

CLEAN_COLUMNS = {
    "patients": ("patient_id", "patient_name", "dob", "gender"),
    "appointments": ("appointment_id", "patient_id", "doctor_id", "start_time", "end_time", "visit_duration_minutes"),
    "treatments": ("treatment_id", "appointment_id", "treatment_type", "duration_minutes", "cost"),
}

KEYS = {"patients": "patient_id", "appointments": "appointment_id", "treatments": "treatment_id"}


def _first_failing(table: str, fails_rule: list[Column]) -> Column:
    """Name of the first of the table's rules whose failure condition holds, else null."""
    chain = None
    for reason, fails in zip(REASONS[table], fails_rule, strict=True):
        chain = F.when(fails, F.lit(reason)) if chain is None else chain.when(fails, F.lit(reason))
    return chain


def coerce_patients(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed patient rows with provenance and ``reason``, the first failed rule or null."""
    typed = raw.select(
        coerce_key("patient_id").alias("patient_id"),
        normalize_name("patient_name").alias("patient_name"),
        coerce_date("dob").alias("dob"),
        normalize_gender("gender").alias("gender"),
        *PROVENANCE,
        *keep,
    )
    rules = [
        F.col("patient_id").isNull(),
        F.col("patient_name").isNull(),
        F.col("dob").isNull(),
    ]
    return typed.withColumn("reason", _first_failing("patients", rules))


def coerce_appointments(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed visit rows with fractional minutes, provenance and ``reason``."""
    typed = raw.select(
        coerce_key("appointment_id").alias("appointment_id"),
        coerce_key("patient_id").alias("patient_id"),
        coerce_key("doctor_id").alias("doctor_id"),
        coerce_timestamp("start_time").alias("start_time"),
        coerce_timestamp("end_time").alias("end_time"),
        *PROVENANCE,
        *keep,
    ).withColumn("visit_duration_minutes", minutes_between("start_time", "end_time"))
    rules = [
        F.col("appointment_id").isNull(),
        F.col("patient_id").isNull(),
        F.col("doctor_id").isNull(),
        F.col("start_time").isNull(),
        F.col("end_time").isNull(),
        F.col("visit_duration_minutes") <= 0,
    ]
    return typed.withColumn("reason", _first_failing("appointments", rules))


def coerce_treatments(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed treatment rows with provenance and ``reason``.

    The treatment type is kept exactly as delivered: no trimming or case folding.
    """
    typed = raw.select(
        coerce_key("treatment_id").alias("treatment_id"),
        coerce_key("appointment_id").alias("appointment_id"),
        F.col("treatment_type").cast("string").alias("treatment_type"),
        coerce_number("duration_minutes").alias("duration_minutes"),
        coerce_number("cost").alias("cost"),
        *PROVENANCE,
        *keep,
    )
    rules = [
        F.col("treatment_id").isNull(),
        F.col("appointment_id").isNull(),
        F.col("treatment_type").isNull(),
        F.col("duration_minutes").isNull(),
        F.col("cost").isNull(),
        F.col("duration_minutes") <= 0,
        F.col("cost") < 0,
    ]
    return typed.withColumn("reason", _first_failing("treatments", rules))


# The rules of each table in the order in which they are tried.
REASONS = {
    "patients": ("bad_patient_id", "bad_patient_name", "bad_dob"),
    "appointments": (
        "bad_appointment_id",
        "bad_patient_id",
        "bad_doctor_id",
        "bad_start_time",
        "bad_end_time",
        "non_positive_duration",
    ),
    "treatments": (
        "bad_treatment_id",
        "bad_appointment_id",
        "bad_treatment_type",
        "bad_duration",
        "bad_cost",
        "non_positive_duration",
        "negative_cost",
    ),
}

COERCERS = {"patients": coerce_patients, "appointments": coerce_appointments, "treatments": coerce_treatments}


def valid_rows(coerced: DataFrame) -> DataFrame:
    """Rows that pass every rule of their table."""
    return coerced.where(F.col("reason").isNull()).drop("reason")


def clean_with_source(raw: DataFrame, table: str) -> DataFrame:
    """Clean rows of ``table`` keeping provenance columns, one row per key."""
    valid = valid_rows(COERCERS[table](raw))
    return keep_first(valid, [KEYS[table]], list(SOURCE_ORDER))


def clean_patients(raw: DataFrame) -> DataFrame:
    """One clean row per patient_id: the first valid row in file order."""
    return clean_with_source(raw, "patients").select(*CLEAN_COLUMNS["patients"])


def clean_appointments(raw: DataFrame) -> DataFrame:
    """One clean visit per appointment_id, with fractional visit minutes."""
    return clean_with_source(raw, "appointments").select(*CLEAN_COLUMNS["appointments"])


def clean_treatments(raw: DataFrame) -> DataFrame:
    """One clean treatment per treatment_id, with positive minutes and non-negative cost."""
    return clean_with_source(raw, "treatments").select(*CLEAN_COLUMNS["treatments"])


def invalid_record_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rejected raw rows counted by table and first failing rule; repeats count each time."""
    parts = [
        COERCERS[t](tables[t])
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("invalid_rows"))
        .select(F.lit(t).alias("table_name"), "reason", "invalid_rows")
        for t in RAW_COLUMNS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rejected raw row with its reason, provenance and raw values, repeats included.

    ``raw`` maps each required column name to its value exactly as delivered.
    """
    parts = []
    for t, cols in RAW_COLUMNS.items():
        as_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
        coerced = COERCERS[t](tables[t].withColumn("raw", as_map), keep=("raw",))
        parts.append(
            coerced.where(F.col("reason").isNotNull()).select(
                F.lit(t).alias("table_name"), "reason", "src_file", "src_line", "raw"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys with more than one valid row, with the row keep-first kept.

    One row per table and key: valid_rows (exact repeats included) and the
    (src_file, src_line) of the first valid row. ``sum(valid_rows - 1)``
    equals the duplicates removed by cleaning.
    """
    parts = []
    for t in RAW_COLUMNS:
        valid = valid_rows(COERCERS[t](tables[t]))
        first = F.min(F.struct(*[F.col(c) for c in SOURCE_ORDER]))
        parts.append(
            valid.groupBy(KEYS[t])
            .agg(F.count(F.lit(1)).alias("valid_rows"), first.alias("_first"))
            .where(F.col("valid_rows") > 1)
            .select(
                F.lit(t).alias("table_name"),
                F.col(KEYS[t]).alias("key_value"),
                "valid_rows",
                F.col("_first.src_file").alias("kept_file"),
                F.col("_first.src_line").alias("kept_line"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL (DuckDB dialect) over the raw tables registered under their own
# names. It states the cleaning rules independently of the Spark code above and
# is what the tests compare the cleaning with. The CTEs are shared by the
# reference SQL of the star and of every query built on it.

_EDGE = r"'^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$'"


def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE}, '', 'g')"


def _sql_key(x: str) -> str:
    t = _sql_trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS BIGINT) END"
    )


def _sql_number(x: str) -> str:
    t = _sql_trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _sql_date(x: str) -> str:
    t = _sql_trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


def _sql_timestamp(x: str) -> str:
    t = _sql_trim(x)
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"
    return f"CASE WHEN regexp_full_match({t}, '{shape}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def _sql_name(x: str) -> str:
    stripped = f"regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"
    runs = f"regexp_extract_all({stripped}, '(\\p{{L}}+|\\P{{L}}+)')"
    cased = (
        f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
        f"THEN upper(r[1]) || lower(r[2:]) ELSE r END)"
    )
    return f"CASE WHEN {x} IS NOT NULL THEN array_to_string({cased}, '') END"


def _sql_gender(x: str) -> str:
    g = f"upper({_sql_trim(x)})"
    return f"CASE WHEN {g} = 'MALE' THEN 'M' WHEN {g} = 'FEMALE' THEN 'F' ELSE {g} END"


CLEAN_TABLES_SQL = f"""
coerced_patients AS (
  SELECT {_sql_key('patient_id')} AS patient_id, {_sql_name('patient_name')} AS patient_name,
         {_sql_date('dob')} AS dob, {_sql_gender('gender')} AS gender, src_file, src_line, ingested_at
  FROM patients),
valid_patients AS (
  SELECT * FROM coerced_patients WHERE patient_id IS NOT NULL AND patient_name IS NOT NULL AND dob IS NOT NULL),
clean_patients AS (
  SELECT * FROM valid_patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_file, src_line) = 1),
typed_appointments AS (
  SELECT {_sql_key('appointment_id')} AS appointment_id, {_sql_key('patient_id')} AS patient_id,
         {_sql_key('doctor_id')} AS doctor_id, {_sql_timestamp('start_time')} AS start_time,
         {_sql_timestamp('end_time')} AS end_time, src_file, src_line, ingested_at
  FROM appointments),
coerced_appointments AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS visit_duration_minutes
  FROM typed_appointments),
valid_appointments AS (
  SELECT * FROM coerced_appointments
  WHERE appointment_id IS NOT NULL AND patient_id IS NOT NULL AND doctor_id IS NOT NULL
    AND start_time IS NOT NULL AND end_time IS NOT NULL AND visit_duration_minutes > 0),
clean_appointments AS (
  SELECT * FROM valid_appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY src_file, src_line) = 1),
coerced_treatments AS (
  SELECT {_sql_key('treatment_id')} AS treatment_id, {_sql_key('appointment_id')} AS appointment_id,
         treatment_type, {_sql_number('duration_minutes')} AS duration_minutes,
         {_sql_number('cost')} AS cost, src_file, src_line, ingested_at
  FROM treatments),
valid_treatments AS (
  SELECT * FROM coerced_treatments
  WHERE treatment_id IS NOT NULL AND appointment_id IS NOT NULL AND treatment_type IS NOT NULL
    AND duration_minutes IS NOT NULL AND cost IS NOT NULL AND duration_minutes > 0 AND cost >= 0),
clean_treatments AS (
  SELECT * FROM valid_treatments
  QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY src_file, src_line) = 1)
"""

CLEAN_PATIENTS_SQL = f"WITH {CLEAN_TABLES_SQL} SELECT patient_id, patient_name, dob, gender FROM clean_patients"

CLEAN_APPOINTMENTS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT appointment_id, patient_id, doctor_id, start_time, end_time, visit_duration_minutes FROM clean_appointments"""

CLEAN_TREATMENTS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT treatment_id, appointment_id, treatment_type, duration_minutes, cost FROM clean_treatments"""

INVALID_RECORD_REPORT_SQL = f"""WITH {CLEAN_TABLES_SQL},
reasons AS (
  SELECT 'patients' AS table_name, CASE WHEN patient_id IS NULL THEN 'bad_patient_id'
    WHEN patient_name IS NULL THEN 'bad_patient_name' WHEN dob IS NULL THEN 'bad_dob' END AS reason
  FROM coerced_patients
  UNION ALL
  SELECT 'appointments', CASE WHEN appointment_id IS NULL THEN 'bad_appointment_id'
    WHEN patient_id IS NULL THEN 'bad_patient_id' WHEN doctor_id IS NULL THEN 'bad_doctor_id'
    WHEN start_time IS NULL THEN 'bad_start_time' WHEN end_time IS NULL THEN 'bad_end_time'
    WHEN visit_duration_minutes <= 0 THEN 'non_positive_duration' END
  FROM coerced_appointments
  UNION ALL
  SELECT 'treatments', CASE WHEN treatment_id IS NULL THEN 'bad_treatment_id'
    WHEN appointment_id IS NULL THEN 'bad_appointment_id' WHEN treatment_type IS NULL THEN 'bad_treatment_type'
    WHEN duration_minutes IS NULL THEN 'bad_duration' WHEN cost IS NULL THEN 'bad_cost'
    WHEN duration_minutes <= 0 THEN 'non_positive_duration' WHEN cost < 0 THEN 'negative_cost' END
  FROM coerced_treatments)
SELECT table_name, reason, count(*) AS invalid_rows FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {CLEAN_TABLES_SQL},
valid AS (
  SELECT 'patients' AS table_name, patient_id AS key_value, src_file, src_line FROM valid_patients
  UNION ALL SELECT 'appointments', appointment_id, src_file, src_line FROM valid_appointments
  UNION ALL SELECT 'treatments', treatment_id, src_file, src_line FROM valid_treatments)
SELECT table_name, key_value, count(*) AS valid_rows,
       arg_min(src_file, (src_file, src_line)) AS kept_file, arg_min(src_line, (src_file, src_line)) AS kept_line
FROM valid GROUP BY ALL HAVING count(*) > 1"""

def _quarantine_sql() -> str:
    def raw_map(cols: list[str]) -> str:
        return "map([" + ", ".join(f"'{c}'" for c in cols) + "], [" + ", ".join(cols) + "])"

    patients = f"""
SELECT 'patients' AS table_name,
       CASE WHEN {_sql_key('patient_id')} IS NULL THEN 'bad_patient_id'
            WHEN {_sql_name('patient_name')} IS NULL THEN 'bad_patient_name'
            WHEN {_sql_date('dob')} IS NULL THEN 'bad_dob' END AS reason,
       src_file, src_line, {raw_map(list(RAW_COLUMNS['patients']))} AS raw
FROM patients"""
    appointments = f"""
SELECT 'appointments', CASE WHEN {_sql_key('appointment_id')} IS NULL THEN 'bad_appointment_id'
            WHEN {_sql_key('patient_id')} IS NULL THEN 'bad_patient_id'
            WHEN {_sql_key('doctor_id')} IS NULL THEN 'bad_doctor_id'
            WHEN s_ IS NULL THEN 'bad_start_time' WHEN e_ IS NULL THEN 'bad_end_time'
            WHEN epoch_us(e_) - epoch_us(s_) <= 0 THEN 'non_positive_duration' END,
       src_file, src_line, {raw_map(list(RAW_COLUMNS['appointments']))}
FROM (SELECT *, {_sql_timestamp('start_time')} AS s_, {_sql_timestamp('end_time')} AS e_ FROM appointments)"""
    treatments = f"""
SELECT 'treatments', CASE WHEN {_sql_key('treatment_id')} IS NULL THEN 'bad_treatment_id'
            WHEN {_sql_key('appointment_id')} IS NULL THEN 'bad_appointment_id'
            WHEN treatment_type IS NULL THEN 'bad_treatment_type'
            WHEN d_ IS NULL THEN 'bad_duration' WHEN c_ IS NULL THEN 'bad_cost'
            WHEN d_ <= 0 THEN 'non_positive_duration' WHEN c_ < 0 THEN 'negative_cost' END,
       src_file, src_line, {raw_map(list(RAW_COLUMNS['treatments']))}
FROM (SELECT *, {_sql_number('duration_minutes')} AS d_, {_sql_number('cost')} AS c_ FROM treatments)"""
    return f"SELECT * FROM ({patients} UNION ALL {appointments} UNION ALL {treatments}) WHERE reason IS NOT NULL"


QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
