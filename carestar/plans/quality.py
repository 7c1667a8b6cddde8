"""Profiling, run counters and post-load checks.

Counters and checks are aggregations that return small DataFrames; nothing is
collected to the driver to compute them. Checks return rows describing
violations and never raise, so a caller decides how to act on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_label
from ..schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, RAW_COLUMNS
from ..sources.raw import missing_columns
from .cleaning import COERCERS, KEYS
from .star import Star, with_star


def _count() -> Column:
    return F.count(F.lit(1))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames side by side (each join is with a single row)."""
    return reduce(lambda a, b: a.crossJoin(b), frames)


def _row_digest(columns: list[str]) -> Column:
    """128 bits of SHA-256 over all ``columns``, so that whole rows are compared without being sent.

    Each value follows its length and null has a mark of its own, so different rows give different texts.
    """
    texts = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*marked), 256), 1, 32))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile each raw table before cleaning.

    Per table: all rows, absent required columns (sorted, comma-joined),
    null cells over the present required columns, and whole-row repeats over
    those columns with nulls equal to nulls. Provenance columns are ignored.
    """
    parts = []
    for name, required in RAW_COLUMNS.items():
        df = tables[name]
        absent = missing_columns(df, required)
        present = [c for c in required if c in df.columns]
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in present], F.lit(0).cast("bigint"))
        distinct_rows = F.count_distinct(_row_digest(present)) if present else F.lit(1)
        parts.append(
            df.agg(
                _count().alias("row_count"),
                nulls.alias("missing_values"),
                distinct_rows.alias("_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(",".join(absent)).alias("missing_columns"),
                F.col("missing_values").cast("bigint").alias("missing_values"),
                (F.col("row_count") - F.when(F.col("row_count") > 0, F.col("_distinct")).otherwise(0))
                .cast("bigint")
                .alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def raw_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: rows_extracted, invalid_records and duplicates_removed over the three raw tables."""
    return sum_counts([typed_table_counts(COERCERS[t](tables[t]), t) for t in RAW_COLUMNS])


def typed_table_counts(coerced: DataFrame, table: str) -> DataFrame:
    """One row of counters for one table of typed rows.

    Valid rows beyond the first of their key are counted from the keys themselves, so the
    counter laws fail when rows get lost on the way.
    """
    valid = F.col("reason").isNull()
    return coerced.agg(
        _count().alias("rows_extracted"),
        F.count_if(~valid).alias("invalid_records"),
        (F.count_if(valid) - F.count_distinct(F.when(valid, F.col(KEYS[table])))).alias("duplicates_removed"),
    )


def sum_counts(parts: list[DataFrame]) -> DataFrame:
    """The counters of several tables as one row."""
    names = ("rows_extracted", "invalid_records", "duplicates_removed")
    return reduce(DataFrame.unionByName, parts).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def orphan_appointment_rows(star: Star) -> DataFrame:
    """Clean visits whose patient is no clean patient."""
    return star.visits.join(star.patients.select("patient_id"), "patient_id", "left_anti")


def orphan_treatment_rows(star: Star) -> DataFrame:
    """Clean treatments whose visit is no clean visit, before the cascade."""
    return star.treatments.join(star.visits.select("appointment_id"), "appointment_id", "left_anti")


def cascaded_treatment_rows(star: Star) -> DataFrame:
    """Clean treatments of clean visits whose patient is unknown, with that patient id."""
    orphan_visits = orphan_appointment_rows(star).select("appointment_id", "patient_id")
    return star.treatments.join(orphan_visits, "appointment_id")


def run_metrics(tables: dict[str, DataFrame], star: Star) -> DataFrame:
    """One row of run counters whose laws account for every raw row.

    rows_extracted = invalid_records + duplicates_removed + rows_transformed and
    rows_loaded = rows_transformed - orphan_appointments - orphan_treatments
    - cascaded_treatments + dim_doctor rows.
    """
    return metrics_from_counts(raw_counts(tables), star)


def metrics_from_counts(raw: DataFrame, star: Star) -> DataFrame:
    """Run counters from a one-row frame of raw counts and a star."""
    clean = reduce(
        DataFrame.unionByName,
        [f.agg(_count().alias("n")) for f in (star.patients, star.visits, star.treatments)],
    ).agg(F.sum("n").cast("bigint").alias("rows_transformed"))
    orphans = _one_row(
        orphan_appointment_rows(star).agg(_count().alias("orphan_appointments")),
        orphan_treatment_rows(star).agg(_count().alias("orphan_treatments")),
        cascaded_treatment_rows(star).agg(_count().alias("cascaded_treatments")),
    )
    loaded = reduce(
        DataFrame.unionByName,
        [
            f.agg(_count().alias("n"))
            for f in (star.dim_patient, star.dim_appointment, star.dim_doctor, star.fact_treatment)
        ],
    ).agg(F.sum("n").cast("bigint").alias("rows_loaded"))
    return _one_row(raw, clean, orphans, loaded).select(
        "rows_extracted",
        "rows_transformed",
        "rows_loaded",
        "invalid_records",
        "duplicates_removed",
        "orphan_appointments",
        "orphan_treatments",
        "cascaded_treatments",
    )


def check_orphan_treatments(fact: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Fact rows whose visit is missing from the visit dimension, null visit ids included."""
    return fact.join(dim_appointment.select("appointment_id"), "appointment_id", "left_anti").agg(
        _count().alias("orphan_treatments")
    )


def check_duplicate_appointments(dim_appointment: DataFrame) -> DataFrame:
    """Non-null visit ids that occur more than once, with their row counts."""
    return (
        dim_appointment.where(F.col("appointment_id").isNotNull())
        .groupBy("appointment_id")
        .agg(_count().alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def check_visit_durations(dim_appointment: DataFrame) -> DataFrame:
    """Visits whose duration is missing or not positive."""
    d = F.col("visit_duration_minutes")
    return dim_appointment.agg(F.count_if(d.isNull() | (d <= 0)).alias("invalid_duration_count"))


def _is_blank(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if dict(df.dtypes)[column] == "string":
        return c.isNull() | (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") == "")
    return c.isNull()


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating rows for each declared primary key, foreign key and not-null column.

    Primary keys count rows whose key is null or repeated (every such row);
    foreign keys count rows whose non-null value has no parent; not-null
    counts null values, and for text also values that are blank after
    trimming, since a CSV load turns those into null.
    """
    parts = []
    for table, key in PRIMARY_KEYS:
        # One pass per table: rows are counted per key, and with them those that lack a value.
        df = tables[table]
        required = [c for t, c in NOT_NULL if t == table]
        per_key = df.groupBy(key).agg(_count().alias("k"), *[F.count_if(_is_blank(df, c)).alias(f"blank_{c}") for c in required])
        found = per_key.agg(
            F.sum(F.when(F.col(key).isNull() | (F.col("k") > 1), F.col("k")).otherwise(0)).alias("keys"),
            *[F.sum(f"blank_{c}").alias(f"blank_{c}") for c in required],
        )
        named = [(f"pk:{table}.{key}", "keys"), *[(f"not_null:{table}.{c}", f"blank_{c}") for c in required]]
        rows = F.array(*[F.struct(F.lit(name).alias("constraint_name"), F.col(c).alias("v")) for name, c in named])
        parts.append(found.select(F.lit(table).alias("table_name"), F.inline(rows)))
    for table, col, parent, pcol in FOREIGN_KEYS:
        child = tables[table].where(F.col(col).isNotNull()).select(col)
        keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull())
        missing = child.join(keys, col, "left_anti").agg(_count().alias("v"))
        parts.append(missing.select(F.lit(table).alias("table_name"), F.lit(f"fk:{table}.{col}").alias("constraint_name"), "v"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "constraint_name", F.coalesce("v", F.lit(0)).cast("bigint").alias("violations")
    )


def check_row_reconciliation(metrics: DataFrame, dim_doctor: DataFrame, dim_appointment: DataFrame, fact: DataFrame) -> DataFrame:
    """The three counter laws of a run, each with both sides and whether it holds."""
    doctors = dim_doctor.agg(_count().alias("doctors"))
    treatment_sum = dim_appointment.agg(F.coalesce(F.sum("treatment_count"), F.lit(0)).cast("bigint").alias("tsum"))
    fact_rows = fact.agg(_count().alias("frows"))
    m = metrics.crossJoin(doctors).crossJoin(treatment_sum).crossJoin(fact_rows)
    laws = F.array(
        F.struct(
            F.lit("extract_balance").alias("law"),
            F.col("rows_extracted").alias("left_value"),
            (F.col("invalid_records") + F.col("duplicates_removed") + F.col("rows_transformed")).alias("right_value"),
        ),
        F.struct(
            F.lit("load_balance").alias("law"),
            F.col("rows_loaded").alias("left_value"),
            (
                F.col("rows_transformed")
                - F.col("orphan_appointments")
                - F.col("orphan_treatments")
                - F.col("cascaded_treatments")
                + F.col("doctors")
            ).alias("right_value"),
        ),
        F.struct(
            F.lit("treatment_balance").alias("law"),
            F.col("tsum").alias("left_value"),
            F.col("frows").alias("right_value"),
        ),
    )
    return m.select(F.explode(laws).alias("l")).select(
        "l.law",
        F.col("l.left_value").cast("bigint").alias("left_value"),
        F.col("l.right_value").cast("bigint").alias("right_value"),
        (F.col("l.left_value") == F.col("l.right_value")).alias("holds"),
    )


def treatment_type_variants(raw_treatments: DataFrame) -> DataFrame:
    """Raw treatment labels that differ from another label only in case or surrounding white space.

    The cleaning keeps such labels apart; this report shows which ones would
    merge under trimming and lower-casing, with each label's raw row count
    (repeats and invalid rows included).
    """
    labels = (
        raw_treatments.where(F.col("treatment_type").isNotNull())
        .groupBy(F.col("treatment_type").alias("raw_label"))
        .agg(_count().alias("row_count"))
        .withColumn("folded_label", fold_label("raw_label"))
    )
    shared = labels.groupBy("folded_label").agg(_count().alias("labels")).where(F.col("labels") > 1)
    return labels.join(shared.select("folded_label"), "folded_label").select("folded_label", "raw_label", "row_count")


# Reference SQL (DuckDB dialect) over the raw tables, through the cleaning and
# star CTEs; the tests compare the queries above with it.
QUALITY_REPORT_SQL = """
SELECT 'patients' AS table_name, count(*) AS row_count, '' AS missing_columns,
       count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE patient_name IS NULL)
       + count(*) FILTER (WHERE dob IS NULL) + count(*) FILTER (WHERE gender IS NULL) AS missing_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, patient_name, dob, gender FROM patients))
       AS duplicate_rows
FROM patients
UNION ALL
SELECT 'appointments', count(*), '',
       count(*) FILTER (WHERE appointment_id IS NULL) + count(*) FILTER (WHERE patient_id IS NULL)
       + count(*) FILTER (WHERE doctor_id IS NULL) + count(*) FILTER (WHERE start_time IS NULL)
       + count(*) FILTER (WHERE end_time IS NULL),
       count(*) - (SELECT count(*) FROM (
         SELECT DISTINCT appointment_id, patient_id, doctor_id, start_time, end_time FROM appointments))
FROM appointments
UNION ALL
SELECT 'treatments', count(*), '',
       count(*) FILTER (WHERE treatment_id IS NULL) + count(*) FILTER (WHERE appointment_id IS NULL)
       + count(*) FILTER (WHERE treatment_type IS NULL) + count(*) FILTER (WHERE duration_minutes IS NULL)
       + count(*) FILTER (WHERE cost IS NULL),
       count(*) - (SELECT count(*) FROM (
         SELECT DISTINCT treatment_id, appointment_id, treatment_type, duration_minutes, cost FROM treatments))
FROM treatments
"""

ORPHAN_APPOINTMENT_ROWS_SQL = with_star(
    """SELECT appointment_id, patient_id, doctor_id, start_time, end_time, visit_duration_minutes
FROM clean_appointments WHERE patient_id NOT IN (SELECT patient_id FROM clean_patients)"""
)
ORPHAN_TREATMENT_ROWS_SQL = with_star(
    """SELECT treatment_id, appointment_id, treatment_type, duration_minutes, cost
FROM clean_treatments WHERE appointment_id NOT IN (SELECT appointment_id FROM clean_appointments)"""
)
CASCADED_TREATMENT_ROWS_SQL = with_star(
    """SELECT t.treatment_id, t.appointment_id, t.treatment_type, t.duration_minutes, t.cost, a.patient_id
FROM clean_treatments t JOIN clean_appointments a USING (appointment_id)
WHERE a.patient_id NOT IN (SELECT patient_id FROM clean_patients)"""
)

_METRICS_CTE = """, metrics AS (
  SELECT (SELECT count(*) FROM patients) + (SELECT count(*) FROM appointments) + (SELECT count(*) FROM treatments)
           AS rows_extracted,
         (SELECT count(*) FROM clean_patients) + (SELECT count(*) FROM clean_appointments)
           + (SELECT count(*) FROM clean_treatments) AS rows_transformed,
         (SELECT count(*) FROM dim_patient) + (SELECT count(*) FROM dim_appointment)
           + (SELECT count(*) FROM dim_doctor) + (SELECT count(*) FROM fact_treatment) AS rows_loaded,
         (SELECT count(*) FROM patients) - (SELECT count(*) FROM valid_patients)
           + (SELECT count(*) FROM appointments) - (SELECT count(*) FROM valid_appointments)
           + (SELECT count(*) FROM treatments) - (SELECT count(*) FROM valid_treatments) AS invalid_records,
         (SELECT count(*) FROM valid_patients) - (SELECT count(*) FROM clean_patients)
           + (SELECT count(*) FROM valid_appointments) - (SELECT count(*) FROM clean_appointments)
           + (SELECT count(*) FROM valid_treatments) - (SELECT count(*) FROM clean_treatments) AS duplicates_removed,
         (SELECT count(*) FROM clean_appointments
           WHERE patient_id NOT IN (SELECT patient_id FROM clean_patients)) AS orphan_appointments,
         (SELECT count(*) FROM clean_treatments
           WHERE appointment_id NOT IN (SELECT appointment_id FROM clean_appointments)) AS orphan_treatments,
         (SELECT count(*) FROM clean_treatments t JOIN clean_appointments a USING (appointment_id)
           WHERE a.patient_id NOT IN (SELECT patient_id FROM clean_patients)) AS cascaded_treatments)
"""

RUN_METRICS_SQL = with_star(_METRICS_CTE + "SELECT * FROM metrics")

CHECK_ORPHAN_TREATMENTS_SQL = with_star(
    """SELECT count(*) AS orphan_treatments FROM fact_treatment f
WHERE NOT EXISTS (SELECT 1 FROM dim_appointment a WHERE a.appointment_id = f.appointment_id)"""
)
CHECK_DUPLICATE_APPOINTMENTS_SQL = with_star(
    """SELECT appointment_id, count(*) AS duplicate_count FROM dim_appointment
WHERE appointment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
)
CHECK_VISIT_DURATIONS_SQL = with_star(
    """SELECT count(*) FILTER (WHERE visit_duration_minutes IS NULL OR visit_duration_minutes <= 0)
       AS invalid_duration_count FROM dim_appointment"""
)
CHECK_ROW_RECONCILIATION_SQL = with_star(
    _METRICS_CTE
    + """, sides AS (
  SELECT 'extract_balance' AS law, rows_extracted AS left_value,
         invalid_records + duplicates_removed + rows_transformed AS right_value FROM metrics
  UNION ALL
  SELECT 'load_balance', rows_loaded, rows_transformed - orphan_appointments - orphan_treatments
         - cascaded_treatments + (SELECT count(*) FROM dim_doctor) FROM metrics
  UNION ALL
  SELECT 'treatment_balance', (SELECT sum(treatment_count) FROM dim_appointment), (SELECT count(*) FROM fact_treatment))
SELECT law, CAST(left_value AS BIGINT) AS left_value, CAST(right_value AS BIGINT) AS right_value,
       left_value = right_value AS holds FROM sides"""
)

TREATMENT_TYPE_VARIANTS_SQL = """
WITH labels AS (
  SELECT treatment_type AS raw_label, count(*) AS row_count,
         lower(regexp_replace(treatment_type, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g'))
           AS folded_label
  FROM treatments WHERE treatment_type IS NOT NULL GROUP BY treatment_type)
SELECT folded_label, raw_label, row_count FROM labels
WHERE folded_label IN (SELECT folded_label FROM labels GROUP BY folded_label HAVING count(*) > 1)
"""

CHECK_CONSTRAINTS_SQL = with_star(
    """, pk AS (
  SELECT 'dim_patient' AS t, 'pk:dim_patient.patient_id' AS c,
         (SELECT count(*) FROM dim_patient WHERE patient_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_patient WHERE patient_id IS NOT NULL
            GROUP BY patient_id HAVING count(*) > 1)) AS v
  UNION ALL SELECT 'dim_doctor', 'pk:dim_doctor.doctor_id',
         (SELECT count(*) FROM dim_doctor WHERE doctor_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_doctor WHERE doctor_id IS NOT NULL
            GROUP BY doctor_id HAVING count(*) > 1))
  UNION ALL SELECT 'dim_appointment', 'pk:dim_appointment.appointment_id',
         (SELECT count(*) FROM dim_appointment WHERE appointment_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_appointment WHERE appointment_id IS NOT NULL
            GROUP BY appointment_id HAVING count(*) > 1))
  UNION ALL SELECT 'fact_treatment', 'pk:fact_treatment.treatment_id',
         (SELECT count(*) FROM fact_treatment WHERE treatment_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fact_treatment WHERE treatment_id IS NOT NULL
            GROUP BY treatment_id HAVING count(*) > 1))
  UNION ALL SELECT 'dim_appointment', 'fk:dim_appointment.patient_id',
         (SELECT count(*) FROM dim_appointment WHERE patient_id IS NOT NULL
            AND patient_id NOT IN (SELECT patient_id FROM dim_patient WHERE patient_id IS NOT NULL))
  UNION ALL SELECT 'dim_appointment', 'fk:dim_appointment.doctor_id',
         (SELECT count(*) FROM dim_appointment WHERE doctor_id IS NOT NULL
            AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor WHERE doctor_id IS NOT NULL))
  UNION ALL SELECT 'fact_treatment', 'fk:fact_treatment.appointment_id',
         (SELECT count(*) FROM fact_treatment WHERE appointment_id IS NOT NULL
            AND appointment_id NOT IN (SELECT appointment_id FROM dim_appointment WHERE appointment_id IS NOT NULL))
  UNION ALL SELECT 'dim_patient', 'not_null:dim_patient.patient_name',
         (SELECT count(*) FROM dim_patient WHERE patient_name IS NULL
            OR regexp_replace(patient_name, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g') = '')
  UNION ALL SELECT 'dim_appointment', 'not_null:dim_appointment.patient_id',
         (SELECT count(*) FROM dim_appointment WHERE patient_id IS NULL)
  UNION ALL SELECT 'dim_appointment', 'not_null:dim_appointment.doctor_id',
         (SELECT count(*) FROM dim_appointment WHERE doctor_id IS NULL)
  UNION ALL SELECT 'dim_appointment', 'not_null:dim_appointment.start_time',
         (SELECT count(*) FROM dim_appointment WHERE start_time IS NULL)
  UNION ALL SELECT 'dim_appointment', 'not_null:dim_appointment.end_time',
         (SELECT count(*) FROM dim_appointment WHERE end_time IS NULL)
  UNION ALL SELECT 'fact_treatment', 'not_null:fact_treatment.appointment_id',
         (SELECT count(*) FROM fact_treatment WHERE appointment_id IS NULL))
SELECT t AS table_name, c AS constraint_name, CAST(v AS BIGINT) AS violations FROM pk"""
)
