"""Build the four star tables from the three intake tables.

Flow, all lazy until a sink acts on it::

    clean patients ───────────────────────────────────────────► dim_patient
          │ semi                                                  ▲ frequent flag
    clean visits ──► kept visits ─► + rollup, month, overlap ─► dim_appointment ─► dim_doctor
                         │ semi          ▲ rollup
    clean treatments ──► kept treatments ┴─► + p99 flag, load time ─► fact_treatment

Orphans are cut by a cascade of semi joins: visits whose patient is clean,
then treatments whose visit survived. Hot keys (a walk-in patient with a tenth
of the visits, a ward stay with a tenth of the treatments) sit on the large
side of these joins, where adaptive execution splits skewed partitions; the
small side has one row per key after deduplication.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import doctor_label
from ..functions.timefn import hour_bucket, month_key, ntz_literal
from ..operators.percentile import exact_percentiles
from ..operators.sequence import previous_value
from ..schemas import SOURCE_ORDER
from .cleaning import clean_with_source

DIM_APPOINTMENT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "doctor_id",
    "start_time",
    "end_time",
    "visit_duration_minutes",
    "total_treatment_cost",
    "avg_treatment_cost",
    "treatment_count",
    "total_treatment_duration",
    "appointment_month",
    "has_overlap",
)
DIM_PATIENT_COLUMNS = ("patient_id", "patient_name", "dob", "gender", "is_frequent_visitor", "signup_month")
FACT_COLUMNS = (
    "treatment_id",
    "appointment_id",
    "treatment_type",
    "duration_minutes",
    "cost",
    "is_high_cost_outlier",
    "load_timestamp",
)

DEFAULT_FREQUENT_THRESHOLD = 3
HIGH_COST_FRACTION = 0.99


@dataclass
class Star:
    """Clean inputs (with provenance) and the four star tables of one build."""

    patients: DataFrame
    visits: DataFrame
    treatments: DataFrame
    kept_visits: DataFrame
    kept_treatments: DataFrame
    dim_appointment: DataFrame
    dim_patient: DataFrame
    dim_doctor: DataFrame
    fact_treatment: DataFrame


def latest_ingest(tables: dict[str, DataFrame]) -> DataFrame:
    """One row, ``load_time``: the latest ``ingested_at`` over the intake tables.

    Used as the load time when a caller gives none, so rebuilding from the
    same files stamps the same value.
    """
    parts = [t.select(F.max("ingested_at").alias("m")) for t in tables.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.max("m").cast("timestamp_ntz").alias("load_time"))


def treatment_rollup(treatments: DataFrame) -> DataFrame:
    """Per visit: total and mean cost, treatment count and total minutes.

    A partially aggregated ``groupBy``, so a visit with millions of treatments
    is combined on the map side before its shuffle.
    """
    return (
        treatments.where(F.col("appointment_id").isNotNull())
        .groupBy("appointment_id")
        .agg(
            F.sum("cost").alias("total_treatment_cost"),
            F.avg("cost").alias("avg_treatment_cost"),
            F.count("treatment_id").alias("treatment_count"),
            F.sum("duration_minutes").alias("total_treatment_duration"),
        )
    )


def flag_overlaps(visits: DataFrame) -> DataFrame:
    """Add ``has_overlap``: the visit starts before the patient's previous visit ends.

    Visits are ordered by start time, then file position. Only the immediately
    previous visit counts, touching ends do not overlap, and a first visit is
    false. The look-back is split by start hour so a hot patient spreads over
    many tasks.
    """
    order = ["start_time", *SOURCE_ORDER]
    bucketed = visits.withColumn("_hour", hour_bucket("start_time"))
    with_prev = previous_value(bucketed, "patient_id", "_hour", order, "end_time", "_prev_end")
    return with_prev.withColumn(
        "has_overlap", F.coalesce(F.col("start_time") < F.col("_prev_end"), F.lit(False))
    ).drop("_hour", "_prev_end")


def build_dim_appointment(kept_visits: DataFrame, treatments: DataFrame) -> DataFrame:
    """Kept visits with their treatment rollup (0 when none), month and overlap flag.

    ``treatments`` are all clean treatments: a kept visit keeps all of its own, so they are rolled
    up before any join, and a visit with very many of them reaches the join as one row.
    """
    rollup = treatment_rollup(treatments)
    zeros = {"total_treatment_cost": 0.0, "avg_treatment_cost": 0.0, "treatment_count": 0, "total_treatment_duration": 0.0}
    with_rollup = kept_visits.join(rollup, "appointment_id", "left").fillna(zeros)
    with_month = with_rollup.withColumn("appointment_month", month_key("start_time"))
    return flag_overlaps(with_month).select(*DIM_APPOINTMENT_COLUMNS)


def frequent_patients(dim_appointment: DataFrame, threshold: int = DEFAULT_FREQUENT_THRESHOLD) -> DataFrame:
    """Distinct patient ids with more than ``threshold`` visits in some calendar month."""
    monthly = dim_appointment.groupBy("patient_id", "appointment_month").agg(F.count(F.lit(1)).alias("n"))
    return monthly.where(F.col("n") > threshold).select("patient_id").distinct()


def build_dim_patient(
    patients: DataFrame, dim_appointment: DataFrame, threshold: int = DEFAULT_FREQUENT_THRESHOLD
) -> DataFrame:
    """Every clean patient with ``is_frequent_visitor`` (never null) and birth-month ``signup_month``."""
    frequent = frequent_patients(dim_appointment, threshold).withColumn("_frequent", F.lit(True))
    return (
        patients.join(frequent, "patient_id", "left")
        .withColumn("is_frequent_visitor", F.coalesce(F.col("_frequent"), F.lit(False)))
        .withColumn("signup_month", month_key("dob"))
        .select(*DIM_PATIENT_COLUMNS)
    )


def build_dim_doctor(dim_appointment: DataFrame) -> DataFrame:
    """Distinct doctors of surviving visits, named ``Doctor <id>``."""
    return (
        dim_appointment.select("doctor_id")
        .where(F.col("doctor_id").isNotNull())
        .distinct()
        .withColumn("doctor_name", doctor_label("doctor_id"))
    )


def cost_threshold(treatments: DataFrame, fraction: float = HIGH_COST_FRACTION) -> DataFrame:
    """One row, ``threshold``: the exact ``fraction`` percentile of cost, 0 without rows."""
    p = exact_percentiles(treatments, "cost", [fraction], ["p"])
    return p.select(F.coalesce(F.col("p"), F.lit(0.0)).alias("threshold"))


def _load_time_column(load_time: dt.datetime | Column) -> Column:
    if isinstance(load_time, Column):
        return load_time.cast("timestamp_ntz")
    return ntz_literal(load_time)


def build_fact_treatment(kept_treatments: DataFrame, load_time: dt.datetime | Column | DataFrame) -> DataFrame:
    """Kept treatments flagged ``cost >= p99`` (ties flagged) and stamped with one load time.

    The threshold is a scalar subquery over the same treatments. ``load_time``
    is a timestamp, a column expression, or a one-row frame with a
    ``load_time`` column.
    """
    # Scalar subqueries rather than joins: a query that never reads the flag or
    # the load time prunes them, and with them the percentile and ingest scans.
    flagged = kept_treatments.withColumn("is_high_cost_outlier", F.col("cost") >= cost_threshold(kept_treatments).scalar())
    if isinstance(load_time, DataFrame):
        stamp = load_time.select("load_time").scalar()
    else:
        stamp = _load_time_column(load_time)
    return flagged.withColumn("load_timestamp", stamp).select(*FACT_COLUMNS)


class LazyStar:
    """A star whose tables are planned only when first read.

    Analysing a Spark plan costs driver time, so a query that needs only the
    fact table never plans the patient or doctor dimensions.
    """

    def __init__(self, patients, visits, treatments, load_time, threshold=DEFAULT_FREQUENT_THRESHOLD):
        self.patients = patients
        self.visits = visits
        self.treatments = treatments
        self._load_time = load_time
        self._threshold = threshold

    @cached_property
    def kept_visits(self) -> DataFrame:
        return self.visits.join(self.patients.select("patient_id"), "patient_id", "left_semi")

    @cached_property
    def kept_treatments(self) -> DataFrame:
        return self.treatments.join(self.kept_visits.select("appointment_id"), "appointment_id", "left_semi")

    @cached_property
    def dim_appointment(self) -> DataFrame:
        return build_dim_appointment(self.kept_visits, self.treatments)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return build_dim_patient(self.patients.drop(*SOURCE_ORDER, "ingested_at"), self.dim_appointment, self._threshold)

    @cached_property
    def dim_doctor(self) -> DataFrame:
        return build_dim_doctor(self.dim_appointment)

    @cached_property
    def fact_treatment(self) -> DataFrame:
        load_time = self._load_time() if callable(self._load_time) else self._load_time
        return build_fact_treatment(self.kept_treatments, load_time)


def build_star_from_clean(
    patients: DataFrame,
    visits: DataFrame,
    treatments: DataFrame,
    load_time: dt.datetime | Column | DataFrame,
    threshold: int = DEFAULT_FREQUENT_THRESHOLD,
) -> LazyStar:
    """Plan the star from clean tables that still carry their provenance columns."""
    return LazyStar(patients, visits, treatments, load_time, threshold)


def build_star(
    tables: dict[str, DataFrame],
    load_time: dt.datetime | Column | DataFrame | None = None,
    threshold: int = DEFAULT_FREQUENT_THRESHOLD,
) -> LazyStar:
    """Plan the whole star from the raw ``patients``, ``appointments`` and ``treatments`` frames.

    Without ``load_time`` the latest ``ingested_at`` of the inputs is used.
    Tables are planned on first access.
    """
    return LazyStar(
        clean_with_source(tables["patients"], "patients"),
        clean_with_source(tables["appointments"], "appointments"),
        clean_with_source(tables["treatments"], "treatments"),
        (lambda: latest_ingest(tables)) if load_time is None else load_time,
        threshold,
    )


# Reference SQL (DuckDB dialect): the star tables as CTEs after the cleaning
# CTEs, stating the cascade, rollup, overlap look-back, frequent flag and p99
# flag independently of the Spark plan above.
STAR_TABLES_SQL = """
kept_visits AS (
  SELECT * FROM clean_appointments WHERE patient_id IN (SELECT patient_id FROM clean_patients)),
kept_treatments AS (
  SELECT * FROM clean_treatments WHERE appointment_id IN (SELECT appointment_id FROM kept_visits)),
rollup AS (
  SELECT appointment_id, sum(cost) AS total_treatment_cost, avg(cost) AS avg_treatment_cost,
         count(treatment_id) AS treatment_count, sum(duration_minutes) AS total_treatment_duration
  FROM kept_treatments GROUP BY appointment_id),
dim_appointment AS (
  SELECT v.appointment_id, v.patient_id, v.doctor_id, v.start_time, v.end_time, v.visit_duration_minutes,
         coalesce(r.total_treatment_cost, 0.0) AS total_treatment_cost,
         coalesce(r.avg_treatment_cost, 0.0) AS avg_treatment_cost,
         coalesce(r.treatment_count, 0) AS treatment_count,
         coalesce(r.total_treatment_duration, 0.0) AS total_treatment_duration,
         strftime(v.start_time, '%Y-%m') AS appointment_month,
         coalesce(v.start_time < lag(v.end_time) OVER (
             PARTITION BY v.patient_id ORDER BY v.start_time, v.src_file, v.src_line), false) AS has_overlap
  FROM kept_visits v LEFT JOIN rollup r USING (appointment_id)),
frequent AS (
  SELECT DISTINCT patient_id FROM (
    SELECT patient_id, appointment_month, count(*) AS n FROM dim_appointment GROUP BY ALL) WHERE n > 3),
dim_patient AS (
  SELECT p.patient_id, p.patient_name, p.dob, p.gender,
         p.patient_id IN (SELECT patient_id FROM frequent) AS is_frequent_visitor,
         strftime(p.dob, '%Y-%m') AS signup_month
  FROM clean_patients p),
dim_doctor AS (
  SELECT DISTINCT doctor_id, 'Doctor ' || CAST(doctor_id AS VARCHAR) AS doctor_name FROM dim_appointment),
cost_p99 AS (
  SELECT coalesce(quantile_cont(CAST(cost AS DOUBLE), 0.99), 0.0) AS threshold FROM kept_treatments),
load_time AS (
  SELECT max(m) AS load_time FROM (
    SELECT max(ingested_at) AS m FROM patients UNION ALL SELECT max(ingested_at) FROM appointments
    UNION ALL SELECT max(ingested_at) FROM treatments)),
fact_treatment AS (
  SELECT t.treatment_id, t.appointment_id, t.treatment_type, t.duration_minutes, t.cost,
         t.cost >= (SELECT threshold FROM cost_p99) AS is_high_cost_outlier,
         (SELECT load_time FROM load_time) AS load_timestamp
  FROM kept_treatments t)
"""


def with_star(select: str) -> str:
    """Reference SQL: ``select`` over the cleaning and star CTEs."""
    from .cleaning import CLEAN_TABLES_SQL

    return f"WITH {CLEAN_TABLES_SQL}, {STAR_TABLES_SQL}\n{select}"


DIM_APPOINTMENT_SQL = with_star("SELECT * FROM dim_appointment")
DIM_PATIENT_SQL = with_star("SELECT * FROM dim_patient")
DIM_DOCTOR_SQL = with_star("SELECT * FROM dim_doctor")
FACT_TREATMENT_SQL = with_star("SELECT * FROM fact_treatment")
