"""Runnable queries: each takes a session and the folder holding the intake tables.

Every function reads ``patients``, ``appointments`` and ``treatments`` (and,
where named, ``run_history`` or ``landing_lines``) as Parquet from ``source``
and returns a DataFrame; nothing runs until the caller acts on it, except
for jobs that write (marked in their docstrings).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.timefn import ntz_literal
from .plans import (
    analytics,
    anomalies,
    approx,
    changes,
    cleaning,
    extract,
    linkage,
    matching,
    pipeline,
    quality,
    workload,
)
from .plans.cleaning import COERCERS
from .plans.star import LazyStar, Star, build_star, build_star_from_clean, latest_ingest
from .schemas import RAW_COLUMNS, STAR_TABLES
from .session import checkpoint_root, materialize, run_together, work_location
from .sources import landing, versions, warehouse
from .sources.raw import read_intake, read_table

#: Intake before this moment makes up the old star of the change feed and of the first published version.
DEFAULT_CUT_OFF = dt.datetime(2025, 12, 1)


def _star(spark: SparkSession, source: str) -> Star:
    """The star over the tables that ``source`` holds now; each query plans only the parts it reads."""
    return build_star(read_intake(spark, source))


def _reported(report: DataFrame, name: str) -> DataFrame:
    """Work a report of a few rows out once, write it as a CSV file to a fresh folder and return it."""
    rows = materialize(report, name)
    warehouse.write_report(rows, work_location(report.sparkSession, name))
    return rows


# Cleaning -----------------------------------------------------------------


def clean_patients(spark: SparkSession, source: str) -> DataFrame:
    """First valid row per patient id in file order, coerced and normalised."""
    return cleaning.clean_patients(read_intake(spark, source)["patients"])


def clean_appointments(spark: SparkSession, source: str) -> DataFrame:
    """First valid visit per visit id in file order, with fractional minutes."""
    return cleaning.clean_appointments(read_intake(spark, source)["appointments"])


def clean_treatments(spark: SparkSession, source: str) -> DataFrame:
    """First valid treatment per treatment id in file order."""
    return cleaning.clean_treatments(read_intake(spark, source)["treatments"])


def invalid_record_report(spark: SparkSession, source: str) -> DataFrame:
    """Rejected raw rows by table and first failing rule."""
    return cleaning.invalid_record_report(read_intake(spark, source))


def quarantine_invalid_rows(spark: SparkSession, source: str) -> DataFrame:
    """Writes: every rejected raw row with reason, provenance and raw values, to a fresh quarantine folder."""
    return materialize(cleaning.quarantine_invalid_rows(read_intake(spark, source)), "quarantine")


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Keys with several valid rows and the row keep-first kept."""
    return cleaning.duplicate_key_report(read_intake(spark, source))


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Writes: the raw profile before cleaning: rows, missing columns, null cells, repeats."""
    return _reported(quality.quality_report(read_intake(spark, source)), "quality-report")


# Star tables ----------------------------------------------------------------


def dim_appointment(spark: SparkSession, source: str) -> DataFrame:
    """Visit dimension: kept visits with rollup, month and overlap flag."""
    return _star(spark, source).dim_appointment


def dim_patient(spark: SparkSession, source: str) -> DataFrame:
    """Patient dimension: every clean patient with frequent flag and birth month."""
    return _star(spark, source).dim_patient


def dim_doctor(spark: SparkSession, source: str) -> DataFrame:
    """Doctor dimension: doctors of surviving visits."""
    return _star(spark, source).dim_doctor


def fact_treatment(spark: SparkSession, source: str) -> DataFrame:
    """Treatment fact: kept treatments with p99 flag, stamped with the latest ingest time."""
    return _star(spark, source).fact_treatment


def run_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Writes: one row of run counters."""
    return _reported(quality.run_metrics(read_intake(spark, source), _star(spark, source)), "run-metrics")


def orphan_appointment_rows(spark: SparkSession, source: str) -> DataFrame:
    """Clean visits whose patient is not a clean patient."""
    star = _star(spark, source)
    return quality.orphan_appointment_rows(star).select(*cleaning.CLEAN_COLUMNS["appointments"])


def orphan_treatment_rows(spark: SparkSession, source: str) -> DataFrame:
    """Clean treatments whose visit is not a clean visit, before the cascade."""
    star = _star(spark, source)
    return quality.orphan_treatment_rows(star).select(*cleaning.CLEAN_COLUMNS["treatments"])


def cascaded_treatment_rows(spark: SparkSession, source: str) -> DataFrame:
    """Clean treatments lost only because their visit's patient is unknown."""
    star = _star(spark, source)
    return quality.cascaded_treatment_rows(star).select(*cleaning.CLEAN_COLUMNS["treatments"], "patient_id")


# Analytics ------------------------------------------------------------------


def most_common_treatments(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows per treatment type, most common first."""
    return analytics.most_common_treatments(_star(spark, source).fact_treatment)


def average_visits_per_patient(spark: SparkSession, source: str) -> DataFrame:
    """Mean visits among patients with visits."""
    return analytics.average_visits_per_patient(_star(spark, source).dim_appointment)


def monthly_appointment_trend(spark: SparkSession, source: str) -> DataFrame:
    """Visits per month of start."""
    return analytics.monthly_appointment_trend(_star(spark, source).dim_appointment)


def total_cost_per_patient(spark: SparkSession, source: str) -> DataFrame:
    """Total treatment cost per patient with visits."""
    s = _star(spark, source)
    return analytics.total_cost_per_patient(s.dim_patient, s.dim_appointment)


def average_duration_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Mean treatment minutes per type."""
    return analytics.average_duration_by_type(_star(spark, source).fact_treatment)


def overlapping_appointments(spark: SparkSession, source: str) -> DataFrame:
    """Visits overlapping the patient's previous visit."""
    s = _star(spark, source)
    return analytics.overlapping_appointments(s.dim_patient, s.dim_appointment)


def frequent_visit_months(spark: SparkSession, source: str) -> DataFrame:
    """Patient-months with more than three visits."""
    return analytics.frequent_visit_months(_star(spark, source).dim_appointment)


def treatments_per_doctor(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows per doctor."""
    s = _star(spark, source)
    return analytics.treatments_per_doctor(s.dim_doctor, s.dim_appointment)


def treatment_cost_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows at or above the recomputed exact p99 cost."""
    return analytics.treatment_cost_outliers(_star(spark, source).fact_treatment)


def signup_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Patients and treatments per birth-month cohort."""
    s = _star(spark, source)
    return analytics.signup_cohorts(s.dim_patient, s.dim_appointment)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Share of each birth-month cohort with visits in two or more months."""
    s = _star(spark, source)
    return analytics.cohort_retention(s.dim_patient, s.dim_appointment)


def business_summary(spark: SparkSession, source: str) -> DataFrame:
    """Writes: one-row statistics of the star."""
    s = _star(spark, source)
    return _reported(analytics.business_summary(s.fact_treatment, s.dim_appointment), "business-summary")


def monthly_visit_counts(spark: SparkSession, source: str) -> DataFrame:
    """Visits per patient and month."""
    return analytics.monthly_visit_counts(_star(spark, source).dim_appointment)


def visits_without_treatments(spark: SparkSession, source: str) -> DataFrame:
    """Surviving visits with no surviving treatment."""
    return analytics.visits_without_treatments(_star(spark, source).dim_appointment)


def patients_without_visits(spark: SparkSession, source: str) -> DataFrame:
    """Clean patients with no surviving visit."""
    s = _star(spark, source)
    return analytics.patients_without_visits(s.dim_patient, s.dim_appointment)


def patient_visit_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per-patient visit history summary."""
    return analytics.patient_visit_summary(_star(spark, source).dim_appointment)


def doctor_monthly_workload(spark: SparkSession, source: str) -> DataFrame:
    """Per doctor and month workload."""
    s = _star(spark, source)
    return analytics.doctor_monthly_workload(s.dim_appointment)


def cost_by_type_and_month(spark: SparkSession, source: str) -> DataFrame:
    """Treatment count and cost per type and visit month."""
    s = _star(spark, source)
    return analytics.cost_by_type_and_month(s.fact_treatment, s.dim_appointment)


def high_cost_patients(spark: SparkSession, source: str) -> DataFrame:
    """Patients with flagged high-cost treatments."""
    s = _star(spark, source)
    return analytics.high_cost_patients(s.dim_patient, s.dim_appointment, s.fact_treatment)


def gender_mix(spark: SparkSession, source: str) -> DataFrame:
    """Patients and frequent visitors per cleaned gender."""
    return analytics.gender_mix(_star(spark, source).dim_patient)


def type_cost_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Exact cost percentiles per treatment type."""
    return analytics.type_cost_percentiles(_star(spark, source).fact_treatment)


def overlap_chains(spark: SparkSession, source: str) -> DataFrame:
    """Chains of transitively overlapping visits per patient."""
    return analytics.overlap_chains(_star(spark, source).dim_appointment)


# Checks -------------------------------------------------------------------


def check_orphan_treatments(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows without a visit in the visit dimension."""
    s = _star(spark, source)
    return quality.check_orphan_treatments(s.fact_treatment, s.dim_appointment)


def check_duplicate_appointments(spark: SparkSession, source: str) -> DataFrame:
    """Visit ids occurring more than once in the visit dimension."""
    return quality.check_duplicate_appointments(_star(spark, source).dim_appointment)


def check_visit_durations(spark: SparkSession, source: str) -> DataFrame:
    """Visits with missing or non-positive duration."""
    return quality.check_visit_durations(_star(spark, source).dim_appointment)


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Violations per declared key and not-null constraint of the star."""
    return quality.check_constraints(_star_tables(_written_star(read_intake(spark, source), "checked")))


def check_row_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """The run's counter laws, each with both sides."""
    s = _star(spark, source)
    metrics = quality.run_metrics(read_intake(spark, source), s)
    return quality.check_row_reconciliation(metrics, s.dim_doctor, s.dim_appointment, s.fact_treatment)


# Sources and sinks -------------------------------------------------------


def read_raw_csv(spark: SparkSession, source: str) -> DataFrame:
    """Landed CSV lines parsed the way the intake job reads them."""
    return landing.read_raw_csv(read_table(spark, source, "landing_lines"))


def read_staged_csv(spark: SparkSession, source: str) -> DataFrame:
    """Landed CSV lines parsed with the warehouse stage format."""
    return landing.read_staged_csv(read_table(spark, source, "landing_lines"))


def land_bronze(spark: SparkSession, source: str) -> DataFrame:
    """Writes: lands every delivered line under a fresh bronze folder; returns the landed rows."""
    return landing.land_bronze(read_table(spark, source, "landing_lines"), work_location(spark, "bronze"))


def write_silver(spark: SparkSession, source: str) -> DataFrame:
    """Writes: the four star tables (Parquet and CSV) and the run metrics under a fresh silver folder."""
    tables = read_intake(spark, source)
    s = _written_star(tables, "built")
    metrics = quality.run_metrics(tables, s)
    return warehouse.write_silver(_star_tables(s), work_location(spark, "silver"), csv_export=True, metrics=metrics)


def publish_silver(spark: SparkSession, source: str) -> DataFrame:
    """Writes: builds silver in one fresh folder, then publishes exactly the four tables to another."""
    s = _star(spark, source)
    silver = work_location(spark, "silver")
    warehouse.write_silver({name: getattr(s, name) for name in STAR_TABLES}, silver)
    return warehouse.publish_silver(spark, silver, work_location(spark, "published"))


def load_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Writes: silver CSV export, then the typed gold tables loaded from it by column name."""
    s = _star(spark, source)
    silver = work_location(spark, "silver")
    warehouse.write_silver({name: getattr(s, name) for name in STAR_TABLES}, silver, csv_export=True)
    gold = warehouse.create_star_schema(spark, work_location(spark, "gold"))
    return warehouse.load_by_name(spark, f"{silver}/csv", database=gold)


def gold_from_csv(spark: SparkSession, source: str) -> DataFrame:
    """Writes: delivered CSV files cleaned, built into the star and loaded into the gold tables; returns the gold facts."""
    gold = pipeline.gold_from_csv(
        spark,
        read_table(spark, source, "delivery_lines"),
        work_location(spark, "delivery"),
        history=read_table(spark, source, "run_history"),
    )
    return spark.table(f"{gold}.fact_treatment")


def append_audit_log(spark: SparkSession, source: str) -> DataFrame:
    """Writes: seeds an audit log from ``run_history`` and appends this run's counters."""
    tables = read_intake(spark, source)
    run_time = pipeline.latest_ingest_time(tables)
    metrics = quality.run_metrics(tables, build_star(tables, run_time))
    audit = work_location(spark, "audit")
    warehouse.seed_audit_log(read_table(spark, source, "run_history"), audit)
    return pipeline.created_row(warehouse.append_audit_log(spark, audit, metrics, run_time))


def star_schema_build(spark: SparkSession, source: str) -> DataFrame:
    """Writes: the whole star build into a fresh folder; returns the appended audit row.

    The run time is the latest ``ingested_at`` of the inputs and the audit log
    starts from ``run_history``.
    """
    tables = read_intake(spark, source)
    run_time = pipeline.latest_ingest_time(tables)
    audit = pipeline.star_schema_build(
        spark,
        tables,
        work_location(spark, "star"),
        run_time,
        history=read_table(spark, source, "run_history"),
    )
    return pipeline.created_row(audit)


# History, changes and versions --------------------------------------------------------------


def dim_patient_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each patient's record with its period of validity."""
    return changes.dim_patient_history(read_table(spark, source, "patients"))


def _written_star(tables: dict[str, DataFrame], purpose: str) -> LazyStar:
    """The star over ``tables``, written once: readers of several star tables don't work them out again.

    Each raw table is parsed once, into clean tables that tell which rows enter the star. The patient
    and doctor dimensions are derived from the written visit dimension.
    """
    location = work_location(tables["patients"].sparkSession, purpose)
    clean, _ = pipeline.write_clean_tables({t: COERCERS[t](tables[t]) for t in RAW_COLUMNS}, location)
    s = build_star_from_clean(clean["patients"], clean["appointments"], clean["treatments"], latest_ingest(tables))
    s.kept_visits, s.kept_treatments = (clean[t].where(F.col("lost").isNull()) for t in ("appointments", "treatments"))
    s.dim_appointment, s.fact_treatment = run_together(
        lambda: materialize(s.dim_appointment, f"{purpose}-visits"), lambda: materialize(s.fact_treatment, f"{purpose}-facts")
    )
    s.dim_patient, s.dim_doctor = run_together(
        lambda: materialize(s.dim_patient, f"{purpose}-patients"), lambda: materialize(s.dim_doctor, f"{purpose}-doctors")
    )
    return s


def _star_tables(star: LazyStar) -> dict[str, DataFrame]:
    return {name: getattr(star, name) for name in STAR_TABLES}


def _before(tables: dict[str, DataFrame], cut_off: dt.datetime) -> dict[str, DataFrame]:
    return {name: t.where(F.col("ingested_at") < ntz_literal(cut_off)) for name, t in tables.items()}


def star_change_feed(spark: SparkSession, source: str, cut_off: dt.datetime = DEFAULT_CUT_OFF) -> DataFrame:
    """Star rows that the intake since ``cut_off`` added, removed or changed, directly or not."""
    tables = read_intake(spark, source)
    return changes.star_changes(
        _star_tables(_written_star(_before(tables, cut_off), "old")), _star_tables(_written_star(tables, "new"))
    )


def versioned_star_publish(spark: SparkSession, source: str, cut_off: dt.datetime = DEFAULT_CUT_OFF) -> DataFrame:
    """Writes: two runs publish the star, over the intake before ``cut_off`` and over all; returns the versions."""
    tables = read_intake(spark, source)
    location = work_location(spark, "versions")
    for intake in (_before(tables, cut_off), tables):
        versions.publish_version(_star_tables(_written_star(intake, "version")), location)
    return versions.version_report(spark, location)


# Visits in time, research extract -------------------------------------------------------------


def doctor_overlap_load(spark: SparkSession, source: str) -> DataFrame:
    """Largest number of simultaneous visits per doctor and day."""
    return workload.doctor_overlap_load(_star(spark, source).dim_appointment)


def visit_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """Minutes between each patient's consecutive visits, and overlaps that the look-back misses."""
    return workload.visit_gap_report(_star(spark, source).kept_visits)


def deidentified_extract(spark: SparkSession, source: str, key: bytes | None = None) -> DataFrame:
    """Treatments without names, source ids or exact dates.

    Tokens of two extracts match only if both are made with the same ``key``. Without one, a new
    random key is used and forgotten.
    """
    s = _star(spark, source)
    key = key or secrets.token_bytes(32)
    return extract.deidentified_extract(s.dim_patient, s.dim_appointment, s.fact_treatment, key)


# Profiling, linkage and approximate statistics ---------------------------------


def treatment_type_variants(spark: SparkSession, source: str) -> DataFrame:
    """Raw treatment labels differing only in case or surrounding white space."""
    return quality.treatment_type_variants(read_table(spark, source, "treatments"))


def patient_record_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Patient ids linked by shared cleaned name and birth date, transitively."""
    checkpoint_root(spark)
    return linkage.patient_record_clusters(read_table(spark, source, "patients"))


def approx_cost_p99(spark: SparkSession, source: str) -> DataFrame:
    """Estimated 99th cost percentile of the fact table."""
    return approx.approx_cost_p99(_star(spark, source).fact_treatment)


def approx_median_visit_duration(spark: SparkSession, source: str) -> DataFrame:
    """Estimated median visit length."""
    return approx.approx_median_visit_duration(_star(spark, source).dim_appointment)


def approx_distinct_patients_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct patients per visit month."""
    return approx.approx_distinct_patients_by_month(_star(spark, source).dim_appointment)


def approx_signup_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Birth-month cohorts with estimated patient counts."""
    s = _star(spark, source)
    return approx.approx_signup_cohorts(s.dim_patient, s.dim_appointment)


def approx_top_doctors(spark: SparkSession, source: str) -> DataFrame:
    """Doctors holding at least 1% of all fact rows."""
    s = _star(spark, source)
    return approx.approx_top_doctors(s.dim_appointment)


def approx_type_cost_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimated cost percentiles per treatment type."""
    return approx.approx_type_cost_percentiles(_star(spark, source).fact_treatment)


def learned_cost_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Learned expected cost of every fact treatment, with anomaly score and flag."""
    checkpoint_root(spark)
    s = _star(spark, source)
    return anomalies.learned_cost_anomalies(s.fact_treatment, s.dim_appointment)


def learned_patient_matching(spark: SparkSession, source: str) -> DataFrame:
    """Patient ids of both clinics linked as one person despite spelling differences."""
    checkpoint_root(spark)
    return matching.learned_patient_matching(read_table(spark, source, "patients"), read_table(spark, source, "registrations"))
