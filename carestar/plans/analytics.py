"""Reporting queries over the star tables.

Every function takes star tables as DataFrames and returns a DataFrame. What a
query needs to know of the treatments of a visit, patient or doctor comes from the
visit dimension, which holds each visit's count, minutes and cost. So the hot visit
is one row, and the fact table is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import hour_bucket
from ..operators.percentile import exact_percentiles
from ..operators.sequence import running_count, running_max_before
from .star import DEFAULT_FREQUENT_THRESHOLD, HIGH_COST_FRACTION, cost_threshold, with_star


def _count() -> F.Column:
    return F.count(F.lit(1))


def most_common_treatments(fact: DataFrame) -> DataFrame:
    """Fact rows per treatment type label exactly as stored, most common first."""
    return (
        fact.groupBy("treatment_type")
        .agg(_count().alias("treatment_count"))
        .orderBy(F.col("treatment_count").desc(), F.col("treatment_type"))
    )


def average_visits_per_patient(dim_appointment: DataFrame) -> DataFrame:
    """Visits divided by distinct patients among visits; null when there are no visits."""
    per_patient = dim_appointment.groupBy("patient_id").agg(_count().alias("visits"))
    return per_patient.agg(F.avg(F.col("visits").cast("double")).alias("average_visits_per_patient"))


def monthly_appointment_trend(dim_appointment: DataFrame) -> DataFrame:
    """Visits per month of their start, ascending; months without visits are absent."""
    return (
        dim_appointment.groupBy("appointment_month")
        .agg(_count().alias("total_appointments"))
        .orderBy("appointment_month")
    )


def total_cost_per_patient(dim_patient: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Sum of visit cost totals per patient with visits, highest first."""
    totals = dim_appointment.groupBy("patient_id").agg(F.sum("total_treatment_cost").alias("total_cost"))
    return (
        dim_patient.select("patient_id", "patient_name")
        .join(totals, "patient_id")
        .select("patient_id", "patient_name", F.col("total_cost").cast("double").alias("total_cost"))
        .orderBy(F.col("total_cost").desc(), F.col("patient_id"))
    )


def average_duration_by_type(fact: DataFrame) -> DataFrame:
    """Mean treatment minutes per type label, longest first."""
    return (
        fact.groupBy("treatment_type")
        .agg(F.avg("duration_minutes").alias("avg_duration_minutes"))
        .orderBy(F.col("avg_duration_minutes").desc(), F.col("treatment_type"))
    )


def overlapping_appointments(dim_patient: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Visits flagged as overlapping the patient's previous visit, with the patient's name."""
    flagged = dim_appointment.where(F.col("has_overlap")).select(
        "patient_id", "appointment_id", "start_time", "end_time"
    )
    return flagged.join(dim_patient.select("patient_id", "patient_name"), "patient_id").select(
        "patient_id", "patient_name", "appointment_id", "start_time", "end_time"
    )


def monthly_visit_counts(dim_appointment: DataFrame) -> DataFrame:
    """Visits per patient and calendar month."""
    return dim_appointment.groupBy("patient_id", "appointment_month").agg(_count().alias("monthly_visit_count"))


def frequent_visit_months(dim_appointment: DataFrame, threshold: int = DEFAULT_FREQUENT_THRESHOLD) -> DataFrame:
    """Patient-months with more than ``threshold`` visits, busiest first."""
    return (
        dim_appointment.groupBy("patient_id", "appointment_month")
        .agg(_count().alias("monthly_visits"))
        .where(F.col("monthly_visits") > threshold)
        .orderBy(F.col("monthly_visits").desc(), "patient_id", "appointment_month")
    )


def treatments_per_doctor(dim_doctor: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Treatments given in each doctor's visits, most first; doctors without any are absent."""
    per_doctor = (
        dim_appointment.where(F.col("treatment_count") > 0)
        .groupBy("doctor_id")
        .agg(F.sum("treatment_count").alias("total_treatments"))
    )
    return (
        dim_doctor.join(per_doctor, "doctor_id")
        .select("doctor_id", "doctor_name", "total_treatments")
        .orderBy(F.col("total_treatments").desc(), "doctor_id")
    )


def treatment_cost_outliers(fact: DataFrame, fraction: float = HIGH_COST_FRACTION) -> DataFrame:
    """Fact rows with cost at or above the recomputed exact percentile, costliest first."""
    return fact.where(F.col("cost") >= cost_threshold(fact, fraction).scalar()).orderBy(
        F.col("cost").desc(), "treatment_id"
    )


def patient_treatment_counts(dim_appointment: DataFrame) -> DataFrame:
    """Treatments per patient, through their visits."""
    return dim_appointment.groupBy("patient_id").agg(F.sum("treatment_count").alias("treatments"))


def signup_cohorts(dim_patient: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Patients (with or without visits) and their treatments per birth-month cohort."""
    per_patient = patient_treatment_counts(dim_appointment)
    cohorts = (
        dim_patient.select("patient_id", "signup_month")
        .join(per_patient, "patient_id", "left")
        .groupBy("signup_month")
        .agg(
            F.count_distinct("patient_id").alias("patient_count"),
            F.coalesce(F.sum("treatments"), F.lit(0)).cast("bigint").alias("treatment_count"),
        )
    )
    return cohorts.withColumn(
        "treatments_per_patient",
        F.try_divide(F.col("treatment_count").cast("double"), F.col("patient_count").cast("double")),
    ).orderBy("signup_month")


def cohort_retention(dim_patient: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Per birth-month cohort: all patients, and those with visits in two or more calendar months."""
    months = dim_appointment.groupBy("patient_id").agg(
        (F.min("appointment_month") != F.max("appointment_month")).alias("returned")
    )
    return (
        dim_patient.select("patient_id", "signup_month")
        .join(months, "patient_id", "left")
        .groupBy("signup_month")
        .agg(F.count("*").alias("patient_count"), F.count_if("returned").alias("retained_patients"))
        .withColumn("retention_share", F.col("retained_patients").cast("double") / F.col("patient_count"))
    )


def business_summary(fact: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Mean cost, median visit minutes, population spread of treatment minutes, p99 cost; 0 on empty input."""
    moments = fact.agg(
        F.coalesce(F.avg("cost"), F.lit(0.0)).alias("average_treatment_cost"),
        F.coalesce(F.stddev_pop("duration_minutes"), F.lit(0.0)).alias("std_treatment_duration"),
    )
    median = exact_percentiles(dim_appointment, "visit_duration_minutes", [0.5], ["m"]).select(
        F.coalesce(F.col("m"), F.lit(0.0)).alias("median_visit_duration")
    )
    p99 = cost_threshold(fact).select(F.col("threshold").alias("high_cost_threshold"))
    return moments.crossJoin(median).crossJoin(p99).select(
        "average_treatment_cost", "median_visit_duration", "std_treatment_duration", "high_cost_threshold"
    )


def visits_without_treatments(dim_appointment: DataFrame) -> DataFrame:
    """Surviving visits with no surviving treatment."""
    return dim_appointment.where(F.col("treatment_count") == 0).select(
        "appointment_id", "patient_id", "doctor_id", "appointment_month"
    )


def patients_without_visits(dim_patient: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Clean patients with no surviving visit."""
    return dim_patient.join(dim_appointment.select("patient_id"), "patient_id", "left_anti").select(
        "patient_id", "patient_name", "signup_month"
    )


def patient_visit_summary(dim_appointment: DataFrame) -> DataFrame:
    """Per patient with visits: counts, first and last start, cost, minutes, overlaps, doctors seen."""
    return dim_appointment.groupBy("patient_id").agg(
        _count().alias("visit_count"),
        F.min("start_time").alias("first_visit"),
        F.max("start_time").alias("last_visit"),
        F.sum("total_treatment_cost").cast("double").alias("total_cost"),
        F.sum("visit_duration_minutes").cast("double").alias("total_visit_minutes"),
        F.count_if(F.col("has_overlap")).alias("overlap_count"),
        F.count_distinct("doctor_id").alias("doctor_count"),
    )


def doctor_monthly_workload(dim_appointment: DataFrame) -> DataFrame:
    """Per doctor and month: visits, visit minutes, treatments, their minutes and cost."""
    return dim_appointment.groupBy("doctor_id", "appointment_month").agg(
        _count().alias("visits"),
        F.sum("visit_duration_minutes").cast("double").alias("visit_minutes"),
        F.sum("treatment_count").cast("bigint").alias("treatments"),
        F.sum("total_treatment_duration").cast("double").alias("treatment_minutes"),
        F.sum("total_treatment_cost").cast("double").alias("treatment_cost"),
    )


def cost_by_type_and_month(fact: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Fact rows, total and mean cost per treatment type and month of the visit."""
    per_visit_type = fact.groupBy("appointment_id", "treatment_type").agg(
        _count().alias("n"), F.sum("cost").alias("c")
    )
    return (
        per_visit_type.join(dim_appointment.select("appointment_id", "appointment_month"), "appointment_id")
        .groupBy("treatment_type", "appointment_month")
        .agg(F.sum("n").alias("treatment_count"), F.sum("c").cast("double").alias("total_cost"))
        .withColumn("avg_cost", F.col("total_cost") / F.col("treatment_count"))
    )


def high_cost_patients(dim_patient: DataFrame, dim_appointment: DataFrame, fact: DataFrame) -> DataFrame:
    """Patients with at least one flagged high-cost treatment: how many and their cost."""
    flagged = (
        fact.where(F.col("is_high_cost_outlier"))
        .groupBy("appointment_id")
        .agg(_count().alias("n"), F.sum("cost").alias("c"))
    )
    per_patient = (
        dim_appointment.select("appointment_id", "patient_id")
        .join(flagged, "appointment_id")
        .groupBy("patient_id")
        .agg(F.sum("n").alias("outlier_count"), F.sum("c").cast("double").alias("outlier_cost"))
    )
    return dim_patient.select("patient_id", "patient_name").join(per_patient, "patient_id")


def gender_mix(dim_patient: DataFrame) -> DataFrame:
    """Patients and frequent visitors per cleaned gender; null is a group of its own."""
    return dim_patient.groupBy("gender").agg(
        _count().alias("patient_count"), F.count_if(F.col("is_frequent_visitor")).alias("frequent_visitors")
    )


def type_cost_percentiles(fact: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 cost per type, and rows at or above their own type's p99."""
    pct = exact_percentiles(fact, "cost", [0.5, 0.9, 0.99], ["p50_cost", "p90_cost", "p99_cost"], by=["treatment_type"])
    outliers = (
        fact.select("treatment_type", "cost")
        .join(pct.select("treatment_type", "p99_cost"), "treatment_type")
        .groupBy("treatment_type")
        .agg(F.count_if(F.col("cost") >= F.col("p99_cost")).alias("outliers_within_type"))
    )
    counts = fact.groupBy("treatment_type").agg(_count().alias("treatment_count"))
    return counts.join(pct.drop("n"), "treatment_type", "left").join(outliers, "treatment_type", "left").select(
        "treatment_type",
        "treatment_count",
        "p50_cost",
        "p90_cost",
        "p99_cost",
        F.coalesce(F.col("outliers_within_type"), F.lit(0)).alias("outliers_within_type"),
    )


def overlap_chains(dim_appointment: DataFrame) -> DataFrame:
    """Chains of a patient's visits whose spans overlap directly or through other visits.

    Visits sorted by start open a new chain when they start at or after the
    latest end of every earlier visit of the patient; the running maximum and
    the chain numbering are bucketed by start hour so a hot patient is split.
    """
    order = ["start_time", "appointment_id"]
    visits = dim_appointment.select("patient_id", "appointment_id", "start_time", "end_time").withColumn(
        "_hour", hour_bucket("start_time")
    )
    with_max = running_max_before(visits, "patient_id", "_hour", order, "end_time", "_max_end_before")
    starts = with_max.withColumn(
        "_opens",
        F.col("_max_end_before").isNull() | (F.col("start_time") >= F.col("_max_end_before")),
    )
    numbered = running_count(starts, "patient_id", "_hour", order, "_opens", "_chain")
    return (
        numbered.groupBy("patient_id", "_chain")
        .agg(
            F.min("appointment_id").alias("chain_id"),
            _count().alias("visit_count"),
            F.min("start_time").alias("chain_start"),
            F.max("end_time").alias("chain_end"),
        )
        .where(F.col("visit_count") >= 2)
        .select("patient_id", "chain_id", "visit_count", "chain_start", "chain_end")
    )


# Reference SQL (DuckDB dialect) stating each query's result over the raw
# tables, through the cleaning and star CTEs; the tests compare with it.
MOST_COMMON_TREATMENTS_SQL = with_star(
    "SELECT treatment_type, count(*) AS treatment_count FROM fact_treatment GROUP BY ALL ORDER BY 2 DESC"
)
AVERAGE_VISITS_PER_PATIENT_SQL = with_star(
    "SELECT CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT patient_id), 0) AS average_visits_per_patient "
    "FROM dim_appointment"
)
MONTHLY_APPOINTMENT_TREND_SQL = with_star(
    "SELECT appointment_month, count(*) AS total_appointments FROM dim_appointment GROUP BY ALL ORDER BY 1"
)
TOTAL_COST_PER_PATIENT_SQL = with_star(
    """SELECT p.patient_id, p.patient_name, sum(a.total_treatment_cost) AS total_cost
FROM dim_patient p JOIN dim_appointment a USING (patient_id) GROUP BY ALL ORDER BY 3 DESC"""
)
AVERAGE_DURATION_BY_TYPE_SQL = with_star(
    "SELECT treatment_type, avg(duration_minutes) AS avg_duration_minutes FROM fact_treatment GROUP BY ALL ORDER BY 2 DESC"
)
OVERLAPPING_APPOINTMENTS_SQL = with_star(
    """SELECT a.patient_id, p.patient_name, a.appointment_id, a.start_time, a.end_time
FROM dim_appointment a JOIN dim_patient p USING (patient_id) WHERE a.has_overlap"""
)
MONTHLY_VISIT_COUNTS_SQL = with_star(
    "SELECT patient_id, appointment_month, count(*) AS monthly_visit_count FROM dim_appointment GROUP BY ALL"
)
FREQUENT_VISIT_MONTHS_SQL = with_star(
    """SELECT patient_id, appointment_month, count(*) AS monthly_visits FROM dim_appointment
GROUP BY ALL HAVING count(*) > 3 ORDER BY 3 DESC"""
)
TREATMENTS_PER_DOCTOR_SQL = with_star(
    """SELECT d.doctor_id, d.doctor_name, count(*) AS total_treatments
FROM fact_treatment f JOIN dim_appointment a USING (appointment_id) JOIN dim_doctor d ON d.doctor_id = a.doctor_id
GROUP BY ALL ORDER BY 3 DESC"""
)
TREATMENT_COST_OUTLIERS_SQL = with_star(
    """SELECT * FROM fact_treatment
WHERE cost >= (SELECT quantile_cont(CAST(cost AS DOUBLE), 0.99) FROM fact_treatment) ORDER BY cost DESC"""
)
SIGNUP_COHORTS_SQL = with_star(
    """SELECT p.signup_month, count(DISTINCT p.patient_id) AS patient_count, count(f.treatment_id) AS treatment_count,
       CAST(count(f.treatment_id) AS DOUBLE) / NULLIF(count(DISTINCT p.patient_id), 0) AS treatments_per_patient
FROM dim_patient p LEFT JOIN dim_appointment a USING (patient_id) LEFT JOIN fact_treatment f USING (appointment_id)
GROUP BY ALL ORDER BY 1"""
)
COHORT_RETENTION_SQL = with_star(
    """SELECT signup_month, count(*) AS patient_count, count(*) FILTER (months > 1) AS retained_patients,
       CAST(count(*) FILTER (months > 1) AS DOUBLE) / count(*) AS retention_share
FROM (SELECT p.patient_id, p.signup_month, count(DISTINCT a.appointment_month) AS months
      FROM dim_patient p LEFT JOIN dim_appointment a USING (patient_id) GROUP BY ALL)
GROUP BY signup_month"""
)
BUSINESS_SUMMARY_SQL = with_star(
    """SELECT coalesce((SELECT avg(cost) FROM fact_treatment), 0.0) AS average_treatment_cost,
       coalesce((SELECT quantile_cont(visit_duration_minutes, 0.5) FROM dim_appointment), 0.0) AS median_visit_duration,
       coalesce((SELECT stddev_pop(duration_minutes) FROM fact_treatment), 0.0) AS std_treatment_duration,
       coalesce((SELECT quantile_cont(CAST(cost AS DOUBLE), 0.99) FROM fact_treatment), 0.0) AS high_cost_threshold"""
)
VISITS_WITHOUT_TREATMENTS_SQL = with_star(
    "SELECT appointment_id, patient_id, doctor_id, appointment_month FROM dim_appointment WHERE treatment_count = 0"
)
PATIENTS_WITHOUT_VISITS_SQL = with_star(
    """SELECT patient_id, patient_name, signup_month FROM dim_patient
WHERE patient_id NOT IN (SELECT patient_id FROM dim_appointment)"""
)
PATIENT_VISIT_SUMMARY_SQL = with_star(
    """SELECT patient_id, count(*) AS visit_count, min(start_time) AS first_visit, max(start_time) AS last_visit,
       sum(total_treatment_cost) AS total_cost, sum(visit_duration_minutes) AS total_visit_minutes,
       count(*) FILTER (WHERE has_overlap) AS overlap_count, count(DISTINCT doctor_id) AS doctor_count
FROM dim_appointment GROUP BY patient_id"""
)
DOCTOR_MONTHLY_WORKLOAD_SQL = with_star(
    """SELECT a.doctor_id, a.appointment_month, count(*) AS visits, sum(a.visit_duration_minutes) AS visit_minutes,
       coalesce(sum(f.n), 0) AS treatments, coalesce(sum(f.m), 0.0) AS treatment_minutes,
       coalesce(sum(f.c), 0.0) AS treatment_cost
FROM dim_appointment a LEFT JOIN (
  SELECT appointment_id, count(*) AS n, sum(duration_minutes) AS m, sum(cost) AS c FROM fact_treatment GROUP BY 1
) f USING (appointment_id) GROUP BY ALL"""
)
COST_BY_TYPE_AND_MONTH_SQL = with_star(
    """SELECT f.treatment_type, a.appointment_month, count(*) AS treatment_count, sum(f.cost) AS total_cost,
       avg(f.cost) AS avg_cost
FROM fact_treatment f JOIN dim_appointment a USING (appointment_id) GROUP BY ALL"""
)
HIGH_COST_PATIENTS_SQL = with_star(
    """SELECT p.patient_id, p.patient_name, count(*) AS outlier_count, sum(f.cost) AS outlier_cost
FROM fact_treatment f JOIN dim_appointment a USING (appointment_id) JOIN dim_patient p ON p.patient_id = a.patient_id
WHERE f.is_high_cost_outlier GROUP BY ALL"""
)
GENDER_MIX_SQL = with_star(
    """SELECT gender, count(*) AS patient_count, count(*) FILTER (WHERE is_frequent_visitor) AS frequent_visitors
FROM dim_patient GROUP BY gender"""
)
TYPE_COST_PERCENTILES_SQL = with_star(
    """, pct AS (
  SELECT treatment_type, count(*) AS treatment_count,
         quantile_cont(CAST(cost AS DOUBLE), 0.5) AS p50_cost, quantile_cont(CAST(cost AS DOUBLE), 0.9) AS p90_cost,
         quantile_cont(CAST(cost AS DOUBLE), 0.99) AS p99_cost
  FROM fact_treatment GROUP BY treatment_type)
SELECT p.*, (SELECT count(*) FROM fact_treatment f
             WHERE f.treatment_type = p.treatment_type AND f.cost >= p.p99_cost) AS outliers_within_type
FROM pct p"""
)

OVERLAP_CHAINS_SQL = with_star(
    """, ordered AS (
  SELECT patient_id, appointment_id, start_time, end_time,
         max(end_time) OVER (PARTITION BY patient_id ORDER BY start_time, appointment_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_end_before
  FROM dim_appointment),
numbered AS (
  SELECT *, sum(CASE WHEN max_end_before IS NULL OR start_time >= max_end_before THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY start_time, appointment_id ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered)
SELECT patient_id, min(appointment_id) AS chain_id, count(*) AS visit_count,
       min(start_time) AS chain_start, max(end_time) AS chain_end
FROM numbered GROUP BY patient_id, chain HAVING count(*) >= 2"""
)
