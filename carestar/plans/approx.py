"""Approximate statistics with stated error bounds.

These trade exactness for single-pass, fixed-memory aggregation: quantiles
come from Spark's mergeable quantile summaries (``percentile_approx``, rank
error at most ``n / accuracy``) and distinct counts from HyperLogLog++
(``approx_count_distinct`` with a relative standard deviation). Each summary
is merged per group with partial aggregation, so no task ever sees a group's
values whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import patient_treatment_counts

# Quantile summaries with 1/20000 relative rank error: well inside a
# tolerance of 0.1% of the rows.
QUANTILE_ACCURACY = 20000

# HyperLogLog++ relative standard deviation; a 2% bound is five deviations.
DISTINCT_RSD = 0.004


def approx_cost_p99(fact: DataFrame) -> DataFrame:
    """Estimated 99th cost percentile; 0 when there are no rows."""
    return fact.agg(
        F.coalesce(F.percentile_approx("cost", 0.99, QUANTILE_ACCURACY), F.lit(0.0)).cast("double").alias(
            "high_cost_threshold"
        )
    )


def approx_median_visit_duration(dim_appointment: DataFrame) -> DataFrame:
    """Estimated median visit length; 0 when there are no rows."""
    return dim_appointment.agg(
        F.coalesce(F.percentile_approx("visit_duration_minutes", 0.5, QUANTILE_ACCURACY), F.lit(0.0))
        .cast("double")
        .alias("median_visit_duration")
    )


def approx_distinct_patients_by_month(dim_appointment: DataFrame) -> DataFrame:
    """Estimated distinct patients per visit month; the set of months is exact."""
    return dim_appointment.groupBy("appointment_month").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("patients")
    )


def approx_signup_cohorts(dim_patient: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Birth-month cohorts: estimated patients, exact fact rows, and their ratio."""
    per_patient = patient_treatment_counts(dim_appointment)
    cohorts = (
        dim_patient.select("patient_id", "signup_month")
        .join(per_patient, "patient_id", "left")
        .groupBy("signup_month")
        .agg(
            F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("double").alias("patient_count"),
            F.coalesce(F.sum("treatments"), F.lit(0)).cast("bigint").alias("treatment_count"),
        )
    )
    return cohorts.withColumn(
        "treatments_per_patient",
        F.when(F.col("patient_count") > 0, F.col("treatment_count") / F.col("patient_count")),
    )


def approx_top_doctors(dim_appointment: DataFrame, share: float = 0.01) -> DataFrame:
    """Doctors whose visits hold at least ``share`` of all treatments.

    Counts are added up from the visits. That costs no more than a sketch would in Spark
    and makes the count error zero, inside the allowed ``0.001 * n``.
    """
    given = dim_appointment.where(F.col("treatment_count") > 0)
    per_doctor = given.groupBy("doctor_id").agg(F.sum("treatment_count").alias("n_doctor"))
    total = given.agg(F.sum("treatment_count").alias("n_all"))
    return (
        per_doctor.crossJoin(F.broadcast(total))
        .where(F.col("n_doctor") >= F.lit(share) * F.col("n_all"))
        .select("doctor_id", F.col("n_doctor").cast("double").alias("est_treatments"))
    )


def approx_type_cost_percentiles(fact: DataFrame) -> DataFrame:
    """Per type: exact row count and estimated p50, p90 and p99 cost."""
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.groupBy("treatment_type")
        .agg(F.count(F.lit(1)).alias("treatment_count"), q.alias("_q"))
        .select(
            "treatment_type",
            "treatment_count",
            F.col("_q")[0].cast("double").alias("p50_cost"),
            F.col("_q")[1].cast("double").alias("p90_cost"),
            F.col("_q")[2].cast("double").alias("p99_cost"),
        )
    )
