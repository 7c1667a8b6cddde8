"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest table set and on the ``odd`` set, whose rows include
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from carestar import jobs
from carestar.plans import analytics, cleaning, quality, star

from .support import assert_matches_sql, duck

CASES = {
    "clean_patients": cleaning.CLEAN_PATIENTS_SQL,
    "clean_appointments": cleaning.CLEAN_APPOINTMENTS_SQL,
    "clean_treatments": cleaning.CLEAN_TREATMENTS_SQL,
    "invalid_record_report": cleaning.INVALID_RECORD_REPORT_SQL,
    "duplicate_key_report": cleaning.DUPLICATE_KEY_REPORT_SQL,
    "dim_appointment": star.DIM_APPOINTMENT_SQL,
    "dim_patient": star.DIM_PATIENT_SQL,
    "dim_doctor": star.DIM_DOCTOR_SQL,
    "fact_treatment": star.FACT_TREATMENT_SQL,
    "most_common_treatments": analytics.MOST_COMMON_TREATMENTS_SQL,
    "average_visits_per_patient": analytics.AVERAGE_VISITS_PER_PATIENT_SQL,
    "monthly_appointment_trend": analytics.MONTHLY_APPOINTMENT_TREND_SQL,
    "total_cost_per_patient": analytics.TOTAL_COST_PER_PATIENT_SQL,
    "average_duration_by_type": analytics.AVERAGE_DURATION_BY_TYPE_SQL,
    "overlapping_appointments": analytics.OVERLAPPING_APPOINTMENTS_SQL,
    "monthly_visit_counts": analytics.MONTHLY_VISIT_COUNTS_SQL,
    "frequent_visit_months": analytics.FREQUENT_VISIT_MONTHS_SQL,
    "treatments_per_doctor": analytics.TREATMENTS_PER_DOCTOR_SQL,
    "treatment_cost_outliers": analytics.TREATMENT_COST_OUTLIERS_SQL,
    "signup_cohorts": analytics.SIGNUP_COHORTS_SQL,
    "cohort_retention": analytics.COHORT_RETENTION_SQL,
    "business_summary": analytics.BUSINESS_SUMMARY_SQL,
    "visits_without_treatments": analytics.VISITS_WITHOUT_TREATMENTS_SQL,
    "patients_without_visits": analytics.PATIENTS_WITHOUT_VISITS_SQL,
    "patient_visit_summary": analytics.PATIENT_VISIT_SUMMARY_SQL,
    "doctor_monthly_workload": analytics.DOCTOR_MONTHLY_WORKLOAD_SQL,
    "cost_by_type_and_month": analytics.COST_BY_TYPE_AND_MONTH_SQL,
    "high_cost_patients": analytics.HIGH_COST_PATIENTS_SQL,
    "gender_mix": analytics.GENDER_MIX_SQL,
    "type_cost_percentiles": analytics.TYPE_COST_PERCENTILES_SQL,
    "overlap_chains": analytics.OVERLAP_CHAINS_SQL,
    "quarantine_invalid_rows": cleaning.QUARANTINE_INVALID_ROWS_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "orphan_appointment_rows": quality.ORPHAN_APPOINTMENT_ROWS_SQL,
    "orphan_treatment_rows": quality.ORPHAN_TREATMENT_ROWS_SQL,
    "cascaded_treatment_rows": quality.CASCADED_TREATMENT_ROWS_SQL,
    "run_metrics": quality.RUN_METRICS_SQL,
    "check_orphan_treatments": quality.CHECK_ORPHAN_TREATMENTS_SQL,
    "check_duplicate_appointments": quality.CHECK_DUPLICATE_APPOINTMENTS_SQL,
    "check_visit_durations": quality.CHECK_VISIT_DURATIONS_SQL,
    "check_row_reconciliation": quality.CHECK_ROW_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, table_set, name):
    source = os.path.join(data_dir, table_set)
    if not os.path.isdir(source):
        pytest.skip(f"no {table_set} tables")
    df = getattr(jobs, name)(spark, source)
    assert_matches_sql(df, duck(source), CASES[name], label=f"{name}@{table_set}")
