"""Approximate queries stay inside their stated bounds; linkage and profiling match reference SQL."""

from __future__ import annotations

import math
import os

import pytest

from carestar import jobs
from carestar.plans import linkage, quality

from .support import assert_matches_sql, duck, rows_of_sql


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _ranked(values, q, slack):
    v = sorted(values)
    n = len(v)
    lo = max(0, math.floor(q * (n - 1) - slack * n))
    hi = min(n - 1, math.ceil(q * (n - 1) + slack * n))
    pos = q * (n - 1)
    exact = v[math.floor(pos)] + (v[math.ceil(pos)] - v[math.floor(pos)]) * (pos - math.floor(pos))
    return v[lo], v[hi], exact


def test_approx_cost_p99_within_rank_band(spark, source):
    costs = [r.cost for r in jobs.fact_treatment(spark, source).select("cost").collect()]
    low, high, exact = _ranked(costs, 0.99, 0.001)
    est = jobs.approx_cost_p99(spark, source).first().high_cost_threshold
    assert low <= est <= high
    assert abs(est - exact) <= 0.02 * abs(exact)


def test_approx_median_within_rank_band(spark, source):
    mins = [r.visit_duration_minutes for r in jobs.dim_appointment(spark, source).select("visit_duration_minutes").collect()]
    low, high, exact = _ranked(mins, 0.5, 0.005)
    est = jobs.approx_median_visit_duration(spark, source).first().median_visit_duration
    assert low <= est <= high
    assert abs(est - exact) <= 0.02 * abs(exact)


def test_approx_type_percentiles_within_rank_band(spark, source):
    fact = jobs.fact_treatment(spark, source).select("treatment_type", "cost").collect()
    by_type = {}
    for r in fact:
        by_type.setdefault(r.treatment_type, []).append(r.cost)
    rows = {r.treatment_type: r for r in jobs.approx_type_cost_percentiles(spark, source).collect()}
    assert set(rows) == set(by_type)
    for t, costs in by_type.items():
        assert rows[t].treatment_count == len(costs)
        for q, col in ((0.5, "p50_cost"), (0.9, "p90_cost"), (0.99, "p99_cost")):
            low, high, _ = _ranked(costs, q, 0.01)
            assert low <= rows[t][col] <= high, (t, col)


def test_approx_distinct_patients_within_two_percent(spark, source):
    con = duck(source)
    exact = dict(rows_of_sql(con, _star_sql("SELECT appointment_month, count(DISTINCT patient_id) FROM dim_appointment GROUP BY 1")))
    est = {r.appointment_month: r.patients for r in jobs.approx_distinct_patients_by_month(spark, source).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.02 * n


def test_approx_signup_cohorts_within_two_percent(spark, source):
    exact = {r.signup_month: r for r in jobs.signup_cohorts(spark, source).collect()}
    est = {r.signup_month: r for r in jobs.approx_signup_cohorts(spark, source).collect()}
    assert set(est) == set(exact)
    for m, e in exact.items():
        assert est[m].treatment_count == e.treatment_count
        assert abs(est[m].patient_count - e.patient_count) <= 0.02 * e.patient_count


def test_approx_top_doctors_bounds(spark, source):
    con = duck(source)
    counts = dict(
        rows_of_sql(
            con,
            _star_sql("SELECT a.doctor_id, count(*) FROM fact_treatment f JOIN dim_appointment a USING (appointment_id) GROUP BY 1"),
        )
    )
    n = sum(counts.values())
    got = {r.doctor_id: r.est_treatments for r in jobs.approx_top_doctors(spark, source).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, e in got.items():
        assert abs(e - counts[d]) <= 0.001 * n


def _star_sql(select: str) -> str:
    from carestar.plans.star import with_star

    return with_star(select)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_patient_record_clusters_match_reference_sql(spark, data_dir, table_set):
    source = os.path.join(data_dir, table_set)
    assert_matches_sql(jobs.patient_record_clusters(spark, source), duck(source), linkage.PATIENT_RECORD_CLUSTERS_SQL)


@pytest.mark.parametrize("name", ["treatment_type_variants", "check_constraints"])
@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_profiling_matches_reference_sql(spark, data_dir, table_set, name):
    source = os.path.join(data_dir, table_set)
    sql = {"treatment_type_variants": quality.TREATMENT_TYPE_VARIANTS_SQL, "check_constraints": quality.CHECK_CONSTRAINTS_SQL}[name]
    assert_matches_sql(getattr(jobs, name)(spark, source), duck(source), sql, label=name)
