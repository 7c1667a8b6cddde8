"""A 28-row intake with every cleaning edge case, against hand-derived results.

The rows are made up for the test. Empty CSV fields arrive as null, as the
intake reader delivers them.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from carestar.functions.text import normalize_name
from carestar.plans import analytics, quality
from carestar.plans.star import build_star

PATIENTS = """patient_id,patient_name,dob,gender
1,,1980-01-15,M
1, mary o'neil-ray ,1980-01-15, female
1,Late Copy,1990-02-02,M
2,JOHN DOE MD,1975-06-30,male
3,Bad Date,invalid_date,F
4,No Visits,1980-01-02,
x,Bad Key,2000-01-01,M
5,Pat Lee,2001-12-31,other
"""

APPOINTMENTS = """appointment_id,patient_id,doctor_id,start_time,end_time
10,1.0,7,2025-01-01 09:00:00,2025-01-01 12:00:00
11,1.0,7,2025-01-01 09:30:00,2025-01-01 10:00:00
12,1.0,8,2025-01-01 11:00:00,2025-01-01 11:30:00
13,1.0,8,2025-01-01 11:30:00,2025-01-01 11:45:30
14,2.0,7,2025-02-03 10:00:00,2025-02-03 11:30:00
14,2.0,9,2025-02-04 10:00:00,2025-02-04 10:10:00
15,3.0,9,2025-02-05 10:00:00,2025-02-05 10:20:00
16,,7,2025-02-06 10:00:00,2025-02-06 10:20:00
17,2.0,7,2025-02-07 10:00:00,invalid_timestamp
18,2.0,7,2025-02-08 10:00:00,2025-02-08 10:00:00
"""

TREATMENTS = """treatment_id,appointment_id,treatment_type,duration_minutes,cost
100,10,Surgery,60.0,400.0
101,10,Therapy,20.0,100.0
101,10,Therapy,20.0,100.0
102,11,Therapy,10.0,0.0
103,14,Consultation,30.0,300.0
104,15,Surgery,45.0,900.0
105,99,Therapy,15.0,50.0
106,14,Therapy,,80.0
107,14,Therapy,0.0,80.0
108,14,Therapy,5.0,-1.0
"""

LOAD_TIME = dt.datetime(2025, 3, 1, 0, 0, 0)


def _raw(spark, text: str, name: str):
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    rows = [
        tuple(v if v != "" else None for v in r) + (f"intake/{name}/feed.csv", n + 2, LOAD_TIME)
        for n, r in enumerate(reader)
    ]
    schema = ", ".join(f"{c} string" for c in header) + ", src_file string, src_line long, ingested_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "patients": _raw(spark, PATIENTS, "patients"),
        "appointments": _raw(spark, APPOINTMENTS, "appointments"),
        "treatments": _raw(spark, TREATMENTS, "treatments"),
    }


@pytest.fixture(scope="module")
def star(tables):
    return build_star(tables, LOAD_TIME)


def test_quality_report(tables):
    got = {r.table_name: (r.row_count, r.missing_values, r.duplicate_rows) for r in quality.quality_report(tables).collect()}
    assert got == {"patients": (8, 2, 0), "appointments": (10, 1, 0), "treatments": (10, 1, 1)}


def test_quality_report_compares_rows_without_sending_them(spark, tables):
    """Rows that differ only in where a value ends or is missing are no repeats."""
    rows = [("ab", "c", None, "-"), ("a", "bc", None, "-"), ("a", "bc", "-", None), ("1:a", "", "", ""), ("a", "1:", "", "")]
    made = spark.createDataFrame([*rows, rows[1]], "patient_id string, patient_name string, dob string, gender string")
    report = quality.quality_report({**tables, "patients": made})
    assert {r.table_name: r.duplicate_rows for r in report.collect()}["patients"] == 1
    plan = report._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert keys and not any("struct" in line for line in keys)


def test_run_metrics(tables, star):
    m = quality.run_metrics(tables, star).first().asDict()
    assert m == {
        "rows_extracted": 28,
        "rows_transformed": 16,
        "rows_loaded": 15,
        "invalid_records": 9,
        "duplicates_removed": 3,
        "orphan_appointments": 1,
        "orphan_treatments": 1,
        "cascaded_treatments": 1,
    }


def test_dimensions(star):
    patients = {
        r.patient_id: (r.patient_name, r.gender, r.is_frequent_visitor, r.signup_month) for r in star.dim_patient.collect()
    }
    assert patients == {
        1: ("Mary O'Neil-Ray", "F", True, "1980-01"),
        2: ("John Doe Md", "M", False, "1975-06"),
        4: ("No Visits", None, False, "1980-01"),
        5: ("Pat Lee", "OTHER", False, "2001-12"),
    }
    visits = {
        r.appointment_id: (
            r.visit_duration_minutes,
            r.total_treatment_cost,
            r.avg_treatment_cost,
            r.treatment_count,
            r.total_treatment_duration,
            r.has_overlap,
        )
        for r in star.dim_appointment.collect()
    }
    assert visits == {
        10: (180.0, 500.0, 250.0, 2, 80.0, False),
        11: (30.0, 0.0, 0.0, 1, 10.0, True),
        12: (30.0, 0.0, 0.0, 0, 0.0, False),
        13: (15.5, 0.0, 0.0, 0, 0.0, False),
        14: (90.0, 300.0, 300.0, 1, 30.0, False),
    }
    assert sorted(r.doctor_id for r in star.dim_doctor.collect()) == [7, 8]
    fact = {r.treatment_id: r.is_high_cost_outlier for r in star.fact_treatment.collect()}
    assert fact == {100: True, 101: False, 102: False, 103: False}
    assert {r.load_timestamp for r in star.fact_treatment.collect()} == {LOAD_TIME}


def test_business_summary(star):
    s = analytics.business_summary(star.fact_treatment, star.dim_appointment).first()
    assert s.average_treatment_cost == pytest.approx(200.0)
    assert s.median_visit_duration == pytest.approx(30.0)
    assert s.std_treatment_duration == pytest.approx(18.708287, rel=1e-6)
    assert s.high_cost_threshold == pytest.approx(397.0)


def test_reporting_queries(star):
    fact, visits, patients, doctors = star.fact_treatment, star.dim_appointment, star.dim_patient, star.dim_doctor
    assert {(r[0], r[1]) for r in analytics.most_common_treatments(fact).collect()} == {
        ("Therapy", 2),
        ("Consultation", 1),
        ("Surgery", 1),
    }
    assert analytics.average_visits_per_patient(visits).first()[0] == pytest.approx(2.5)
    assert [tuple(r) for r in analytics.monthly_appointment_trend(visits).collect()] == [("2025-01", 4), ("2025-02", 1)]
    assert [(r.patient_id, r.total_cost) for r in analytics.total_cost_per_patient(patients, visits).collect()] == [
        (1, 500.0),
        (2, 300.0),
    ]
    assert [tuple(r) for r in analytics.average_duration_by_type(fact).collect()] == [
        ("Surgery", 60.0),
        ("Consultation", 30.0),
        ("Therapy", 15.0),
    ]
    assert [r.appointment_id for r in analytics.overlapping_appointments(patients, visits).collect()] == [11]
    assert [tuple(r) for r in analytics.frequent_visit_months(visits).collect()] == [(1, "2025-01", 4)]
    assert [tuple(r) for r in analytics.treatments_per_doctor(doctors, visits).collect()] == [(7, "Doctor 7", 4)]
    assert [r.treatment_id for r in analytics.treatment_cost_outliers(fact).collect()] == [100]
    assert [tuple(r) for r in analytics.signup_cohorts(patients, visits).collect()] == [
        ("1975-06", 1, 1, 1.0),
        ("1980-01", 2, 3, 1.5),
        ("2001-12", 1, 0, 0.0),
    ]


def test_checks_pass_on_built_star_and_fire_on_broken_tables(spark, star):
    visits, fact = star.dim_appointment, star.fact_treatment
    assert quality.check_orphan_treatments(fact, visits).first()[0] == 0
    assert quality.check_duplicate_appointments(visits).count() == 0
    assert quality.check_visit_durations(visits).first()[0] == 0
    broken_visits = visits.where("appointment_id <> 14").unionByName(visits.where("appointment_id = 10"))
    assert quality.check_orphan_treatments(fact, broken_visits).first()[0] == 1
    assert [tuple(r) for r in quality.check_duplicate_appointments(broken_visits).collect()] == [(10, 2)]
    zero = visits.withColumn("visit_duration_minutes", visits.visit_duration_minutes * 0)
    assert quality.check_visit_durations(zero).first()[0] == 5
    tables = {
        "dim_patient": star.dim_patient.unionByName(star.dim_patient.where("patient_id = 1")),
        "dim_doctor": star.dim_doctor.where("doctor_id = 7"),
        "dim_appointment": broken_visits,
        "fact_treatment": fact.withColumn("appointment_id", fact.appointment_id * 0 + 77),
    }
    got = {r.constraint_name: r.violations for r in quality.check_constraints(tables).collect()}
    assert got["pk:dim_patient.patient_id"] == 2
    assert got["pk:dim_appointment.appointment_id"] == 2
    assert got["fk:dim_appointment.doctor_id"] == 2
    assert got["fk:fact_treatment.appointment_id"] == 4
    assert got["not_null:dim_patient.patient_name"] == 0
    assert len(got) == 13


def test_simple_case_mappings_of_names(spark):
    # Made-up names whose full case mappings look at neighbours or change the length.
    names = spark.createDataFrame([("ΝΙΚΟΣ ΣΟΦΟΣ",), ("İPEK",), ("straße",)], "name string")
    assert [r[0] for r in names.select(normalize_name("name")).collect()] == ["Νικοσ Σοφοσ", "İpek", "Straße"]
