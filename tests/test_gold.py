"""Delivered CSV files end up in the typed gold tables."""

from __future__ import annotations

import os

import pytest

from carestar.plans.pipeline import gold_from_csv
from carestar.schemas import GOLD_SCHEMAS

LINES = "file_path string, line_no long, line string"


def _files(spark, files: dict[str, list[str]]):
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


# Made-up deliveries: other column orders, an extra, a missing and an upper-cased column, a header alone.
FILES = {
    "delivery/patients/2025-01-01/a.csv": ["patient_id,patient_name,dob,gender", '1,"Ruiz, ""Ana""",1990-01-01,F', ""],
    "delivery/patients/2025-01-02/b.csv": ["GENDER,dob,site,patient_name,patient_id\r", "M,1980-01-01,x,bo,2\r", "M,1980-01-01,x,bo,2,extra\r"],
    "delivery/patients/2025-01-03/c.csv": ["patient_id,patient_name,dob,gender"],
    "delivery/appointments/2025-01-02/a.csv": [
        "doctor_id,appointment_id,patient_id,end_time,start_time",
        "7,10,1.0,2025-01-01 10:00:00,2025-01-01 09:00:00",
        "7,11,9,2025-01-01 10:00:00,2025-01-01 09:00:00",
    ],
    "delivery/treatments/2025-01-02/a.csv": [
        "treatment_id,appointment_id,treatment_type,duration_minutes,cost",
        "100,10, Therapy ,30,10.005",
        "101,11,Therapy,30,5",
    ],
    "delivery/treatments/2025-01-02/b.csv": ["treatment_id,appointment_id", "102,10"],
}


def test_small_delivery_and_rerun(spark, scratch_dir):
    lines = _files(spark, FILES)
    history = spark.sql("SELECT 4L AS audit_id, timestamp_ntz'2024-01-01 00:00:00' AS created_at")
    for _ in range(2):
        gold = gold_from_csv(spark, lines, scratch_dir, history=history, prefix="smalltest")
        fact = spark.table(f"{gold}.fact_treatment").collect()
        assert [(r.treatment_id, r.treatment_type, str(r.cost), r.load_timestamp.day) for r in fact] == [(100, " Therapy ", "10.01", 2)]
        audit = {r.audit_id: r for r in spark.table(f"{gold}.etl_audit_log").collect()}
        assert sorted(audit) == [4, 5] and audit[5].orphan_appointments == 1 and audit[5].cascaded_treatments == 1
    assert {t.name for t in spark.catalog.listTables(gold)} == {*GOLD_SCHEMAS, "etl_audit_log"}
