"""Change feed, patient history, published versions, doctor load, visit gaps and the research extract."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans import changes, extract, workload
from carestar.plans.star import build_star
from carestar.schemas import PRIMARY_KEYS
from carestar.sources import versions
from carestar.sources.raw import read_intake

from .support import assert_matches_sql, duck


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_history_matches_sql_and_has_one_current_version(spark, source):
    history = jobs.dim_patient_history(spark, source)
    assert_matches_sql(history, duck(source), changes.DIM_PATIENT_HISTORY_SQL)
    current = [r.patient_id for r in history.where("is_current").collect()]
    assert sorted(current) == sorted(r.patient_id for r in jobs.clean_patients(spark, source).collect())


def test_history_versions_of_one_patient(spark):
    # Made-up deliveries of one patient: repeats, another spelling of the case, a change and its undoing.
    day = [dt.datetime(2025, 1, d) for d in range(1, 7)]
    names = ["ana lopez", " ANA LOPEZ ", "Ana Ruiz", "Ana Ruiz", "Ana Lopez", "Ana Lopez"]
    rows = [("7", n, "1990-01-01", "F", "f", i, t) for i, (n, t) in enumerate(zip(names, day))]
    schema = "patient_id string, patient_name string, dob string, gender string, src_file string, src_line long, ingested_at timestamp_ntz"
    got = changes.dim_patient_history(spark.createDataFrame(rows + rows[:1], schema)).orderBy("version").collect()
    assert [(r.version, r.patient_name, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (1, "Ana Lopez", day[0], day[2], False),
        (2, "Ana Ruiz", day[2], day[4], False),
        (3, "Ana Lopez", day[4], None, True),
    ]


def test_table_changes(spark):
    schema = "id long, x double, y string, load_timestamp string"
    old = spark.createDataFrame([(1, 1.0, "a", "t"), (2, None, "b", "t"), (3, 0.3, None, "t"), (4, 1.0, "d", "t")], schema)
    new = spark.createDataFrame([(1, 1.0 + 1e-12, "a", "u"), (2, 5.0, "c", "u"), (3, 0.3, None, "u"), (5, 1.0, "d", "u")], schema)
    got = {tuple(r) for r in changes.table_changes(old, new, "id").collect()}
    assert got == {(2, "changed", "x,y"), (4, "removed", None), (5, "added", None)}


def test_change_feed_leads_from_the_old_star_to_the_new(spark, source):
    feed = jobs.star_change_feed(spark, source).collect()
    cut_off = F.lit(jobs.DEFAULT_CUT_OFF.isoformat(sep=" ")).cast("timestamp_ntz")
    tables = read_intake(spark, source)
    old = build_star({n: t.where(F.col("ingested_at") < cut_off) for n, t in tables.items()})
    new = build_star(tables)
    assert feed
    for table, key in PRIMARY_KEYS:
        columns = sorted(c for c in getattr(new, table).columns if c not in (key, "load_timestamp"))
        before, after = ({r[key]: r for r in getattr(s, table).collect()} for s in (old, new))
        expected = {k: ("added", None) for k in after.keys() - before.keys()}
        expected |= {k: ("removed", None) for k in before.keys() - after.keys()}
        for k in before.keys() & after.keys():
            different = [
                c
                for c in columns
                if before[k][c] != after[k][c]
                and not (isinstance(before[k][c], float) and before[k][c] == pytest.approx(after[k][c], rel=1e-9, abs=0))
            ]
            if different:
                expected[k] = ("changed", ",".join(different))
        assert {r.key_value: (r.change, r.changed_columns) for r in feed if r.table_name == table} == expected


def test_versions_stay_readable_and_stopped_runs_leave_none(spark, scratch_dir):
    def star(n: int):
        return {t: spark.range(n) for t, _ in PRIMARY_KEYS}

    assert versions.publish_version(star(3), scratch_dir) == 1
    broken = star(4) | {"fact_treatment": spark.range(4).select(F.raise_error(F.lit("stopped")).alias("id"))}
    with pytest.raises(Exception, match="stopped"):
        versions.publish_version(broken, scratch_dir)
    assert versions.read_version(spark, scratch_dir)["dim_patient"].count() == 3
    assert versions.publish_version(star(5), scratch_dir) == 2
    report = {(r.version, r.table_name): (r.row_count, r.is_current) for r in versions.version_report(spark, scratch_dir).collect()}
    assert len(report) == 8 and report[1, "dim_doctor"] == (3, False) and report[2, "dim_doctor"] == (5, True)


def test_doctor_load_matches_sql(spark, source):
    assert_matches_sql(jobs.doctor_overlap_load(spark, source), duck(source), workload.DOCTOR_OVERLAP_LOAD_SQL)


def test_doctor_load_at_midnight_and_over_long_stays(spark):
    # Made-up visits: a stay of four days, one that ends at midnight, two that only touch.
    visits = [
        (1, "2025-01-01 12:00:00", "2025-01-04 12:00:00"),
        (1, "2025-01-02 23:00:00", "2025-01-03 00:00:00"),
        (1, "2025-01-04 10:00:00", "2025-01-04 11:00:00"),
        (1, "2025-01-04 11:00:00", "2025-01-04 11:30:00"),
        (2, "2025-01-05 23:59:59", "2025-01-06 00:00:00.000001"),
    ]
    frame = spark.createDataFrame(visits, "doctor_id long, start_time string, end_time string")
    frame = frame.select("doctor_id", *[F.col(c).cast("timestamp_ntz") for c in ("start_time", "end_time")])
    got = {(r.doctor_id, r.visit_day.day): r.max_simultaneous for r in workload.doctor_overlap_load(frame).collect()}
    assert got == {(1, 1): 1, (1, 2): 2, (1, 3): 1, (1, 4): 2, (2, 5): 1, (2, 6): 1}


def test_visit_gaps_against_a_plain_loop(spark, source):
    star = build_star(read_intake(spark, source))
    of_patient = defaultdict(list)
    for v in star.kept_visits.collect():
        of_patient[v.patient_id].append(v)
    flagged = {r.appointment_id: r.has_overlap for r in star.dim_appointment.collect()}
    expected = {}
    for visits in of_patient.values():
        visits.sort(key=lambda v: (v.start_time, v.src_file, v.src_line))
        for i, v in enumerate(visits[1:], 1):
            gap = (v.start_time - visits[i - 1].end_time).total_seconds() / 60
            free = (v.start_time - max(e.end_time for e in visits[:i])).total_seconds() / 60
            missed = free < 0 and not flagged[v.appointment_id]
            expected[v.appointment_id] = (visits[i - 1].appointment_id, pytest.approx(gap), pytest.approx(free), missed)
    rows = jobs.visit_gap_report(spark, source).collect()
    got = {r.appointment_id: (r.previous_appointment_id, r.gap_minutes, r.free_minutes, r.missed_overlap) for r in rows}
    assert len(rows) == len(got) and got == expected
    assert all((r.gap_minutes < 0) == flagged[r.appointment_id] for r in rows)


def test_tokens_are_keyed_hashes(spark):
    key = b"made-up key of this test"
    got = spark.range(3).select(extract.keyed_token("patient", F.col("id"), key)).collect()
    assert [r[0] for r in got] == [hmac.new(key, b"patient:%d" % i, hashlib.sha256).hexdigest() for i in range(3)]
    with pytest.raises(ValueError):
        extract.keyed_token("patient", F.col("id"), b"")


def test_extract_keeps_rows_and_links(spark, source):
    rows = jobs.deidentified_extract(spark, source, b"made-up key").collect()
    again = jobs.deidentified_extract(spark, source, b"made-up key").collect()
    assert Counter(rows) == Counter(again)
    facts = jobs.fact_treatment(spark, source).join(jobs.dim_appointment(spark, source), "appointment_id").collect()
    assert sorted(Counter(r.person_token for r in rows).values()) == sorted(Counter(r.patient_id for r in facts).values())
    assert sorted(Counter(r.visit_token for r in rows).values()) == sorted(Counter(r.appointment_id for r in facts).values())


def test_ages(spark):
    cases = [("2000-02-29", "2001-02-28", 0), ("2000-02-29", "2001-03-01", 1), ("2000-02-29", "2004-02-29", 4), ("2001-01-02", "2001-01-01", None)]
    frame = spark.createDataFrame(cases, "born string, day string, age int")
    years = extract.full_years(F.col("born").cast("date"), F.col("day").cast("date"))
    assert frame.where(~years.eqNullSafe(F.col("age"))).count() == 0


def test_written_star_cleans_each_raw_row_once(spark, data_dir):
    tables = read_intake(spark, os.path.join(data_dir, "sf0.001"))
    rows, read = tables["treatments"].count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tables["treatments"] = tables["treatments"].mapInArrow(counted, tables["treatments"].schema)
    jobs._written_star(tables, "counted")
    # Once for the clean table and once for the latest time of intake.
    assert read.value <= 2 * rows
