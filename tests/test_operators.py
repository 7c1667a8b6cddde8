"""Generic operators against brute-force versions, on made-up skewed data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carestar.operators.components import connected_components, min_label_components
from carestar.operators.dedupe import keep_first
from carestar.operators.percentile import exact_percentiles
from carestar.operators.sequence import previous_value, running_count, running_max_before


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up ordered events: key 1 holds about a third of all rows, spread over many hours.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)
        start = rng.randint(0, 400 * 3600)
        rows.append((key, start // 3600, start, f"f{rng.randint(0, 4)}", i, start + rng.randint(1, 7200)))
    return spark.createDataFrame(rows, "k long, hour long, s long, file string, line long, e long")


def test_previous_value_equals_plain_lag(skewed):
    order = ["s", "file", "line"]
    got = previous_value(skewed, "k", "hour", order, "e", "prev").select("line", "prev")
    want = skewed.select("line", F.lag("e").over(Window.partitionBy("k").orderBy(*order)).alias("prev"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_max_and_count_equal_plain_windows(skewed):
    order = ["s", "line"]
    before = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    got = running_max_before(skewed, "k", "hour", order, "e", "m").withColumn("flag", F.col("e") % 2 == 0)
    got = running_count(got, "k", "hour", order, "flag", "c").select("line", "m", "c")
    want = skewed.select(
        "line",
        F.max("e").over(before).alias("m"),
        F.sum((F.col("e") % 2 == 0).cast("bigint")).over(upto).alias("c"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_keep_first_picks_smallest_position(spark):
    # Made-up rows: key 1 repeated, with an exact repeat of its first row.
    rows = [(1, "b", 1, "x"), (1, "a", 9, "y"), (1, "a", 9, "y"), (2, "c", 2, "z"), (1, "a", 10, "w")]
    df = spark.createDataFrame(rows, "k long, file string, line long, v string")
    got = sorted(keep_first(df, ["k"], ["file", "line"]).collect())
    assert [(r.k, r.v) for r in got] == [(1, "y"), (2, "z")]


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_percentiles_match_numpy(spark, partitions, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.lognormal(7, 1, 2000), np.full(500, 1234.5), rng.uniform(0, 10, 300)])
    groups = np.where(np.arange(values.size) % 5 == 0, "hot", np.where(np.arange(values.size) % 2 == 0, "a", "b"))
    rows = [(str(g), float(v)) for g, v in zip(groups, values)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    qs = [0.0, 0.5, 0.9, 0.99, 1.0]
    names = ["p0", "p50", "p90", "p99", "p100"]
    got = {r.g: r for r in exact_percentiles(df, "v", qs, names, by=["g"]).collect()}
    for g in ("hot", "a", "b"):
        vals = values[groups == g]
        assert got[g].n == vals.size
        for q, name in zip(qs, ["p0", "p50", "p90", "p99", "p100"]):
            assert got[g][name] == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-12)
    whole = exact_percentiles(df, "v", [0.99], ["p99"]).first()
    assert whole.p99 == pytest.approx(float(np.percentile(values, 99)), rel=1e-12)
    empty = exact_percentiles(df.where("v < -1"), "v", [0.5], ["p"]).first()
    assert empty.p is None
    spark.conf.unset("spark.sql.exchange.reuse")


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # Made-up membership: 400 nodes, 150 groups, one group holding a third of the links.
    pairs = [(n, 0 if n % 3 == 0 else rng.randint(1, 150)) for n in range(400)] + [(n, rng.randint(1, 150)) for n in range(0, 400, 17)]
    df = spark.createDataFrame(pairs + [(1000, None)], "node long, group long")
    got = {r.node: r.component for r in min_label_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for n, g in pairs:
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp_min = {}
    for n, _ in pairs:
        comp_min.setdefault(find(n), set()).add(n)
    want = {n: min(comp_min[find(n)]) for n, _ in pairs}
    want[1000] = 1000
    assert got == want


def test_long_chains_of_links_are_one_component(spark):
    ids = list(range(3000))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = connected_components(links).agg(F.count("*"), F.max("component")).first()
    assert tuple(got) == (3000, 0)


def test_overlap_chains_match_pairwise_union_find(spark, data_dir):
    import os

    from carestar import jobs

    source = os.path.join(data_dir, "sf0.001")
    visits = [tuple(r) for r in jobs.dim_appointment(spark, source).select("patient_id", "appointment_id", "start_time", "end_time").collect()]
    parent = {v[1]: v[1] for v in visits}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_patient = {}
    for v in visits:
        by_patient.setdefault(v[0], []).append(v)
    for rows in by_patient.values():
        for i, a in enumerate(rows):
            for b in rows[i + 1 :]:
                if a[2] < b[3] and b[2] < a[3]:
                    ra, rb = find(a[1]), find(b[1])
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in visits:
        groups.setdefault(find(v[1]), []).append(v)
    want = sorted(
        (g[0][0], min(x[1] for x in g), len(g), min(x[2] for x in g), max(x[3] for x in g)) for g in groups.values() if len(g) >= 2
    )
    got = sorted(tuple(r) for r in jobs.overlap_chains(spark, source).collect())
    assert got == want


def test_previous_value_within_selected_buckets(skewed):
    order = ["s", "file", "line"]
    full = {r.line: r.prev for r in previous_value(skewed, "k", "hour", order, "e", "prev").collect()}
    chosen = skewed.select("k", "hour").distinct().where("hour % 7 = 0")
    part = previous_value(skewed, "k", "hour", order, "e", "prev", within=chosen).collect()
    expected_lines = {r.line for r in skewed.join(chosen, ["k", "hour"], "left_semi").collect()}
    assert {r.line for r in part} == expected_lines
    assert all(r.prev == full[r.line] for r in part)


def test_ntz_literal_ignores_session_time_zone(spark):
    import datetime as dt

    from carestar.functions.timefn import ntz_literal

    # A wall-clock time inside a daylight-saving gap of the session zone.
    t = dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(ntz_literal(t).alias("x")).first().x == t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
