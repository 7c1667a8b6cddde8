"""Merge newly delivered intake files into existing star tables.

After any sequence of batches the star tables equal a full build over all
files received, with the same load time. Each batch:

1. drops files already processed (a rerun of a batch skips them);
2. merges the batch's valid rows into the stored clean tables. Keep-first is
   a minimum over file positions, so the new winner of a key is the smaller of
   its stored winner and the batch's best row; no earlier raw row is read again.
   Clean tables are partitioned by a hash bucket of their key and only the
   buckets the batch touched are rewritten;
3. finds the patients whose star rows can change: patients whose own row
   changed, the old and new patients of every visit whose winner changed, and
   the patients of visits whose treatments changed;
4. recomputes the star rows of every patient in those patients' hash buckets
   (visits with rollups and overlap flags, the frequent-visitor flag, the
   treatments of their visits) and replaces just those bucket partitions;
5. recomputes the exact cost threshold over all fact rows; when it moved,
   every fact row is flagged again, else only the rewritten buckets are;
6. rebuilds the doctor dimension (a distinct over visit doctors);
7. records the processed files and appends one audit row.

The merged clean rows and the changes of step 2 are first written aside as the
batch's plan; only then does stored state change. Every later step replaces whole
partitions computed from that plan and stored state, so a batch that stopped
part-way is run again from its plan and ends as if it had never stopped. Its
files count as processed once everything else is done; running a finished batch
again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import ntz_literal
from ..operators.dedupe import keep_first
from ..schemas import SOURCE_ORDER, STAR_TABLES
from ..session import checkpoint_root, materialize, path_exists, run_together
from ..sources.warehouse import append_audit_log, seed_audit_log
from . import quality
from .cleaning import COERCERS, KEYS, valid_rows
from .star import (
    DIM_APPOINTMENT_COLUMNS,
    DIM_PATIENT_COLUMNS,
    FACT_COLUMNS,
    Star,
    build_dim_appointment,
    build_dim_doctor,
    build_dim_patient,
    cost_threshold,
)

DEFAULT_BUCKETS = 64
TABLES = ("patients", "appointments", "treatments")
#: The column of each table that leads from a changed row to its patient.
LEADS_TO = {"patients": "patient_id", "appointments": "patient_id", "treatments": "appointment_id"}


def _bucket(col: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _overwrite_partitions(df: DataFrame, uri: str, by: str) -> None:
    # Rows are dealt by partition first, or every task would write a file into each of them.
    df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(uri)


class StarState:
    """Folders of one incrementally maintained star under ``uri``."""

    def __init__(self, spark: SparkSession, uri: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self.buckets = buckets

    def path(self, *parts: str) -> str:
        return "/".join([self.uri, *parts])

    def read(self, *parts: str) -> DataFrame | None:
        """The stored table, or None where nothing was ever completely written."""
        p = self.path(*parts)
        if not path_exists(self.spark, p):
            return None
        try:
            return self.spark.read.parquet(p)
        except AnalysisException as e:
            if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def processed_files(self) -> DataFrame | None:
        return self.read("processed")

    def clean(self, table: str) -> DataFrame | None:
        return self.read("clean", table)

    def star_table(self, name: str) -> DataFrame | None:
        return self.read("star", name)

    def star(self) -> dict[str, DataFrame]:
        """The current star tables without their bucket column."""
        return {name: self.star_table(name).drop("_bucket") for name in STAR_TABLES}


def _plan_merge(state: StarState, plan: str, table: str, delivered: DataFrame) -> DataFrame:
    """Plan the merge of one table and return the batch's new raw rows.

    Writes the table's clean rows after the batch in all touched buckets (``merged``), and where its
    new winners and those they replace lead to (``changed``).
    """
    key, leads_to = KEYS[table], LEADS_TO[table]
    done = state.processed_files()
    if done is not None:
        delivered = delivered.join(done.select("src_file").distinct(), "src_file", "left_anti")
    new = materialize(delivered, "new-rows")
    valid = valid_rows(COERCERS[table](new)).withColumn("_bucket", _bucket(key, state.buckets))
    rows, stored = valid.withColumn("_is_new", F.lit(True)), state.clean(table)
    if stored is not None:
        old = stored.join(F.broadcast(valid.select("_bucket").distinct()), "_bucket", "left_semi")
        rows = rows.unionByName(old.withColumn("_is_new", F.lit(False)))
    keep_first(rows, [key], list(SOURCE_ORDER)).write.mode("overwrite").parquet(state.path(plan, table, "merged"))
    won = state.spark.read.schema(rows.schema).parquet(state.path(plan, table, "merged")).where("_is_new")
    changed = won.select(leads_to)
    if stored is not None and leads_to != key:
        changed = changed.unionByName(stored.join(won.select(key), key, "left_semi").select(leads_to))
    changed.distinct().write.mode("overwrite").parquet(state.path(plan, table, "changed"))
    return new


def _batch_plan(state: StarState, batch: dict[str, DataFrame], batch_id: int) -> str:
    """Write what the batch changes, unless an earlier attempt has, and return the plan's folder."""
    plan = f"plans/batch-{batch_id}"
    if path_exists(state.spark, state.path(plan, "ready", "_SUCCESS")):
        return plan
    new = dict(zip(TABLES, run_together(*[partial(_plan_merge, state, plan, t, batch[t]) for t in TABLES])))
    quality.raw_counts(new).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(state.path(plan, "raw_counts"))
    files = reduce(DataFrame.unionByName, [new[t].select("src_file") for t in TABLES]).distinct()
    files.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(state.path(plan, "files"))
    state.spark.range(1).write.mode("overwrite").parquet(state.path(plan, "ready"))
    return plan


def _affected_patients(state: StarState, changed: dict[str, DataFrame]) -> DataFrame:
    visits = state.clean("appointments").join(changed["treatments"], "appointment_id", "left_semi").select("patient_id")
    found = changed["patients"].unionByName(changed["appointments"]).unionByName(visits)
    return found.where(F.col("patient_id").isNotNull()).distinct()


def _rebuild_buckets(state: StarState, buckets: DataFrame, load_time: dt.datetime, threshold_rows: int = 3):
    """Star rows of every patient in ``buckets``, each with its ``_bucket``."""
    b = state.buckets
    patients = state.clean("patients").drop("_bucket")
    visits = state.clean("appointments").drop("_bucket")
    treatments = state.clean("treatments").drop("_bucket")
    in_scope = F.broadcast(buckets)
    patients_b = patients.withColumn("_bucket", _bucket("patient_id", b)).join(in_scope, "_bucket", "left_semi").drop("_bucket")
    visits_b = visits.withColumn("_bucket", _bucket("patient_id", b)).join(in_scope, "_bucket", "left_semi").drop("_bucket")
    kept_visits = visits_b.join(patients_b.select("patient_id"), "patient_id", "left_semi")
    kept_treatments = treatments.join(kept_visits.select("appointment_id"), "appointment_id", "left_semi")
    dim_appointment = materialize(build_dim_appointment(kept_visits, kept_treatments), "visits")
    dim_patient = build_dim_patient(patients_b.drop(*SOURCE_ORDER, "ingested_at"), dim_appointment, threshold_rows)
    fact = (
        kept_treatments.join(kept_visits.select("appointment_id", "patient_id"), "appointment_id")
        .withColumn("load_timestamp", ntz_literal(load_time))
        .withColumn("_bucket", _bucket("patient_id", b))
        .drop("patient_id")
    )
    return (
        dim_patient.withColumn("_bucket", _bucket("patient_id", b)),
        dim_appointment.withColumn("_bucket", _bucket("patient_id", b)),
        materialize(fact, "facts"),
    )


def refresh_star(
    spark: SparkSession,
    batch: dict[str, DataFrame],
    state_uri: str,
    load_time: dt.datetime,
    batch_id: int,
    history: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge one batch of whole intake files into the star kept under ``state_uri``.

    Returns the row count of each star table after the batch.
    """
    checkpoint_root(spark)
    state = StarState(spark, state_uri, buckets)
    done = state.processed_files()
    if done is not None and done.where(F.col("batch_id") == batch_id).limit(1).count():
        return _row_counts(state)
    plan = _batch_plan(state, batch, batch_id)
    # Raw counts of this batch feed the cumulative audit counters.
    _overwrite_partitions(state.read(plan, "raw_counts"), state.path("raw_counts"), "batch_id")
    for t in TABLES:
        _overwrite_partitions(state.read(plan, t, "merged").drop("_is_new"), state.path("clean", t), "_bucket")
    changed = {t: state.read(plan, t, "changed") for t in TABLES}

    affected = _affected_patients(state, changed)
    touched = affected.select(_bucket("patient_id", buckets).alias("_bucket")).distinct().checkpoint()
    dim_patient_b, dim_appointment_b, fact_b = _rebuild_buckets(state, touched, load_time)

    star_uri = state.path("star")
    _overwrite_partitions(dim_patient_b.select(*DIM_PATIENT_COLUMNS, "_bucket"), f"{star_uri}/dim_patient", "_bucket")
    _overwrite_partitions(dim_appointment_b.select(*DIM_APPOINTMENT_COLUMNS, "_bucket"), f"{star_uri}/dim_appointment", "_bucket")
    _write_empty_buckets(state, touched, dim_appointment_b, "dim_appointment", DIM_APPOINTMENT_COLUMNS)
    _write_empty_buckets(state, touched, dim_patient_b, "dim_patient", DIM_PATIENT_COLUMNS)

    stored_fact = state.star_table("fact_treatment")
    untouched = None
    if stored_fact is not None:
        untouched = stored_fact.join(F.broadcast(touched), "_bucket", "left_anti").drop("is_high_cost_outlier")
    all_costs = fact_b.select("cost") if untouched is None else fact_b.select("cost").unionByName(untouched.select("cost"))
    threshold = cost_threshold(all_costs).first()["threshold"]
    previous = state.read("threshold")
    moved = previous is None or previous.first()["threshold"] != threshold
    flag = (F.col("cost") >= F.lit(threshold)).alias("is_high_cost_outlier")
    rewrite = fact_b.select(*[c for c in FACT_COLUMNS if c != "is_high_cost_outlier"], "_bucket")
    if moved and untouched is not None:
        rewrite = materialize(rewrite.unionByName(untouched.select(*rewrite.columns)), "facts")
    fact_out = rewrite.select(*[flag if c == "is_high_cost_outlier" else F.col(c) for c in FACT_COLUMNS], "_bucket")
    _overwrite_partitions(fact_out, f"{star_uri}/fact_treatment", "_bucket")
    _write_empty_buckets(state, touched, fact_out, "fact_treatment", FACT_COLUMNS)
    spark.createDataFrame([(float(threshold),)], "threshold double").write.mode("overwrite").parquet(state.path("threshold"))

    doctors = build_dim_doctor(state.star_table("dim_appointment").drop("_bucket")).checkpoint()
    doctors.write.mode("overwrite").parquet(f"{star_uri}/dim_doctor")

    _audit(state, history, load_time, batch_id)
    _overwrite_partitions(state.read(plan, "files"), state.path("processed"), "batch_id")
    return _row_counts(state)


def _row_counts(state: StarState) -> DataFrame:
    counts = [
        state.star_table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def _write_empty_buckets(state: StarState, touched: DataFrame, written: DataFrame, name: str, columns) -> None:
    """Clear touched buckets that now hold no rows (their stale files would otherwise survive)."""
    stored = state.star_table(name)
    if stored is None:
        return
    present = written.select("_bucket").distinct()
    # Only buckets that still have stored rows need it; each takes a job of its own.
    stale = stored.select("_bucket").distinct()
    empty = touched.join(present, "_bucket", "left_anti").join(stale, "_bucket", "left_semi").collect()
    if not empty:
        return
    schema = stored.select(*columns, "_bucket").schema
    for row in empty:
        target = state.path("star", name, f"_bucket={row['_bucket']}")
        state.spark.createDataFrame([], schema).drop("_bucket").write.mode("overwrite").parquet(target)


def _audit(state: StarState, history: DataFrame | None, run_time: dt.datetime, batch_id: int) -> None:
    """Append the batch's audit row: the run counters over all files received so far."""
    audit_uri = state.path("audit")
    if history is not None:
        seed_audit_log(history, audit_uri)
    elif not path_exists(state.spark, audit_uri):
        seed_audit_log(state.spark.createDataFrame([], "audit_id bigint, created_at timestamp_ntz"), audit_uri)
    star = state.star()
    clean = {t: state.clean(t).drop("_bucket") for t in TABLES}
    loaded = Star(
        patients=clean["patients"],
        visits=clean["appointments"],
        treatments=clean["treatments"],
        kept_visits=None,
        kept_treatments=None,
        dim_appointment=star["dim_appointment"],
        dim_patient=star["dim_patient"],
        dim_doctor=star["dim_doctor"],
        fact_treatment=star["fact_treatment"],
    )
    raw = state.read("raw_counts").agg(
        F.sum("rows_extracted").cast("bigint").alias("rows_extracted"),
        F.sum("invalid_records").cast("bigint").alias("invalid_records"),
    )
    # Keys also repeat across batches: what is neither invalid nor the first row of its key was removed.
    kept = sum(clean[t].count() for t in TABLES)
    raw = raw.withColumn("duplicates_removed", F.col("rows_extracted") - F.col("invalid_records") - F.lit(kept))
    metrics = quality.metrics_from_counts(raw, loaded)
    append_audit_log(state.spark, audit_uri, metrics, run_time, run_key=f"batch-{batch_id}")
