"""The star build job: raw intake tables in, star tables, reports and one audit row out.

Order of work, each step a Spark job over the whole inputs:

1. profile the raw tables and write the quality report, before any cleaning;
2. stop with one error naming every missing required column;
3. coerce each raw table once and write the typed rows, with each row's first failed rule;
4. keep the first valid row per key and write the clean tables. Each row is marked with what
   becomes of it: visits know whether their patient exists, and treatments whether their visit does
   and survives. No later step joins tables only to find orphans;
5. write the visit dimension, then derive the other star tables from written tables;
6. write the reports and the run's counters;
7. append the audit row, last, as the mark of a completed run.

Every written table cuts the lineage, so a lost executor never sends later steps back to the raw
text. The counters are gathered while the tables are written, so no table is read again to be counted.
Every write replaces what it owns, so rerunning after a stop part-way leaves
exactly the state of one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import keep_first
from ..schemas import METRIC_COLUMNS, RAW_COLUMNS, SOURCE_ORDER
from ..session import checkpoint_root, path_exists, run_together
from ..sources.landing import delivered_tables
from ..sources.raw import require_columns
from ..sources.warehouse import (
    add_gold_audit_row,
    append_audit_log,
    create_star_schema,
    export_csv,
    load_by_name,
    seed_audit_log,
    write_report,
)
from . import analytics, quality
from .cleaning import COERCERS, KEYS, REASONS, valid_rows
from .star import build_dim_appointment, build_dim_doctor, build_dim_patient, build_fact_treatment

def latest_ingest_time(tables: dict[str, DataFrame]) -> dt.datetime:
    """The latest ``ingested_at`` over the intake tables, as one scalar."""
    from .star import latest_ingest

    return latest_ingest(tables).first()["load_time"]


def write_counted(df: DataFrame, uri: str, **counters: Column) -> tuple[DataFrame, dict[str, int]]:
    """Replace the table at ``uri`` by ``df``; return the written table, its ``rows`` and ``counters`` over them.

    The counters are aggregated by the tasks that write, each of which counts once.
    """
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counters.items()])
    counted.write.mode("overwrite").parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri), seen.get


def write_clean_tables(typed: dict[str, DataFrame], base: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the clean tables, each row marked with ``lost``: null if the row enters the star.

    Else ``lost`` tells why not: ``orphan`` for rows whose parent does not exist, ``cascaded`` for
    treatments whose visit is an orphan.
    """
    first = {t: keep_first(valid_rows(typed[t]), [KEYS[t]], list(SOURCE_ORDER)) for t in RAW_COLUMNS}
    patients, n_patients = write_counted(first["patients"], f"{base}/patients")

    known = patients.select("patient_id", F.lit(True).alias("known"))
    visits = first["appointments"].join(known, "patient_id", "left")
    visits = visits.withColumn("lost", F.when(F.col("known").isNull(), "orphan")).drop("known")
    visits, n_visits = write_counted(visits, f"{base}/appointments", orphans=F.count("lost"))

    parents = visits.select("appointment_id", F.coalesce("lost", F.lit("")).alias("fate"))
    treatments = first["treatments"].join(parents, "appointment_id", "left")
    lost = F.when(F.col("fate").isNull(), "orphan").when(F.col("fate") != "", "cascaded")
    treatments, n_treatments = write_counted(
        treatments.withColumn("lost", lost).drop("fate"),
        f"{base}/treatments",
        orphans=F.count_if(F.col("lost") == "orphan"),
        cascaded=F.count_if(F.col("lost") == "cascaded"),
    )
    return {"patients": patients, "appointments": visits, "treatments": treatments}, {
        "rows_transformed": n_patients["rows"] + n_visits["rows"] + n_treatments["rows"],
        "orphan_appointments": n_visits["orphans"],
        "orphan_treatments": n_treatments["orphans"],
        "cascaded_treatments": n_treatments["cascaded"],
    }


def _repeated_rows(typed: dict[str, DataFrame]) -> int:
    """Valid rows beyond the first of their key, counted from the keys themselves."""
    counts = quality.sum_counts([quality.typed_table_counts(typed[t], t) for t in RAW_COLUMNS])
    return counts.first()["duplicates_removed"]


def _start_audit_log(spark: SparkSession, audit_uri: str, history: DataFrame | None) -> None:
    # Seeding again replaces the same rows, so a run that stopped while seeding is made good.
    if history is not None:
        seed_audit_log(history, audit_uri)
    elif not path_exists(spark, audit_uri):
        seed_audit_log(spark.createDataFrame([], "audit_id bigint, created_at timestamp_ntz"), audit_uri)


def star_schema_build(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_uri: str,
    run_time: dt.datetime,
    history: DataFrame | None = None,
    threshold: int = 3,
    csv_export: bool = False,
) -> DataFrame:
    """Run the whole build into ``out_uri`` and return the appended audit row.

    ``run_time`` is both every ``load_timestamp`` and the audit row's
    ``created_at``. ``history`` seeds the audit log at ``out_uri/audit`` when
    none exists there yet.
    """
    base = out_uri.rstrip("/")
    audit_uri = f"{base}/audit"
    checkpoint_root(spark)
    run_together(
        lambda: write_report(quality.quality_report(tables), f"{base}/reports/data_quality_report"),
        lambda: _start_audit_log(spark, audit_uri, history),
    )
    require_columns(tables)

    def write_typed(t: str):
        by_reason = {r: F.count_if(F.col("reason") == r) for r in REASONS[t]}
        return write_counted(COERCERS[t](tables[t]), f"{base}/typed/{t}", **by_reason)

    written = dict(zip(RAW_COLUMNS, run_together(*[partial(write_typed, t) for t in RAW_COLUMNS])))
    typed = {t: table for t, (table, _) in written.items()}
    invalid = [(t, r, seen[r]) for t, (_, seen) in written.items() for r in REASONS[t] if seen[r]]
    invalid_report = spark.createDataFrame(invalid, "table_name string, reason string, invalid_rows bigint")
    (clean, counters), repeated, _ = run_together(
        lambda: write_clean_tables(typed, f"{base}/clean"),
        lambda: _repeated_rows(typed),
        lambda: write_report(invalid_report, f"{base}/reports/invalid_records"),
    )
    visits, treatments = (clean[t].where(F.col("lost").isNull()) for t in ("appointments", "treatments"))

    def write_star(name: str, table: DataFrame):
        return write_counted(table, f"{base}/silver/{name}")

    (dim_appointment, n_visits), (fact, n_facts) = run_together(
        lambda: write_star("dim_appointment", build_dim_appointment(visits, treatments)),
        lambda: write_star("fact_treatment", build_fact_treatment(treatments, run_time)),
    )
    # These read the written visit dimension instead of working it out again.
    (dim_patient, n_patients), (dim_doctor, n_doctors), _ = run_together(
        lambda: write_star("dim_patient", build_dim_patient(clean["patients"], dim_appointment, threshold)),
        lambda: write_star("dim_doctor", build_dim_doctor(dim_appointment)),
        lambda: write_report(
            analytics.business_summary(fact, dim_appointment), f"{base}/reports/business_metrics_summary"
        ),
    )
    if csv_export:
        tables_out = (dim_patient, dim_doctor, dim_appointment, fact)
        export_csv(dict(zip(("dim_patient", "dim_doctor", "dim_appointment", "fact_treatment"), tables_out)), f"{base}/silver/csv")

    counters |= {
        "rows_extracted": sum(seen["rows"] for _, seen in written.values()),
        "rows_loaded": sum(seen["rows"] for seen in (n_visits, n_facts, n_patients, n_doctors)),
        "invalid_records": sum(n for _, _, n in invalid),
        "duplicates_removed": repeated,
    }
    schema = ", ".join(f"{c} bigint" for c in METRIC_COLUMNS)
    metrics_row = spark.createDataFrame([tuple(counters[c] for c in METRIC_COLUMNS)], schema)
    write_report(metrics_row, f"{base}/reports/etl_metrics")
    return append_audit_log(spark, audit_uri, metrics_row, run_time)


def gold_from_csv(
    spark: SparkSession,
    lines: DataFrame,
    out_uri: str,
    run_time: dt.datetime | None = None,
    history: DataFrame | None = None,
    prefix: str = "clinic",
) -> str:
    """From delivered CSV files to the typed gold tables; returns the gold namespace.

    ``lines`` are the files' physical lines. They are parsed into the three raw tables, written once,
    and run through the star build. The star is then loaded into the gold tables of
    ``create_star_schema`` under ``out_uri/gold``, parents first, and the gold audit table gets this
    run's row last. A rerun replaces the star tables. ``run_time`` defaults to the latest day of
    delivery, so repeating a load of the same files gives the same tables.
    """
    base = out_uri.rstrip("/")
    raw = {}
    for name, table in delivered_tables(lines).items():
        table.write.mode("overwrite").parquet(f"{base}/raw/{name}")
        raw[name] = spark.read.schema(table.schema).parquet(f"{base}/raw/{name}")
    run_time = run_time or latest_ingest_time(raw) or dt.datetime.now()
    audit_row = star_schema_build(spark, raw, f"{base}/star", run_time, history=history, csv_export=True)
    gold = create_star_schema(spark, f"{base}/gold", prefix, history)
    load_by_name(spark, f"{base}/star/silver/csv", database=gold)
    add_gold_audit_row(audit_row, gold)
    return gold


def created_row(audit: DataFrame) -> DataFrame:
    """The audit row in its published column order."""
    return audit.select(
        "audit_id",
        "rows_extracted",
        "rows_transformed",
        "rows_loaded",
        "invalid_records",
        "duplicates_removed",
        "orphan_appointments",
        "orphan_treatments",
        "cascaded_treatments",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )


# Reference SQL (DuckDB dialect): the audit row a build over the raw tables
# appends after the rows of ``run_history``, stamped with the latest ingest time.
def _audit_row_sql() -> str:
    from .quality import _METRICS_CTE
    from .star import with_star

    return with_star(
        _METRICS_CTE
        + """SELECT (SELECT coalesce(max(audit_id), 0) + 1 FROM run_history) AS audit_id,
       rows_extracted, rows_transformed, rows_loaded, invalid_records, duplicates_removed,
       orphan_appointments, orphan_treatments, cascaded_treatments,
       (SELECT load_time FROM load_time) AS created_at
FROM metrics"""
    )


STAR_SCHEMA_BUILD_SQL = _audit_row_sql()
APPEND_AUDIT_LOG_SQL = STAR_SCHEMA_BUILD_SQL
