"""Access to the intake tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_COLUMNS


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_intake(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The three raw intake tables (patients, appointments, treatments) under ``source``."""
    return {name: read_table(spark, source, name) for name in RAW_COLUMNS}


def missing_columns(df: DataFrame, required) -> list[str]:
    """Sorted required column names absent from ``df`` (case-sensitive)."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


class MissingColumnsError(ValueError):
    """Raised once, naming every required column that any input lacks."""


def raise_for_missing(absent: dict[str, list[str]]) -> None:
    """Raise one error that lists the ``absent`` columns of every table, if there are any."""
    problems = [f"{name}: {', '.join(sorted(columns))}" for name, columns in absent.items() if columns]
    if problems:
        raise MissingColumnsError("missing required columns - " + "; ".join(problems))


def require_columns(tables: dict[str, DataFrame]) -> None:
    """Raise one error listing all missing required columns over all intake tables."""
    raise_for_missing({name: missing_columns(df, RAW_COLUMNS[name]) for name, df in tables.items()})
