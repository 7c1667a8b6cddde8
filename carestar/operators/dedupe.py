"""Deterministic keep-first deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str = "_rank") -> DataFrame:
    """Keep the first row per ``keys`` by ascending ``order``.

    ``row_number() == 1`` lets Spark plan a partial group limit before the
    shuffle, so a key repeated across many partitions sends at most one row
    per map task, and a hot key cannot pile up in one reducer. The order must
    identify rows (for intake rows, ``src_file`` and ``src_line``); rows tied on
    it are exact repeats, so whichever survives is the same.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def duplicates_with_winner(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key with more than one row: the row count and the first row's ``order`` values.

    One partially aggregated ``groupBy``; ``min`` of a struct picks the first
    row in ``order`` without sorting the group.
    """
    first = F.min(F.struct(*[F.col(c) for c in order]))
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), first.alias("_first"))
        .where(F.col("rows") > 1)
        .select(*keys, "rows", *[F.col(f"_first.{c}").alias(c) for c in order])
    )
