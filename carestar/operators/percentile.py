"""Exact percentiles with linear interpolation, distributed.

Spark's ``percentile`` keeps a value-to-count map and merges each group's map
in a single task, so a group with many distinct values must fit in one
executor. Here no group is ever gathered in one task:

1. rows are counted per group and range of values. Ranges are a fixed function
   of the value, each less than half a percent wide, so there are few of them;
2. running totals over the ranges tell which range holds each target rank;
3. only in those ranges, the distinct values are counted and their running
   totals give the exact value at each rank.

Nothing depends on how Spark deals rows to partitions, so every plan gives the
same result. Both counts are aggregated before they are shuffled.

The value at fraction ``q`` is ``v[lo] + (v[hi] - v[lo]) * (p - lo)`` where
``p = q * (n - 1)``, ``lo = floor(p)`` and ``hi = ceil(p)`` over the group's
ascending non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per factor of e.
RANGES = 256


def value_range(value: Column) -> Column:
    """Number of the range that holds a value; it never falls as the value grows."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * RANGES)).cast("bigint")


def exact_percentiles(
    df: DataFrame, value: str, fractions: Sequence[float], names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per group of ``by``.

    Returns one row per group with at least one non-null value: the ``by``
    columns, ``n`` (non-null count) and one double column per name. Without
    ``by`` the result has one row, with nulls when there are no values.
    """
    keys = list(by)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_range", value_range(F.col("_v")))
    ranges = (
        vals.groupBy(*keys, "_range")
        .agg(F.count(F.lit(1)).alias("_in"))
        .withColumn("n", F.sum("_in").over(Window.partitionBy(*keys)))
        .withColumn("_before", F.sum("_in").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_in"))
    )
    places = [F.lit(float(q)) * (F.col("n") - 1) for q in fractions]
    ranks = [edge(p).cast("bigint") for p in places for edge in (F.floor, F.ceil)]
    holds = F.exists(F.array(*ranks), lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_in")))
    own = {c: f"_own_{i}" for i, c in enumerate([*keys, "_range"])}
    wanted = ranges.where(holds).drop("_in").withColumnsRenamed(own)
    same = [F.col(c).eqNullSafe(F.col(o)) for c, o in own.items()]
    counted = (
        vals.join(wanted, same)
        .groupBy(*keys, "_range", "_before", "n", "_v")
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    upto = F.sum("_times").over(Window.partitionBy(*keys, "_range").orderBy("_v")) + F.col("_before")
    placed = counted.withColumn("_upto", upto).withColumn("_from", F.col("_upto") - F.col("_times"))
    at = [F.max(F.when((r >= F.col("_from")) & (r < F.col("_upto")), F.col("_v"))) for r in ranks]
    found = placed.groupBy(*keys).agg(F.max("n").alias("n"), *[a.alias(f"_at{i}") for i, a in enumerate(at)])
    outs = []
    for i, (p, name) in enumerate(zip(places, names)):
        low, high = F.col(f"_at{2 * i}"), F.col(f"_at{2 * i + 1}")
        outs.append((low + (high - low) * (p - F.floor(p))).alias(name))
    return found.select(*keys, F.coalesce("n", F.lit(0)).alias("n"), *outs)
