"""Ordered look-backs per key that survive hot keys.

A window partitioned only by the key sends all rows of a key to one task; a
patient holding a third of all visits would then be sorted by a single task.
These operators split each key's sequence into buckets that follow the order
(for visits, the hour of the start time), work inside each (key, bucket) with
ordinary windows, and stitch buckets together through a per-bucket summary that
has at most one row per key and bucket. The result equals the plain
key-partitioned window, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    within: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a coarse
    time bucket of the first order column). The first row of a key gets null.
    ``order`` must identify rows within a key. With ``within`` (``key`` and
    ``bucket`` pairs) only rows of those buckets are returned, while the
    bucket summaries still cover all of ``df``.
    """
    # Rows that come in partitioned by the key alone would keep a hot key in one task.
    df = df.repartition(key, bucket)
    ordering = [F.col(c).asc() for c in order]
    in_bucket = Window.partitionBy(key, bucket).orderBy(*ordering)
    picked = df if within is None else df.join(within.select(key, bucket).distinct(), [key, bucket], "left_semi")
    rows = picked.withColumn("_prev_in_bucket", F.lag(value).over(in_bucket)).withColumn(
        "_pos_in_bucket", F.row_number().over(in_bucket)
    )
    # Last value of every non-empty bucket, then the last value of the bucket before it.
    last = df.groupBy(key, bucket).agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy(F.col(bucket).asc())
    carried = last.select(key, bucket, F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))
    joined = rows.join(carried, [key, bucket], "left")
    return joined.withColumn(
        out,
        F.when(F.col("_pos_in_bucket") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev_in_bucket")),
    ).drop("_prev_in_bucket", "_pos_in_bucket", "_prev_bucket_last")


def running_max_before(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all earlier rows of the key, null for the first."""
    # Rows that come in partitioned by the key alone would keep a hot key in one task.
    df = df.repartition(key, bucket)
    ordering = [F.col(c).asc() for c in order]
    in_bucket = Window.partitionBy(key, bucket).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_max_in_bucket", F.max(value).over(in_bucket))
    per_bucket = df.groupBy(key, bucket).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy(F.col(bucket).asc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, bucket, F.max("_bucket_max").over(earlier).alias("_earlier_max"))
    joined = rows.join(carried, [key, bucket], "left")
    both = F.greatest(F.col("_max_in_bucket"), F.col("_earlier_max"))
    return joined.withColumn(out, both).drop("_max_in_bucket", "_earlier_max")


def running_count(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    flag: str,
    out: str,
) -> DataFrame:
    """Add ``out``: how many rows up to and including this one have ``flag`` true, per key."""
    # Rows that come in partitioned by the key alone would keep a hot key in one task.
    df = df.repartition(key, bucket)
    ordering = [F.col(c).asc() for c in order]
    upto = Window.partitionBy(key, bucket).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    as_int = F.col(flag).cast("bigint")
    rows = df.withColumn("_count_in_bucket", F.sum(as_int).over(upto))
    per_bucket = df.groupBy(key, bucket).agg(F.sum(as_int).alias("_bucket_count"))
    earlier = Window.partitionBy(key).orderBy(F.col(bucket).asc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        key, bucket, F.coalesce(F.sum("_bucket_count").over(earlier), F.lit(0)).alias("_earlier_count")
    )
    joined = rows.join(carried, [key, bucket], "left")
    return joined.withColumn(out, F.col("_count_in_bucket") + F.col("_earlier_count")).drop(
        "_count_in_bucket", "_earlier_count"
    )


def next_bucket(buckets: DataFrame, marks: DataFrame, key: str, bucket: str) -> DataFrame:
    """For each ``(key, bucket)`` mark, the next non-empty bucket of that key after it.

    ``buckets`` lists the non-empty ``(key, bucket)`` pairs. The window runs over
    at most one row per key and bucket, plus the marks.
    """
    rows = buckets.select(key, bucket, F.lit(False).alias("_mark")).unionByName(
        marks.select(key, bucket, F.lit(True).alias("_mark"))
    )
    later = Window.partitionBy(key).orderBy(F.col(bucket)).rangeBetween(1, Window.unboundedFollowing)
    return (
        rows.withColumn("_next", F.min(F.when(~F.col("_mark"), F.col(bucket))).over(later))
        .where(F.col("_mark"))
        .select(key, F.col(bucket), "_next")
        .distinct()
    )
