"""Star tables published in complete versions that readers switch to at once.

Every run writes its tables to a folder of its own. Only when all of them are complete does an empty
marker file, ``versions/<number>/<folder>``, name the new version. Readers go by the markers, so they
see whole versions only, also while a run writes and after it stops part-way; such a run leaves
an unnamed folder and uses no number. One run publishes at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STAR_TABLES


def _file_system(spark: SparkSession, uri: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, location: str) -> dict[int, str]:
    """The folder of every published version by its number, oldest first."""
    path, fs = _file_system(spark, f"{location.rstrip('/')}/versions")
    if not fs.exists(path):
        return {}
    found = {}
    for number in fs.listStatus(path):
        markers = fs.listStatus(number.getPath())
        if markers:
            found[int(number.getPath().getName())] = f"{location.rstrip('/')}/data/{markers[0].getPath().getName()}"
    return dict(sorted(found.items()))


def publish_version(tables: dict[str, DataFrame], location: str) -> int:
    """Write the four star tables as the next version under ``location`` and return its number."""
    spark = next(iter(tables.values())).sparkSession
    base, folder = location.rstrip("/"), uuid.uuid4().hex
    for name in STAR_TABLES:
        tables[name].write.parquet(f"{base}/data/{folder}/{name}")
    number = max(versions(spark, location), default=0) + 1
    marker, fs = _file_system(spark, f"{base}/versions/{number}/{folder}")
    fs.createNewFile(marker)
    return number


def read_version(spark: SparkSession, location: str, number: int | None = None) -> dict[str, DataFrame]:
    """The four star tables of one version, the current one unless ``number`` names another."""
    published = versions(spark, location)
    if not published:
        raise ValueError(f"no version is published under {location}")
    folder = published[max(published) if number is None else number]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in STAR_TABLES}


def version_report(spark: SparkSession, location: str) -> DataFrame:
    """One row per version and star table with its row count; the newest version is current."""
    published = versions(spark, location)
    rows = [
        read_version(spark, location, number)[name]
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(number).cast("bigint").alias("version"),
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(number == max(published)).alias("is_current"),
        )
        for number in published
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, rows)
