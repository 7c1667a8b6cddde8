"""Session settings and shared work locations."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; ANSI mode stays on so gold casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "carestar", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Also registers it as the context's checkpoint directory so ``checkpoint()``
    works. Raises when the session names none: a job must never fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/carestar-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    The result has no lineage to recompute when executors are lost, and any number of later
    steps may read it at the cost of a scan.
    """
    spark = df.sparkSession
    location = work_location(spark, purpose)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs at the same time and return their results in order.

    Jobs with few tasks, such as reports and small tables, then fill the cluster together. If one
    fails, its error is raised once the others have ended.
    """
    in_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        return [job.result() for job in [pool.submit(in_session(step)) for step in steps]]


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
