"""Record linkage between patient ids that describe the same person.

Two ids are linked when some row of each has the same cleaned name (non-empty)
and the same birth date. Linking goes through the shared (name, birth date)
key rather than through pairs of ids, so a key held by thousands of rows adds
thousands of membership rows, never millions of pairs; the transitive closure
is the connected components of that membership graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import min_label_components
from .cleaning import coerce_patients


def patient_record_clusters(raw_patients: DataFrame) -> DataFrame:
    """One row per distinct raw patient id: the smallest id of its group and the group's size."""
    coerced = coerce_patients(raw_patients).where(F.col("patient_id").isNotNull())
    has_key = (F.col("patient_name") != "") & F.col("dob").isNotNull()
    membership = coerced.select(
        F.col("patient_id").alias("node"),
        F.when(has_key, F.struct(F.col("patient_name"), F.col("dob"))).alias("group"),
    )
    labels = min_label_components(membership)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# Reference SQL (DuckDB dialect): reachability over id-to-id links by a
# recursive query, an independent statement of the same closure.
PATIENT_RECORD_CLUSTERS_SQL = """
WITH RECURSIVE {clean},
ids AS (SELECT DISTINCT patient_id FROM coerced_patients WHERE patient_id IS NOT NULL),
keyed AS (
  SELECT DISTINCT patient_id, patient_name, dob FROM coerced_patients
  WHERE patient_id IS NOT NULL AND patient_name <> '' AND dob IS NOT NULL),
links AS (SELECT DISTINCT a.patient_id AS src, b.patient_id AS dst FROM keyed a JOIN keyed b USING (patient_name, dob)),
reach(src, dst) AS (
  SELECT patient_id, patient_id FROM ids
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
cluster AS (SELECT src AS patient_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT patient_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cluster
"""


def _clusters_sql() -> str:
    from .cleaning import CLEAN_TABLES_SQL

    return PATIENT_RECORD_CLUSTERS_SQL.format(clean=CLEAN_TABLES_SQL)


PATIENT_RECORD_CLUSTERS_SQL = _clusters_sql()
