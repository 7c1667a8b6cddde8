"""What changed: between two versions of the star, and over the life of a patient's record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import hour_bucket
from ..operators.sequence import previous_value, running_count
from ..schemas import PRIMARY_KEYS, SOURCE_ORDER
from .cleaning import coerce_patients, valid_rows

# Sums of fractions depend on the order of rows, so they may differ by this share without having changed.
TOLERANCE = 1e-9

# When a row was loaded says nothing about its content.
NOT_COMPARED = ("load_timestamp",)


def _differs(before: Column, after: Column, fractional: bool) -> Column:
    if not fractional:
        return ~before.eqNullSafe(after)
    far = F.abs(before - after) > F.greatest(F.abs(before), F.abs(after)) * F.lit(TOLERANCE)
    return F.coalesce(far, before.isNotNull() | after.isNotNull())


def table_changes(old: DataFrame, new: DataFrame, key: str, ignore: tuple[str, ...] = NOT_COMPARED) -> DataFrame:
    """Rows added, removed or changed from ``old`` to ``new``: ``(key_value, change, changed_columns)``.

    Rows are matched by ``key``, unique in both tables. Nulls equal nulls, and fractions differ
    only when they are more than one part in a billion apart. ``changed_columns`` lists names in
    alphabetical order, joined by commas, and is null for added and removed rows.
    """
    types = dict(new.dtypes)
    compared = sorted(c for c in new.columns if c != key and c not in ignore)
    before = old.select(F.col(key), F.struct(*compared).alias("before"))
    after = new.select(F.col(key), F.struct(*compared).alias("after"))
    names = F.array_join(
        F.array(
            *[
                F.when(_differs(F.col(f"before.{c}"), F.col(f"after.{c}"), types[c] in ("double", "float")), F.lit(c))
                for c in compared
            ]
        ),
        ",",
    )
    change = (
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(names != "", "changed")
    )
    return (
        before.join(after, key, "full_outer")
        .select(F.col(key).alias("key_value"), change.alias("change"), names.alias("names"))
        .where(F.col("change").isNotNull())
        .select("key_value", "change", F.when(F.col("change") == "changed", F.col("names")).alias("changed_columns"))
    )


def star_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every row that differs between two stars, by table and primary key.

    Each mapping holds the four star tables by name. Applying the keys to the old star gives the
    keys of the new one.
    """
    return reduce(
        DataFrame.unionByName,
        [
            table_changes(old[t], new[t], key).select(F.lit(t).alias("table_name"), "key_value", "change", "changed_columns")
            for t, key in PRIMARY_KEYS
        ],
    )


def dim_patient_history(raw_patients: DataFrame) -> DataFrame:
    """Every version of each patient's record with its period of validity.

    Valid rows follow each other by delivery time, then file position. A version starts at the
    first row and wherever the cleaned name, birth date or gender differs from the row before, so
    repeated and unchanged deliveries start none. The last version is current and has no
    ``valid_to``. A patient with very many deliveries is split by the hour of delivery.
    """
    order = ["ingested_at", *SOURCE_ORDER]
    rows = valid_rows(coerce_patients(raw_patients)).dropDuplicates(["patient_id", *order])
    rows = rows.withColumn("record", F.struct("patient_name", "dob", "gender")).withColumn("hour", hour_bucket("ingested_at"))
    compared = previous_value(rows, "patient_id", "hour", order, "record", "earlier")
    starts = compared.where(~F.col("record").eqNullSafe(F.col("earlier"))).withColumn("starts", F.lit(True))
    versions = running_count(starts, "patient_id", "hour", order, "starts", "version")
    following = versions.select(
        "patient_id", (F.col("version") - 1).alias("version"), F.col("ingested_at").cast("timestamp_ntz").alias("valid_to")
    )
    return versions.join(following, ["patient_id", "version"], "left").select(
        "patient_id",
        "version",
        "patient_name",
        "dob",
        "gender",
        F.col("ingested_at").cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _patient_history_sql() -> str:
    from .cleaning import CLEAN_TABLES_SQL

    return f"""WITH {CLEAN_TABLES_SQL},
history AS (
  SELECT DISTINCT patient_id, patient_name, dob, gender, ingested_at, src_file, src_line FROM valid_patients),
compared AS (
  SELECT *, lag((patient_name, dob, gender)) OVER w AS earlier FROM history
  WINDOW w AS (PARTITION BY patient_id ORDER BY ingested_at, src_file, src_line)),
starts AS (SELECT * FROM compared WHERE earlier IS NULL OR earlier IS DISTINCT FROM (patient_name, dob, gender))
SELECT patient_id, row_number() OVER w AS version, patient_name, dob, gender, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY patient_id ORDER BY ingested_at, src_file, src_line)"""


DIM_PATIENT_HISTORY_SQL = _patient_history_sql()
