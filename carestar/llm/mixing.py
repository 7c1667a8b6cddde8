"""Mix sources to target weights by hash thresholds.

Every document has a fixed position, a hash of its id. A source that is to give a part of its
words gives the documents below a threshold position. The threshold comes from sums of words per
source and range of positions: the range in which the running total passes the budget is the
only one that is cut finer, again and again, until a document at most is left to decide. No
documents are sorted, and the choice for a smaller budget is part of that for a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from ..sources.raw import read_table

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Positions have so many bits; each histogram resolves so many of them.
POSITION_BITS, STEP_BITS = 60, 12


def _position(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - POSITION_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Return ``source, source_size, target``: ``share`` of all words dealt to the sources by weight.

    Sources in code point order, null last, take the weights in turn. No target exceeds ``most``
    times the size of its source; what is over goes to the others by weight. The level that all
    open sources reach per unit of weight follows from running totals over the sources, one row each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.col("full_before")) / F.col("open_weight")
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("full_before", F.sum("limit").over(by_fill) - F.col("limit"))
        .withColumn("open_weight", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", level)
        .withColumn("reached", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("reached") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def plan_mixture(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Return per source ``source, source_size, target, copies, threshold``.

    ``sizes`` has ``source, size, position``. Every document is taken ``copies`` times, and once
    more if its position is below ``threshold``.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = source_targets(sizes, weights, share, most).withColumn("copies", copies.cast("long"))
    left = F.col("target") - F.col("copies") * F.col("source_size")
    plan = plan.withColumns({"threshold": F.lit(0).cast("long"), "left": left, "undecided": F.lit(2).cast("long")})
    plan = materialize(plan, "mixture")
    shift = POSITION_BITS
    while shift > 0 and plan.where("undecided > 1").limit(1).count():
        # ``threshold`` starts the range of positions, 2 to the power ``shift`` wide, that is still open.
        parent, shift = shift, shift - STEP_BITS
        state = plan.select(F.col("source").alias("s"), "threshold", "left", "undecided").where("undecided > 1")
        inside = F.shiftright("position", parent) == F.shiftright("threshold", parent)
        part = F.shiftleft(F.shiftright("position", shift), shift).alias("part")
        sums = (
            sizes.join(state, F.col("source").eqNullSafe(F.col("s")) & inside)
            .groupBy("s", "left", part)
            .agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
            .withColumn("before", F.sum("words").over(Window.partitionBy("s").orderBy("part")) - F.col("words"))
        )
        # The last range that starts within the budget holds the threshold.
        edge = sums.where("before <= left").select(
            "s", F.col("part").alias("p"), (F.col("left") - F.col("before")).alias("l"), F.col("documents").alias("d"), F.col("words").alias("w")
        )
        edge = edge.groupBy("s").agg(F.max(F.struct("p", "l", "d", "w")).alias("edge")).select("s", "edge.*")
        # A range that is decided closes at whichever end is nearer to the budget.
        decided = (F.col("d") <= 1) | F.lit(shift == 0)
        end = F.when(decided & (2 * F.col("l") >= F.col("w")), F.col("p") + (1 << shift)).otherwise(F.col("p"))
        plan = materialize(
            plan.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "copies",
                F.coalesce(end, "threshold").alias("threshold"),
                F.coalesce("l", "left").alias("left"),
                F.when(decided | F.col("p").isNull(), 1).otherwise(F.col("d")).cast("long").alias("undecided"),
            ),
            "mixture",
        )
    return plan.select("source", "source_size", "target", "copies", "threshold")


def _with_times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with ``times``, how often the mix takes each document, and the columns of its source's plan."""
    planned = plan.withColumnRenamed("source", "planned_source")
    joined = rows.join(planned, F.col("source").eqNullSafe(F.col("planned_source")))
    return joined.withColumn("times", F.col("copies") + (F.col("position") < F.col("threshold")).cast("long"))


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select("doc_id", "source", words.alias("size"), _position(seed).alias("position")), "sizes")


def mixture(docs: DataFrame, seed: int = 8, **targets) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken`` for a mix of ``docs`` (``doc_id, text, source``).

    ``size`` counts words; null and empty texts have none. ``taken`` is ``size`` times the number
    of times that the mix holds the document. Rows that repeat a ``doc_id`` are taken alike, as are
    all documents with a null id. A null source is a source of its own. ``targets`` are the
    arguments of ``plan_mixture``.
    """
    sizes = _sizes(docs, seed)
    mixed = _with_times(sizes, plan_mixture(sizes, **targets))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 8, **targets) -> DataFrame:
    """The documents of the mix with the columns of ``docs``, whatever their names; one taken twice has two rows."""
    plan = plan_mixture(_sizes(docs, seed), **targets)
    rows = docs.select("source", _position(seed).alias("position"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    taken = _with_times(rows, plan).where("times > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    return repeated.select("row.*")


def document_mixture(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table mixed to weights 5, 2 and 1 in turn, 150% of its words in all."""
    return mixture(read_table(spark, source, "documents"))
