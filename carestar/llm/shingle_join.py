"""Similarity join of documents by the Jaccard overlap of their word shingles.

The join is the product of the sparse document-by-shingle matrix with its transpose, worked out
in blocks: entry (x, y) of the product is the number of shingles that x and y share. Three exact
reductions keep the product small.

1. *Columns.* Two sets of sizes m and n with Jaccard index t or more share at least one of their
   first ``m - ceil(t*m) + 1`` and ``n - ceil(t*n) + 1`` shingles, whatever the common order. Only
   those columns look for partners. Shingles found often in a sample of the documents come last in
   that order; a poor sample costs time, never a link.
2. *Rows.* Documents with equal sets are one row, before any column is looked at. Columns with few rows give pairs of rows; those
   that sizes or histograms of shingles rule out are dropped, and only the others get an entry of
   the product. Columns with many rows join them in clusters, outside of which their rows never meet.
3. *Blocks.* A cluster is cut into blocks of rows. The product of a block accumulates overlap counts
   over slices of its columns and drops pairs below the bound that the two sizes give. It returns
   one row per document, its smallest partner's group, not all pairs. Pairs of blocks are multiplied
   only where they may join documents that are not connected yet.

A common shingle, and a group of copies that holds a large share of all documents, are aggregated
before they are shuffled and spread over block pairs afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.components import connected_components
from ..session import materialize
from ..sources.raw import read_table
from .text import ShingleHasher, few_rows

#: Every document whose hash is 0 modulo this counts towards the order of shingles.
ORDER_SAMPLE = 16
#: At most so many shingles are put last, the most frequent ones: 8 MB for each task.
ORDER_SIZE = 1_000_000
#: Columns are named by so many bits of their shingle's hash. Two shingles in one column cost time, never a link.
COLUMN_BITS = 48
#: Columns with at most so many rows give pairs of rows.
PAIRED_ROWS = 64
#: Bits of the map that tells which rows are needed: 8 MB for each task.
NEEDED_BITS = 1 << 26
#: Bins of the histogram that bounds how many shingles two documents can share.
BINS = 256
#: Rows of a block, and columns that one step of a block's product takes.
BLOCK_ROWS, BLOCK_COLUMNS = 1024, 4096
#: Documents of a cluster that all its blocks meet first.
PIVOTS = 8


def _column_names(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COLUMN_BITS)).view(np.int64)


def _needed_rows(rows: DataFrame, needed: DataFrame) -> DataFrame:
    """``rows`` whose values are in ``needed`` in all its columns, and a few others that have the same hash.

    The rows are looked up where they are, in a map of hashes, as a join might send all of them. Only
    steps that the few others cost time, but change nothing, may follow.
    """
    bit = F.pmod(F.xxhash64(*needed.columns), F.lit(NEEDED_BITS))
    words = needed.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow()
    found = np.zeros(NEEDED_BITS // 64, np.int64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(found)

    def is_set(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return rows.where(F.pandas_udf(is_set, "boolean")(bit))


def _common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted columns that two or more of the sampled documents hold, and how many hold each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(width)
        for batch in few_rows(batches):
            found = [hasher(t) for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(_column_names(np.concatenate([*found, np.empty(0, np.uint64)])))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ORDER_SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(hashed, "shingle long").groupBy("shingle").count().where("count > 1")
    top = counts.orderBy(F.desc("count"), "shingle").limit(ORDER_SIZE).toArrow()
    shingles, times = top.column(0).to_numpy(), top.column(1).to_numpy()
    order = np.argsort(shingles)
    return shingles[order], times[order].astype(np.int32)


def _describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and the columns that look for partners."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, width))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (last, times) = ShingleHasher(width), shared.value
        for batch in few_rows(batches):
            sizes, digests, bins, rare, often = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                s = hasher(text)
                n = len(s)
                sizes.append(n)
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if n else None)
                bins.append(np.minimum(np.bincount((s & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes())
                wanted = n - -(-percent * n // 100) + 1 if n else 0
                names = _column_names(s)
                if len(last):
                    at = np.minimum(np.searchsorted(last, names), len(last) - 1)
                    is_common = last[at] == names
                    first = names[~is_common][:wanted]
                    rest = names[is_common][np.argsort(times[at[is_common]], kind="stable")]
                    often.append(rest[: wanted - len(first)])
                else:
                    first = names[:wanted]
                    often.append(np.empty(0, np.int64))
                rare.append(first)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bins": pa.array(bins, pa.binary()),
                    "rare": _lists(rare),
                    "often": _lists(often),
                }
            )

    columns = "doc_id long, n_shingles long, digest binary, bins binary, rare array<long>, often array<long>"
    found = materialize(docs.select("doc_id", "text").mapInArrow(described, columns), "shingles")
    shared.destroy()
    return found


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _may_link(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose histograms show that they share too few shingles.

    Two sets share at most the sum of the smaller of their two counts in every histogram bin.
    """

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("bins", "b_bins")
            )
            most = np.minimum(one, other).sum(axis=1, dtype=np.int64)
            full = ((one == 255) & (other == 255)).any(axis=1)
            total = batch.column("n").to_numpy() + batch.column("b_n").to_numpy()
            keep = full | ((100 + percent) * most >= percent * total)
            yield batch.select(["doc_id", "first"]).filter(pa.array(keep))

    bins = described.select("doc_id", F.col("n_shingles").alias("n"), "bins")
    others = bins.select(F.col("doc_id").alias("first"), F.col("n").alias("b_n"), F.col("bins").alias("b_bins"))
    kept = pairs.join(bins, "doc_id").join(others, "first").mapInArrow(bounded, "doc_id long, first long")
    # An id with several texts gives its pair once for each.
    return kept.distinct()


def _meetings(described: DataFrame, percent: int) -> DataFrame:
    """Documents that share a rare partner-seeking column: ``doc_id, first, is_long``, with ``first`` below ``doc_id``.

    Columns with few rows give all pairs of similar size; every row of a long column meets its first one.
    """
    column = Window.partitionBy("shingle").orderBy("doc_id")
    whole = column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = column.rowsBetween(1 - PAIRED_ROWS, -1)
    rows = described.select("doc_id", F.col("n_shingles").alias("n"), F.explode("rare").alias("shingle"))
    rows = rows.withColumns({"held": F.count("*").over(whole), "lowest": F.min("doc_id").over(whole)}).where("held > 1")
    is_long = F.col("held") > PAIRED_ROWS
    rows = rows.withColumn("others", F.collect_list(F.when(~is_long, F.struct("doc_id", "n"))).over(before))
    similar = F.filter("others", lambda o: F.least(o["n"], F.col("n")) * 100 >= F.greatest(o["n"], F.col("n")) * percent)
    met = F.when(is_long, F.array("lowest")).otherwise(F.transform(similar, lambda o: o["doc_id"]))
    pairs = rows.select("doc_id", F.explode(met).alias("first"), is_long.alias("is_long"))
    return materialize(pairs.where("doc_id > first").distinct(), "meetings")


def _clusters(described: DataFrame, meetings: DataFrame) -> DataFrame:
    """``doc_id, cluster`` of documents in columns with many rows; those that share such a column are in one cluster."""
    # Any share of the documents may hold a common shingle, so its rows stay where they are and look up
    # the first one. There are at most ORDER_SIZE common shingles.
    often = described.select("doc_id", F.explode("often").alias("shingle"))
    first = often.groupBy("shingle").agg(F.min("doc_id").alias("first"))
    often = often.join(F.broadcast(first), "shingle").select("doc_id", "first").where("doc_id > first")
    found = connected_components(meetings.where("is_long").select("doc_id", "first").union(often), "doc_id", "first")
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def _pairs(described: DataFrame, meetings: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(doc_id, first)`` that share a column with few rows, may be similar and are not in one cluster."""
    pairs = (
        meetings.where("NOT is_long")
        .select("doc_id", "first")
        .join(clusters, "doc_id", "left")
        .join(clusters.toDF("first", "first_cluster"), "first", "left")
        .where(F.coalesce(F.col("cluster") != F.col("first_cluster"), F.lit(True)))
    )
    return materialize(_may_link(pairs.select("doc_id", "first"), described, percent), "pairs")


def _packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the texts compressed one by one, as they are sent once for each pair and block."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in few_rows(batches):
            texts = [compressor.compress(t.as_py().encode()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return docs.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(packed, "doc_id long, text binary")


class _PackedHasher:
    """Shingles of a compressed text."""

    def __init__(self, width: int) -> None:
        self._hasher, self._open = ShingleHasher(width), zstandard.ZstdDecompressor()

    def __call__(self, text: bytes) -> np.ndarray:
        return self._hasher(self._open.decompress(text).decode())


def _pair_links(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)``: those of ``pairs`` whose entry in the product reaches the bound of their sizes."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _PackedHasher(width)
        held, row = None, None
        for batch in batches:
            keep = []
            for first_text, text in zip(batch.column("first_text"), batch.column("text")):
                # Pairs with the same first document mostly follow each other.
                if held is None or first_text != held:
                    held, row = first_text, hasher(first_text.as_py())
                other = hasher(text.as_py())
                shared = len(np.intersect1d(row, other, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(row) + len(other) - shared))
            yield pa.record_batch([batch.column("doc_id"), batch.column("first")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    firsts = texts.select(F.col("doc_id").alias("first"), F.col("text").alias("first_text"))
    return pairs.join(texts, "doc_id").join(firsts, "first").mapInArrow(multiply, "a long, b long")


def shared_counts(rows: list[np.ndarray]) -> np.ndarray:
    """The product of a document-by-shingle matrix with its transpose, over slices of its columns."""
    sizes = [len(r) for r in rows]
    _, column, times = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(rows)), sizes)
    keep = times[column] > 1
    row, column = row[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    product = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        block = np.zeros((len(rows), min(BLOCK_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        block[row[lo:hi], column[lo:hi] - start] = 1
        product += block @ block.T
    return product


def linked_groups(rows: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row: the first row that links lead to, and its number of direct links."""
    size = np.array([len(r) for r in rows], np.float32)
    shared = shared_counts(rows)
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(linked, True)
    group = np.arange(len(rows))
    while True:
        lower = np.where(linked, group[None, :], len(rows)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group, linked.sum(axis=1) - 1
        group = lower


def _multiply(docs: DataFrame, blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(cluster, a, b)`` among the documents of each block, given as ``doc_id, cluster, upper, lower``."""

    def multiply(block: pa.Table) -> pa.Table:
        hasher = _PackedHasher(width)
        ids = block.column("doc_id").to_numpy()
        group, _ = linked_groups([hasher(t) for t in block.column("text").to_pylist()], percent)
        moved = group != np.arange(len(ids))
        return pa.table({"cluster": block.column("cluster").filter(pa.array(moved)), "a": ids[moved], "b": ids[group[moved]]})

    # A fixed number of partitions: small blocks would be put together by size, but their work is not small.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text").join(blocks, "doc_id").repartition(tasks, "cluster", "upper", "lower")
    links = texts.groupBy("cluster", "upper", "lower").applyInArrow(multiply, "cluster long, a long, b long")
    return materialize(links, "links")


def _n_blocks(rows: Column) -> Column:
    return F.ceil(rows / BLOCK_ROWS)


def _block_links(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents of each cluster, given as ``doc_id, cluster``.

    First every block is multiplied with itself and with a few pivots that all blocks of its cluster
    share. This joins most of a large group of near copies. Documents that are joined already need no
    more links among themselves, so only the rows outside the largest group of a cluster meet all others.
    """
    pivots = [F.min(F.struct(F.xxhash64(F.lit(seed), "doc_id"), "doc_id"))["doc_id"] for seed in range(PIVOTS)]
    size = rows.groupBy("cluster").agg(_n_blocks(F.count("*")).alias("blocks"), F.array(*pivots).alias("pivots"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.explode(F.when(F.array_contains("pivots", F.col("doc_id")), everywhere).otherwise(F.array(own)))
    sized = materialize(rows.join(size, "cluster"), "clusters")
    alone = sized.select("doc_id", "cluster", block.alias("upper")).withColumn("lower", F.col("upper"))
    links = _multiply(docs, alone, width, percent)

    several = sized.where("blocks > 1").select("doc_id", "cluster")
    if several.isEmpty():
        return links.select("a", "b")
    within = links.join(several.select("cluster").distinct(), "cluster", "left_semi")
    joined = connected_components(within.select("a", "b")).select(F.col("node").alias("doc_id"), "component")
    grouped = several.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    counts = grouped.groupBy("cluster", "component").count().groupBy("cluster")
    largest = counts.agg(
        F.max(F.struct("count", "component")).alias("largest"), F.sum("count").alias("total")
    ).select(
        "cluster",
        F.col("largest.component").alias("main"),
        _n_blocks(F.col("largest.count")).alias("main_blocks"),
        _n_blocks(F.col("total") - F.col("largest.count")).alias("rest_blocks"),
    )
    # Blocks of the rest come first; those of the largest group follow and do not meet each other.
    is_main = F.col("component") == F.col("main")
    own = F.when(is_main, F.col("rest_blocks") + F.pmod(F.xxhash64("doc_id"), "main_blocks")).otherwise(
        F.pmod(F.xxhash64("doc_id"), F.greatest("rest_blocks", F.lit(1)))
    )
    others = F.when(is_main, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks"))
    met = grouped.join(largest.where("rest_blocks > 0"), "cluster").withColumn("own", own)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1))).where("own != other")
    pairs = met.select("doc_id", "cluster", F.least("own", "other").alias("upper"), F.greatest("own", "other").alias("lower"))
    return links.union(_multiply(docs, pairs, width, percent)).select("a", "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents by links between those whose shingle sets have a Jaccard index of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns ``doc_id,
    n_shingles, component_id`` with one row per input row; ``component_id`` is the smallest
    ``doc_id`` that links lead to, itself included. Texts with fewer than ``width`` words have one
    shingle, the whole sequence. Null texts and texts without words have none and are linked with
    nothing. Rows that repeat a ``doc_id`` count as one document. A null ``doc_id`` is linked with
    nothing and has no component.
    """
    described = _describe(docs, width, percent)
    named = described.where(F.col("doc_id").isNotNull())
    sets = named.where("n_shingles > 0").select("doc_id", "digest")
    first_of_set = sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = materialize(sets.join(first_of_set, "digest").where("doc_id > first").select("doc_id", "first"), "copies")
    # Copies of a set stand behind its first document, which alone looks for partners.
    rows = _needed_rows(named, first_of_set.select(F.col("first").alias("doc_id"), "digest"))
    meetings = _meetings(rows, percent)
    clusters = _clusters(rows, meetings)
    pairs = _pairs(rows, meetings, clusters, percent)
    involved = clusters.select("doc_id").union(pairs.select("doc_id")).union(pairs.select("first"))
    texts = materialize(_packed_texts(_needed_rows(docs, involved)), "texts")
    links = _block_links(texts, clusters, width, percent).union(_pair_links(texts, pairs, width, percent))
    links = links.union(copies.select("doc_id", "first"))
    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    return described.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents, the one with the smallest id stays.

    Documents without an id stay as well.
    """
    groups = similar_documents(docs, width, percent)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: five-word shingles, Jaccard index 0.75 or more."""
    return similar_documents(read_table(spark, source, "documents"))
