"""Quality rules for texts: plain counts, and bands for how well a text compresses.

Zstandard shrinks prose to a share of its size that depends on its length. Text that repeats itself
shrinks far more, and random characters far less. The band of shares allowed at each length comes
from the corpus itself: it lies around the median share of all texts of about that length. Whole
texts have bands, and so have the chunks that they are cut into, so a long text cannot hide a
repetitive or random part of some size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.raw import read_table
from .text import SPACE

#: How far a share may lie from the median, in distances from the median to the upper quartile: below and
#: above it. The lower half of a corpus holds its repetitive texts, so it doesn't tell how prose varies.
BELOW, ABOVE = 4.5, 8.0
#: Few texts of some length say little about their band: it is wider by this, over the square root of their number.
CAUTION = 20.0
#: Least distance that counts, so that equal texts don't make a band of no width.
LEAST_SPREAD = 0.005
#: Bytes of a chunk, and the share of a text's chunks that may be outside their band.
CHUNK, BAD_CHUNKS = 4096, 0.3
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, n_bytes long, ratio double, chunks array<double>"
)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Number of words inside runs of ``width`` words that the text has twice or more."""
    runs = list(zip(*[words[i:] for i in range(width)]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    total, covered = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + width - max(i, covered)
            covered = i + width
    return total


def describe(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of ``SCHEMA`` after ``doc_id`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    # The last, shorter chunk is part of the whole text's share only.
    chunks = [data[i : i + CHUNK] for i in range(0, len(data) - CHUNK + 1, CHUNK)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        len(data),
        len(compressor.compress(data)) / len(data) if data else None,
        [len(compressor.compress(c)) / CHUNK for c in chunks],
    )


def _bands(shares: DataFrame, *keys: str) -> DataFrame:
    """Lowest and highest ``share`` allowed for each combination of ``keys``."""
    middle, upper = (F.percentile_approx("share", q, 10_000) for q in (0.5, 0.75))
    spread = F.greatest(upper - middle, F.lit(LEAST_SPREAD))
    caution = 1 + CAUTION / F.sqrt(F.count(F.lit(1)))
    low, high = middle - BELOW * spread * caution, middle + ABOVE * spread * caution
    return shares.groupBy(*keys).agg(low.alias("low"), high.alias("high"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge ``docs`` (``doc_id, text``): one row per input row with the counts of ``SCHEMA`` and ``kept``.

    ``base_failed`` marks texts with fewer than ten words, or with more than a fifth of their words
    in repeated runs. ``kept`` needs that rule and the compression bands to pass. Bands are set by
    the texts that pass the base rule, by powers of the square root of 2 in bytes. Null and empty texts have no
    words and fail; their ``ratio`` is null.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        for batch in batches:
            rows = [describe(text.as_py(), compressor) for text in batch.column(1)]
            columns = zip(*rows) if rows else [[]] * 9
            types = [pa.int64()] * 5 + [pa.bool_(), pa.int64(), pa.float64(), pa.list_(pa.float64())]
            names = [c.split()[0] for c in SCHEMA.split(",")]
            yield pa.record_batch([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], names)

    rows = materialize(docs.select("doc_id", "text").mapInArrow(described, SCHEMA), "compressed-texts")
    length = F.floor(2 * F.log2(F.greatest("n_bytes", F.lit(1)))).alias("length")
    passed = rows.where(~F.col("base_failed"))
    # A few dozen rows, one per class of lengths, and one row for all chunks.
    by_length = _bands(passed.select(length, F.col("ratio").alias("share")), "length")
    of_chunks = _bands(passed.select(F.explode("chunks").alias("share"))).withColumnsRenamed({"low": "chunk_low", "high": "chunk_high"})
    judged = rows.withColumn("length", length).join(F.broadcast(by_length), "length", "left").crossJoin(F.broadcast(of_chunks))
    outside = F.filter("chunks", lambda c: (c < F.col("chunk_low")) | (c > F.col("chunk_high")))
    bad_chunks = F.when(F.size("chunks") > 0, F.size(outside) / F.size("chunks")).otherwise(0.0)
    fits = F.col("ratio").between(F.col("low"), F.col("high")) & (bad_chunks <= BAD_CHUNKS)
    return judged.select(
        *[c for c in rows.columns if c != "chunks"],
        bad_chunks.alias("bad_chunks"),
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Quality rules over the ``documents`` table."""
    return quality_rules(read_table(spark, source, "documents"))
