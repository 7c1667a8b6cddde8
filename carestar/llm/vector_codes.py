"""Product quantization of vectors: each part of a vector is replaced by the number of a codebook entry.

Codebooks come from Lloyd's algorithm in whole numbers, so every run gives the same result. Most
parts are assigned without looking at them one by one:

1. **Blocks.** Each task sorts the parts of its vectors along a Hilbert curve and cuts them into
   flat blocks. A block stores the box around its parts (smallest and largest value per component)
   and their sums. The blocks are written once and read in every round.
2. **Shortlists.** In each round, an entry whose least distance to a block's box exceeds another
   entry's greatest distance can't be the nearest for any part in it. What is left is the block's
   shortlist. If it has one entry, the block's stored sums count for it as a whole.
3. **Kernels.** Other blocks compute exact integer distances to their shortlist only.

A round sends sums and counts per codebook entry, never vectors, whatever the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.raw import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Larger components are refused: exact distances would not fit a long.
LARGEST = 4096.0
#: Vectors that are sorted together, and parts in a block.
CHUNK, BLOCK = 1 << 13, 32
_BITS = 6


def hilbert_order(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Order of the rows of ``points`` along a Hilbert curve through their bounding box.

    The coordinates are brought to ``bits`` bits each and turned into the curve's transposed index
    by J. Skilling's method, for all rows at once.
    """
    low, high = points.min(0), points.max(0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            swap = (x[0] ^ x[i]) & (q - 1)
            inverted = x[i] & q != 0
            x[0] ^= np.where(inverted, q - 1, swap)
            x[i] ^= np.where(inverted, 0, swap)
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    # The index takes the highest bit of every coordinate, then the next one; lexsort wants the last key first.
    digits = [sum(((x[i] >> b) & 1) << (len(x) - 1 - i) for i in range(len(x))) for b in range(bits)]
    return np.lexsort(digits)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry may be the nearest one of a point in the box."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return least <= most.min(1, keepdims=True)


def nearest(box: dict[str, np.ndarray], entries: np.ndarray, all_distances: bool = True):
    """Each part's nearest entry and squared distance; the lower number wins a tie.

    ``box`` holds ``parts`` in Hilbert order and ``low`` and ``high`` of their blocks. Without
    ``all_distances``, parts of blocks with a single candidate get no distance (-1).
    """
    lists = shortlists(box["low"], box["high"], entries)
    n = len(box["parts"])
    code = np.repeat(lists.argmax(1), BLOCK)[:n]
    best = np.full(n, -1)
    open_blocks = np.full(len(lists), True) if all_distances else lists.sum(1) > 1
    best[np.repeat(open_blocks, BLOCK)[:n]] = np.iinfo(np.int64).max
    for number, entry in enumerate(entries):
        rows = np.flatnonzero(np.repeat(lists[:, number] & open_blocks, BLOCK)[:n])
        distance = ((box["parts"][rows] - entry) ** 2).sum(1)
        nearer = distance < best[rows]
        best[rows[nearer]] = distance[nearer]
        code[rows[nearer]] = number
    return code, best


def _sums(box: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the parts that are nearest to each entry."""
    code, best = nearest(box, entries, all_distances=False)
    counts = np.bincount(code, minlength=len(entries))
    sums = np.zeros(entries.shape, np.int64)
    whole = best[::BLOCK] < 0
    np.add.at(sums, code[::BLOCK][whole], box["sums"][whole])
    np.add.at(sums, code[best >= 0], box["parts"][best >= 0])
    return counts, sums


_ARRAYS = ("order", "parts", "low", "high", "sums")
_BLOCK_SCHEMA = "ids array<long>, labels array<long>, " + ", ".join(f"{a} binary" for a in _ARRAYS)


def _pack(ids: pa.ChunkedArray, vectors: np.ndarray, labels: pa.ChunkedArray) -> pa.RecordBatch:
    """One chunk of vectors as a row: for all positions, sorted parts and what their blocks store."""
    whole = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)
    if np.abs(whole).max() > LARGEST * SCALE:
        raise ValueError(f"a vector has a component beyond {LARGEST}")
    found: dict[str, list[np.ndarray]] = {a: [] for a in _ARRAYS}
    starts = np.arange(0, len(whole), BLOCK)
    for parts in np.split(whole, PARTS, axis=1):
        order = hilbert_order(parts)
        parts = parts[order]
        found["order"].append(order)
        found["parts"].append(parts.astype(np.int32))
        for name, of_block in (("low", np.minimum), ("high", np.maximum), ("sums", np.add)):
            found[name].append(of_block.reduceat(parts, starts))
    data = [pa.array([np.stack(found[a]).tobytes()], pa.binary()) for a in _ARRAYS]
    lists = [pa.array([c.to_pylist()], pa.list_(pa.int64())) for c in (ids, labels)]
    return pa.record_batch([*lists, *data], ["ids", "labels", *_ARRAYS])


def _unpack(row: dict, length: int) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of each position of one chunk."""
    arrays = {}
    for name in _ARRAYS:
        values = np.frombuffer(row[name], np.int32 if name == "parts" else np.int64)
        arrays[name] = values.reshape(PARTS, -1) if name == "order" else values.reshape(PARTS, -1, length).astype(np.int64)
    return ({name: values[p] for name, values in arrays.items()} for p in range(PARTS))


def _blocks(vectors: DataFrame) -> DataFrame:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def chunks(least: int) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            while len(rows) >= least:
                chunk, rows = rows.slice(0, CHUNK), rows.slice(CHUNK)
                flat = pa.concat_arrays([c.flatten() for c in chunk.column("vector").chunks]).to_numpy(zero_copy_only=False)
                yield _pack(chunk.column("id"), flat.reshape(len(chunk), -1), chunk.column("label"))
            waiting.extend(rows.to_batches())

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= CHUNK:
                yield from chunks(CHUNK)
        if sum(map(len, waiting)):
            yield from chunks(1)

    return vectors.mapInArrow(packed, _BLOCK_SCHEMA)


def _next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: replace each entry by the rounded-down mean of the parts nearest to it, if there are any."""
    length = books.shape[2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for p, box in enumerate(_unpack(row, length)):
                    c, s = _sums(box, books[p])
                    counts[p] += c
                    sums[p] += s
        place = np.arange(counts.size)
        columns = [place, counts.ravel(), *sums.reshape(counts.size, -1).T]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["place", "n", *[f"s{i}" for i in range(length)]])

    names = ["n", *[f"s{i}" for i in range(length)]]
    partial = blocks.select(*_ARRAYS).mapInArrow(summed, ", ".join(f"{c} long" for c in ["place", *names]))
    new = books.copy()
    # One row per codebook entry.
    for place, n, *sums in partial.groupBy("place").agg(*[F.sum(c) for c in names]).collect():
        if n:
            new[divmod(place, books.shape[1])] = [s // n for s in sums]
    return new


def _assign(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.empty((len(row["ids"]), PARTS), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for p, box in enumerate(_unpack(row, books.shape[2])):
                    code, distance = nearest(box, books[p])
                    codes[box["order"], p] = code
                    error[box["order"]] += distance
                texts = [c.tobytes().hex() for c in codes]
                columns = [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()), pa.array(texts), pa.array(error)]
                yield pa.record_batch(columns, ["id", "label", "code", "error"])

    return blocks.mapInArrow(assigned, "id long, label long, code string, error long")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors ``(id, label, code, error)`` and the codebooks, ``[part, entry, component]``.

    ``vectors`` has ``id``, ``label`` (may be null) and ``vector``. Vectors that are null or hold a
    null, NaN or infinite component are left out, as are those whose length is not that of
    the vector with the smallest id. That length must be a multiple of 8. Codebooks start with
    the parts of the vectors with the smallest ids; with fewer than ``entries`` vectors they are
    shorter. ``error`` is the squared distance between a vector and its code. Repeated rows are kept;
    without any vector the result is empty.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"))
    kept = kept.where(F.col("vector").isNotNull() & finite)
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else PARTS
    if not length or length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    start = np.array([r["vector"] for r in first if len(r["vector"]) == length]).reshape(-1, PARTS, length // PARTS)
    books = np.floor(start * SCALE).astype(np.int64).transpose(1, 0, 2)
    blocks = materialize(_blocks(kept.where(F.size("vector") == length)), "vector-blocks")
    for _ in range(rounds if first else 0):
        books = _next_codebooks(blocks, books)
    return _assign(blocks, books), books


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """Code and error of every row of ``embeddings``, the error summed over its label, and the codebooks' digest."""
    table = read_table(spark, source, "embeddings")
    codes, books = compress_vectors(table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))
    codes = materialize(codes, "vector-codes")
    # Errors are added up before the join, so a label with very many vectors is one row.
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
