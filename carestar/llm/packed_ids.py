"""Store the token ids of a corpus in files of fixed-width bit fields.

Every id takes the fewest bits that hold the largest id of the vocabulary. A file has

- a header of six unsigned 64-bit integers: magic number, bits per id, ids per block, number of
  ids, of documents and of blocks;
- per document its id (signed, the smallest value for null) and where its ids end;
- where each block starts, in bytes after this table;
- the blocks. The ids of a block follow each other from the lowest bit of its first byte on.

All integers are little-endian. Any block, and so any document, can be read without the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ..session import materialize, work_location
from ..sources.raw import read_table
from .files import read_file, write_new_file
from .pieces import pieces, special_pattern, special_tokens
from .text import few_rows

MAGIC = 0x3153444944454B50
BLOCK_IDS = 1 << 16
#: A file is closed once it has so many ids.
FILE_IDS = 1 << 24
NULL_ID = -(1 << 63)
#: Pieces whose ids a task remembers before it starts afresh.
KEPT_PIECES = 1_000_000
#: Pieces that the library gets as one text.
JOINED_PIECES = 128
#: How byte-level tokenizers write a space.
SPACE_SIGN = "\u0120"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(fields.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: memoryview | bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return fields.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def encode_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray, bits: int, block: int = BLOCK_IDS) -> bytes:
    """The content of a file that holds ``ids``, those of document i up to ``ends[i]``."""
    blocks = [pack(ids[i : i + block], bits) for i in range(0, len(ids), block)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    header = np.array([MAGIC, bits, block, len(ids), len(doc_ids), len(blocks)], "<u8")
    return b"".join([header.tobytes(), doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), starts.astype("<u8").tobytes(), *blocks])


class PackedFile:
    """Random access to the content of a file of packed ids."""

    def __init__(self, data: bytes | pa.Buffer):
        self._data = memoryview(data)
        magic, self.bits, self.block, self.n_ids, n_docs, n_blocks = map(int, np.frombuffer(self._data, "<u8", 6))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.doc_ids = np.frombuffer(self._data, "<i8", n_docs, 48)
        self.ends = np.frombuffer(self._data, "<u8", n_docs, 48 + 8 * n_docs).astype(np.int64)
        self._starts = np.frombuffer(self._data, "<u8", n_blocks, 48 + 16 * n_docs)
        self._body = 48 + 16 * n_docs + 8 * n_blocks

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end``; only the blocks that hold them are unpacked."""
        first, last = start // self.block, -(-end // self.block)
        found = [np.empty(0, np.uint32)]
        for b in range(first, last):
            n = min(self.block, self.n_ids - b * self.block)
            at = self._body + int(self._starts[b])
            found.append(unpack(self._data[at : at + (n * self.bits + 7) // 8], self.bits, n))
        return np.concatenate(found)[start - first * self.block : end - first * self.block]


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class PieceEncoder:
    """Encodes texts with a tokenizer of the library, which sees every distinct piece once."""

    def __init__(self, path: str):
        self._tokenizer = _tokenizer(path)
        self._specials = special_tokens(path)
        self._special = special_pattern(self._specials)
        self._known: dict[str, bytes] = {}
        n_ids = self._tokenizer.get_vocab_size()
        self._opens = np.array([(self._tokenizer.id_to_token(i) or "").startswith(SPACE_SIGN) for i in range(n_ids)])
        self.bits = max(1, (n_ids - 1).bit_length())

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of pieces, which are given without their leading space."""
        # Pieces with no other space go to the library many at a time; each then starts at a token with a space.
        alone, plain = [], []
        for piece in new:
            (plain if piece and " " not in piece and piece == piece.strip() else alone).append(piece)
        groups = [plain[i : i + JOINED_PIECES] for i in range(0, len(plain), JOINED_PIECES)]
        for group, ids in zip(groups, self._encode([" " + " ".join(g) for g in groups])):
            starts = (4 * np.flatnonzero(self._opens[ids])).tolist()
            if len(starts) == len(group):
                data = ids.tobytes()
                self._known.update(zip(group, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))
            else:  # a special token that holds a space came about
                alone += group
        self._known.update(zip(alone, [ids.tobytes() for ids in self._encode([" " + p for p in alone])]))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # Per text, its special tokens and the other parts, cut into pieces.
        cut = [
            [part if i % 2 else pieces(part) for i, part in enumerate(self._special.split(text or "") if self._special else [text or ""]) if part]
            for text in texts
        ]
        parts = [part for text in cut for part in text if isinstance(part, list)]
        firsts = iter(self._encode([part[0] for part in parts]))
        if len(self._known) > KEPT_PIECES:
            self._known.clear()
        self._learn(list(set().union(*(part[1:] for part in parts)).difference(self._known)))
        found = []
        for text in cut:
            codes = []
            for part in text:
                if isinstance(part, list):
                    codes += [next(firsts).tobytes(), *map(self._known.__getitem__, part[1:])]
                else:
                    codes.append(self._specials[part].to_bytes(4, "little"))
            found.append(b"".join(codes))
        return found


def write_packed_ids(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) into files under ``folder``, in ascending order of ``doc_id``.

    Returns one row per file: ``file, part, turn, n_ids``; files are in order of ``part`` and ``turn``.
    Null and empty texts have the end id alone. Null document ids come first. Rows that repeat an
    id are kept, in the order of their texts.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Its pieces go when the task ends: workers live on, and later steps need the memory.
        encode = PieceEncoder(tokenizer_path)
        end, part = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        names, codes, turn, held = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(c) // 4 for c in codes])
            ids = np.frombuffer(b"".join(codes), "<u4")
            file = write_new_file(folder, ".ids", encode_file(np.array(names, np.int64), ends, ids, encode.bits))
            return pa.record_batch([[file], [part], [turn], [len(ids)]], ["file", "part", "turn", "n_ids"])

        for batch in few_rows(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                names.append(NULL_ID if doc_id is None else doc_id)
                codes.append(ids + end)
                held += len(codes[-1]) // 4
                if held >= FILE_IDS:
                    yield close()
                    names, codes, turn, held = [], [], turn + 1, 0
        if names:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(written, "file string, part long, turn long, n_ids long"), "id-files")


def read_packed_ids(files: DataFrame) -> DataFrame:
    """Read files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packed = PackedFile(read_file(name))
                starts = np.concatenate([[0], packed.ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(packed.ids(a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), packed.ends.tolist())]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(packed.doc_ids, mask=packed.doc_ids == NULL_ID),
                        "start": pa.array(starts + base),
                        "n_tokens": pa.array(packed.ends - starts),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    before = F.sum("n_ids").over(Window.orderBy("part", "turn")) - F.col("n_ids")
    tasks = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = files.select("file", before.alias("base")).repartition(tasks)
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the tokenizer ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``, end id 2, and read the files back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_packed_ids(write_packed_ids(docs, path, 2, work_location(docs.sparkSession, "packed-ids")))


def packed_document_ids(spark: SparkSession, source: str) -> DataFrame:
    """Token ids of the ``documents`` table, packed and read back."""
    return packed_documents(read_table(spark, source, "documents"))
