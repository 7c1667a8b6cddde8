"""Count the tokens of texts with a transducer compiled from a tokenizer's merge rules.

A byte-level BPE vocabulary becomes a deterministic finite-state transducer over bytes. A state
holds every place where a token of the vocabulary may still be open, with the last token of the
best split up to there; that is all the merge rules can depend on later. Each transition is
annotated with the number of tokens it adds to the count, which is negative when a byte joins
tokens that were apart. States and transitions are compiled when a text first needs them.

Texts are read in chunks. All states behave alike from the first place in a chunk where a token
must start, so the map from state to state of a chunk is the text before that place, a count, and
the text after the last such place. These maps compose associatively, in any grouping, and the
count of the whole text is their prefix scan's last value.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import read_table
from .pieces import RESET, pieces, special_pattern, special_tokens

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of a chunk; pieces and states that a task keeps before it starts afresh.
CHUNK, KEPT_PIECES, KEPT_STATES = 1 << 16, 1_000_000, 400_000


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _State(dict):
    """Transitions ``byte -> (state, added tokens)``, compiled when first taken."""

    __slots__ = ("open", "machine")

    def __init__(self, machine: TokenCounter, open_tokens: tuple):
        self.machine, self.open = machine, open_tokens

    def __missing__(self, byte: int) -> tuple[_State, int]:
        step = self[byte] = self.machine.step(self.open, byte)
        return step


class TokenCounter:
    """Counts tokens as the library does for a byte-level BPE ``tokenizer.json``, without special tokens at the ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = _byte_of_letter()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._rank = {tuple(bytes(letters[c] for c in part) for part in m): i for i, m in enumerate(merges)}
        tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self._rank}
        # A tree of the vocabulary: the children of each node, and the token that ends there.
        self._children: list[dict[int, int]] = [{}]
        self._token: list[bytes | None] = [None]
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._token)
                    self._children.append({})
                    self._token.append(None)
                node = self._children[node][byte]
            self._token[node] = token
        self._special = special_pattern(special_tokens(path))
        self._reset()

    def _reset(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._stable: dict[tuple[bytes, bytes], bool] = {}
        self._pieces: dict[str, int] = {}
        self._start = _State(self, ((0, None, 0),))

    def _stays_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merge rules split ``left + right`` into just these two tokens."""
        known = self._stable.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self._rank):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self._stable[left, right] = parts == [left, right]
        return known

    def step(self, open_tokens: tuple, byte: int) -> tuple[_State, int]:
        """The state after one more byte, and the tokens that the byte adds.

        ``open_tokens`` has, for each place where a token may be open: its node in the tree, the
        last token before the place, and the count there less the count at the end.
        """
        going, last, added = [], None, 0
        for node, before, count in open_tokens:
            child = self._children[node].get(byte)
            if child is None:
                continue
            going.append((child, before, count))
            token = self._token[child]
            if last is None and token and (before is None or self._stays_apart(before, token)):
                last, added = token, count + 1
        key = (*((child, before, count - added) for child, before, count in going), (0, last, 0))
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = _State(self, key)
        return state, added

    def _count_piece(self, piece: str) -> int:
        total = 0
        for word in SPLIT.findall(piece):
            state = self._start
            for byte in word.encode("utf-8", "surrogatepass"):
                state, added = state[byte]
                total += added
        return total

    def _count_plain(self, text: str) -> int:
        first, *rest = pieces(text)
        known, total = self._pieces, self._count_piece(first)
        for piece in set(rest).difference(known):
            known[piece] = self._count_piece(" " + piece)
        total += sum(map(known.__getitem__, rest))
        if len(known) > KEPT_PIECES or len(self._states) > KEPT_STATES:
            self._reset()
        return total

    def count(self, text: str) -> int:
        """Tokens of a text without chunks; special strings count as the one token they stand for."""
        if self._special is None or self._special.search(text) is None:
            return self._count_plain(text) if text else 0
        parts = self._special.split(text)
        return len(parts) // 2 + sum(self._count_plain(p) for p in parts[::2] if p)


class ChunkMap(NamedTuple):
    """What a chunk does to any state: ``tail`` is None where no token must start inside the chunk."""

    head: str
    tokens: int = 0
    tail: str | None = None

    @classmethod
    def of(cls, chunk: str, counter: TokenCounter) -> ChunkMap:
        first = RESET.search(chunk)
        if first is None:
            return cls(chunk)
        last = first.start()
        at = len(chunk)
        while (at := chunk.rfind(" ", last + 1, at)) >= 0:
            if RESET.match(chunk, at):
                last = at
                break
        return cls(chunk[: first.start()], counter.count(chunk[first.start() : last]), chunk[last:])

    def then(self, other: ChunkMap, counter: TokenCounter) -> ChunkMap:
        if self.tail is None:
            return ChunkMap(self.head + other.head, other.tokens, other.tail)
        if other.tail is None:
            return ChunkMap(self.head, self.tokens, self.tail + other.head)
        return ChunkMap(self.head, self.tokens + counter.count(self.tail + other.head) + other.tokens, other.tail)


def count_tokens(text: str | None, counter: TokenCounter, chunk: int = CHUNK) -> int:
    """Tokens of ``text``, composed from the maps of its chunks. A null text has none."""
    if not text or len(text) <= chunk:
        return counter.count(text or "")
    maps = (ChunkMap.of(text[i : i + chunk], counter) for i in range(0, len(text), chunk))
    *_, whole = accumulate(maps, lambda a, b: a.then(b, counter))
    return counter.count(whole.head) + whole.tokens + counter.count(whole.tail or "")


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` per row of ``docs`` (``doc_id, text``).

    ``tokenizer_path`` is a byte-level BPE ``tokenizer.json`` that all machines have. Null and empty
    texts have no bytes and no tokens. ``over_limit`` tells whether a text has more than ``limit`` tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer_path) or _counters.setdefault(tokenizer_path, TokenCounter(tokenizer_path))
        for batch in batches:
            tokens = [count_tokens(t, counter) for t in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counts = docs.select("doc_id", n_bytes, "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of the ``documents`` table for the tokenizer ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, source, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
