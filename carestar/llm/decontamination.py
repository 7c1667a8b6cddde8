"""Find passages of benchmark items in documents, also where they were edited.

A passage of a document is compared with an item word by word (Smith-Waterman), which scores copies
with words changed, left out or put in. Only places that can reach the needed score are compared.
Where an alignment goes from one common word to the next with at most one edit between them, item and
document share a pair of words at most two apart. An alignment with the needed score has many such
pairs within a bounded stretch, however its edits are spread. So an item's most common pairs need no
look-up, and a place with too few of the others holds no leak.

The benchmark is taken in parts of bounded size, each of which meets all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.raw import read_table

#: Items with fewer words are not looked for.
LEAST_WORDS = 3
#: Pairs of an item that a place must share to be compared. More of them start fewer comparisons, but
#: leave fewer common pairs out of the look-up; the leaks found are the same.
SHARED_PAIRS = 4
#: Each edit costs 1 and each common word gives 2; the bounds of ``BenchmarkIndex`` rest on that.
MATCH, MISMATCH, GAP = 2, -1, -1
#: Characters of benchmark text that one pass over the documents compares.
PART_CHARACTERS = 64 << 20
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words, without punctuation."""
    return _WORD.findall((text or "").lower())


def needed_score(words: int, share: float) -> float:
    """Alignment score that a leak of an item of so many words needs.

    A share of its first 50 words' worth must match, and 12 words, or the whole item if it is shorter.
    """
    return MATCH * max(share * min(words, 50), min(words, 12))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in ``passage``."""
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    slope = np.arange(len(passage) + 1) * GAP
    for word in item:
        step = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        row = np.maximum(np.concatenate([[0], step]), 0)
        # A gap in the item may follow any earlier place in the passage.
        row = np.maximum.accumulate(row - slope) + slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


class BenchmarkIndex:
    """Word pairs of the items, by which places that may hold a leak are found.

    An alignment of ``m`` common words with ``e`` edits scores ``2 * m - e``. If it scores ``needed``, at
    least ``needed / 2 - 1`` of its common words are followed by the next with at most one edit between,
    and it takes up at most ``m + e <= 3 * m - needed`` words of the document.
    """

    def __init__(self, items: list[tuple[int, str | None]], share: float):
        texts = [(i, words_of(t)) for i, t in items]
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, words in texts for w in words}))}
        self.items = [(i, np.array([self.numbers[w] for w in words], np.int64)) for i, words in texts if len(words) >= LEAST_WORDS]
        self.needed = [needed_score(len(words), share) for _, words in self.items]
        self.spans = np.array([int(3 * len(words) - needed) for (_, words), needed in zip(self.items, self.needed)], np.int64)
        close = [max(1, math.ceil(needed / 2 - 1)) for needed in self.needed]
        self.shared = np.minimum(np.array(close, np.int64), SHARED_PAIRS)

        times = np.bincount(np.concatenate([np.empty(0, np.int64), *(words for _, words in self.items)]), minlength=len(self.numbers))
        entries = [np.empty((0, 2), np.int64)]
        for number, (_, words) in enumerate(self.items):
            common = times[words[:-1]] * np.maximum(times[words[1:]], np.append(times[words[2:]], 0))
            looked_up = np.argsort(common, kind="stable")[: len(common) - (close[number] - self.shared[number])]
            for step in (1, 2):
                first = looked_up[looked_up + step < len(words)]
                pairs = self._pairs(words[first], words[first + step])
                entries.append(np.stack([pairs, np.full(len(pairs), number)], axis=1))
        found = np.unique(np.concatenate(entries), axis=0)
        self.pairs, self.first = np.unique(found[:, 0], return_index=True)
        self.first, self.owners = np.append(self.first, len(found)), found[:, 1]

    def _pairs(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return one * len(self.numbers) + other

    def _places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the places in ``words`` where a pair of theirs starts, by item, then place."""
        keys = [np.empty(0, np.int64)]
        for step in (1, 2):
            at = np.flatnonzero((words[:-step] >= 0) & (words[step:] >= 0))
            pairs = self._pairs(words[at], words[at + step])
            pair = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            known = self.pairs[pair] == pairs
            at, pair = at[known], pair[known]
            owners = self.first[pair + 1] - self.first[pair]
            entry = np.arange(owners.sum()) + np.repeat(self.first[pair] - np.cumsum(owners) + owners, owners)
            keys.append(self.owners[entry] * len(words) + np.repeat(at, owners))
        return np.divmod(np.unique(np.concatenate(keys)), max(len(words), 1))

    def windows(self, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """For each item, the stretches of ``words`` outside which no alignment reaches the needed score."""
        found: dict[int, list[tuple[int, int]]] = {}
        if not len(self.pairs):
            return found
        items, places = self._places(words)
        last = np.arange(len(items)) + self.shared[items] - 1
        inside = np.flatnonzero(last < len(items))
        last = last[inside]
        spans = self.spans[items[inside]]
        enough = (items[last] == items[inside]) & (places[last] - places[inside] < spans)
        lows, highs = np.maximum(places[last] - spans, 0)[enough], (places[inside] + spans + 1)[enough]
        for number, low, high in zip(items[inside][enough].tolist(), lows.tolist(), highs.tolist()):
            own = found.setdefault(number, [])
            if own and low <= own[-1][1]:
                own[-1] = (own[-1][0], max(high, own[-1][1]))
            else:
                own.append((low, high))
        return found

    def leaks(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """``(item_id, score, start, end)`` of items found in ``text``, places in words; the score is 1 for an exact copy."""
        found = words_of(text)
        words = np.fromiter((self.numbers.get(w, -1) for w in found), np.int64, len(found))
        for number, own in self.windows(words).items():
            item_id, item = self.items[number]
            best = (0, 0, 0)
            for low, high in own:
                passage = words[low:high]
                # No alignment scores more than all words that the two have in common.
                if MATCH * min(np.isin(passage, item).sum(), np.isin(item, passage).sum()) >= self.needed[number]:
                    score, end = align(item, passage)
                    best = max(best, (score, low, low + end))
            score, low, end = best
            if score >= self.needed[number]:
                # Read backwards from its end, the same alignment ends at its start.
                yield item_id, score / (MATCH * len(item)), end - align(item[::-1], words[low:end][::-1])[1], end


def _leaks_of_part(docs: DataFrame, items: list[tuple[int, str | None]], share: float) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, share))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, *leak) for d, t in zip(batch.column(0).to_pylist(), batch.column(1)) for leak in index.value.leaks(t.as_py())]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "start_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(aligned, "doc_id long, item_id long, score double, start_word long, end_word long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """Return ``doc_id, item_id, score, start_word, end_word`` for each document that holds a benchmark item.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. ``score`` is 1 for an exact copy.
    Null texts hold nothing; items of fewer than three words are not looked for. Rows that repeat
    a document or an item are compared each for itself.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = size // part_characters + 1
    found = []
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(r.item_id, r.text) for r in own.select("item_id", "text").orderBy("item_id", "text").collect()]
        found.append(materialize(_leaks_of_part(docs, items, share), "leaks"))
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id stay."""
    return docs.join(benchmark_leaks(docs, benchmark, share).select("doc_id").distinct(), "doc_id", "left_anti")


def leaked_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """Items of the ``benchmark`` table found in ``documents``."""
    return benchmark_leaks(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
