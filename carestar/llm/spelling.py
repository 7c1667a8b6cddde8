"""Group words that differ by a single letter, and lead each to its most frequent spelling.

Words are compared in dense tiles. A tile holds the code points of its words in padded matrices,
once aligned to the left and once to the right, and a pair of tiles is compared column by column. Two
different words are one inserted, deleted or replaced letter apart exactly when their common
prefix and common suffix together reach the length of the longer word less one.

Only words that can pass this test meet. One edit leaves the first or the second half alone, so words
are dealt to cells by half: once as the longer word of a pair and once as the shorter one. Each
near pair counts in one cell only: in the cell of its first half if that is shared, else in the
other. Cells with many words are cut into tiles whose pairs are spread over tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Letters of the words, the Latin ones of one byte in Latin-1 and the two signs between them.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Words of fewer letters or occurrences are left out.
LEAST_LETTERS, LEAST_TIMES = 5, 3
#: Words of a tile that is dealt to tasks, and of a block that is compared at once.
TILE, BLOCK = 1024, 256
#: A tile or block of long words holds fewer of them, so that its matrices have at most so many cells.
CELLS = 1 << 20

_LOWER = {i: i + 32 for i in range(65, 91)}
_SLICE = 1 << 20


def runs_of(text: str | None) -> Iterator[list[str]]:
    """The words of a text, a million characters at a time, however long it is."""
    text, word, start = text or "", re.compile(WORD), 0
    while start < len(text):
        end = start + _SLICE
        # A slice ends where no word goes on.
        while end < len(text) and (cut := word.match(text, end)):
            end = cut.end()
        yield word.findall(text, start, end)
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in ``text`` over all documents, A-Z lower-cased.

    Null and empty texts have no words. Counts are added up before they are shuffled.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            lower: Counter[str] = Counter()
            for word, n in seen.items():
                lower[word.translate(_LOWER)] += n
            seen.clear()
            return pa.record_batch([pa.array(list(lower), pa.string()), pa.array(list(lower.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for words in runs_of(text):
                    seen.update(words)
                    if len(seen) > 500_000:
                        yield rows()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cells(words: DataFrame) -> DataFrame:
    """Every word under its halves, as the longer and as the shorter word of a pair, dealt to pairs of tiles."""
    length = F.length("word")
    sides = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        sides.append(F.struct(longer.alias("longer"), F.lit(False).alias("back"), F.substr("word", F.lit(1), half).alias("part")))
        sides.append(F.struct(longer.alias("longer"), F.lit(True).alias("back"), F.substr("word", length - half + 1, half).alias("part")))
    dealt = words.select("word", "n", F.explode(F.array(*sides)).alias("side")).select(
        "word", "n", "side.longer", "side.back", F.xxhash64("side").alias("cell")
    )
    fit = F.greatest(F.lit(1), F.least(F.lit(TILE), F.floor(F.lit(CELLS) / F.col("longer"))))
    crowded = dealt.groupBy("cell", "longer").agg(F.count(F.lit(1)).alias("size")).withColumn("tiles", F.ceil(F.col("size") / fit))
    tiled = dealt.join(crowded.where("tiles > 1").select("cell", "tiles"), "cell", "left").fillna(1, ["tiles"])
    own = F.pmod(F.xxhash64("word"), F.col("tiles"))
    pairs = tiled.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    unit = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.select("word", "n", "longer", "back", unit.alias("unit"), "own", (F.col("own") == F.col("other")).alias("inner"))


def _codes(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros to ``width``."""
    padded = "".join([w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words])
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray, columns: range, pairs: np.ndarray) -> np.ndarray:
    """How many of the ``columns``, one after another, are equal in each of the ``pairs`` of rows."""
    same, length = pairs.copy(), np.zeros(pairs.shape, np.int32)
    for c in columns:
        same &= a[:, c, None] == b[None, :, c]
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: list[str], longer: np.ndarray, back: np.ndarray, unit: np.ndarray, own: np.ndarray, inner: np.ndarray):
    """Rows ``i < j`` of words one edit apart, from rows sorted by ``longer`` and ``unit``."""
    lengths = np.array([len(w) for w in words])
    starts = [0]
    while starts[-1] < len(words):
        # The widest word of a block decides how many rows it has.
        widest = int(longer[min(starts[-1] + BLOCK, len(words)) - 1])
        starts.append(min(starts[-1] + max(1, min(BLOCK, CELLS // widest)), len(words)))
    blocks = [slice(a, b) for a, b in zip(starts, starts[1:])]
    for i, a in enumerate(blocks):
        for b in blocks[i:]:
            if unit[b.start] != unit[a.stop - 1] and b != a:
                break
            pairs = (unit[a, None] == unit[None, b]) & (inner[a, None] | (own[a, None] != own[None, b]))
            pairs &= np.maximum(lengths[a, None], lengths[None, b]) == longer[a, None]
            if a == b:
                pairs &= np.tri(len(pairs), k=-1, dtype=bool).T
            if not pairs.any():
                continue
            width = int(longer[b.stop - 1])
            prefix = _common(_codes(words[a], width, False), _codes(words[b], width, False), range(width), pairs)
            pairs &= (prefix < longer[a, None] // 2) == back[a, None]
            suffix = _common(_codes(words[a], width, True), _codes(words[b], width, True), range(width - 1, -1, -1), pairs)
            rows, columns = np.nonzero(pairs & (prefix + suffix >= longer[a, None] - 1))
            yield rows + a.start, columns + b.start


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, the number of near words in one unit and the most frequent of them, from sorted rows."""

    def summary(rows: pa.Table) -> pa.RecordBatch:
        words = rows.column("word").to_pylist()
        n, *keys = (rows.column(c).to_numpy() for c in ("n", "longer", "back", "unit", "own", "inner"))
        found = list(near_pairs(words, *keys)) or [(np.empty(0, int), np.empty(0, int))]
        i, j = (np.concatenate(side) for side in zip(*found))
        one, other = np.concatenate([i, j]), np.concatenate([j, i])
        text = np.array(words, object)
        place = np.argsort(np.argsort(text, kind="stable")) if len(one) else np.empty(0, int)
        order = np.lexsort((place[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.diff(one, prepend=-1))
        columns = {
            "word": pa.array(text[one[first]], pa.string()),
            "n_near": pa.array(np.diff(first, append=len(one)), pa.int64()),
            "form": pa.array(text[other[first]], pa.string()),
            "form_n": pa.array(n[other[first]], pa.int64()),
        }
        return pa.record_batch(columns)

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
        unit = rows.column("unit").to_numpy()
        # The last unit may go on in the next batch.
        last = np.flatnonzero(unit != unit[-1])
        done = last[-1] + 1 if len(last) else 0
        if done:
            yield summary(rows.slice(0, done))
        waiting = rows.slice(done)
    if waiting is not None and len(waiting):
        yield summary(waiting)


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms, in rounds that double the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select("word", "root", "next"), "roots")
        if further.where("next IS NOT NULL").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(words: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Near words, preferred form and root of every word that is long and frequent enough.

    ``words`` has one row per ``word`` with its count ``n``. Two words are near if one letter
    inserted, deleted or replaced turns one into the other. A word's ``form`` is its most frequent
    near word (the first in code-point order of equally frequent ones) if that occurs at least
    twice as often, else null. ``root`` follows the forms to the last one; it is the word itself if
    it has no form. No row is dropped or capped, and an empty table gives an empty one.
    """
    words = materialize(words.where((F.length("word") >= least_letters) & (F.col("n") >= least_times)).select("word", "n"), "words")
    dealt = _cells(words).repartition("unit").sortWithinPartitions("longer", "unit")
    near = dealt.mapInArrow(_neighbours, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    frequent = -F.col("best.order") >= 2 * F.col("n")
    described = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.when(frequent, F.col("best.form")).alias("form"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        ),
        "near-words",
    )
    return described.join(_roots(described.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
