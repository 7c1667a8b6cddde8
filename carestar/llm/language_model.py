"""Score whole documents with a language model that is learnt from the corpus itself.

The model has two parts that share one probability:

- A gated recurrent network (``gated_network``) predicts the next of the most frequent words, or
  that a rarer word follows. Tasks train it side by side, each on its own texts, and their weights are
  averaged. It reads every training document once.
- A rarer word gets its smoothed share of all rarer words. Counts cover all training documents.

Counts of the most frequent words go to every task; that list has a fixed length. Words beyond it
meet their counts in a join, so a vocabulary of any size is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.raw import read_table
from .gated_network import CLASSES, MEMBERS, Trainer, Weights, log_probabilities, start_weights
from .text import few_rows

#: Word that stands for the end of a text; real words hold no white space.
END = "\n"
#: Words whose counts every task holds: a few MB.
LISTED = 100_000
#: The training documents are dealt over so many rounds, with an average of the weights after each.
ROUNDS = 2
#: Words that a task gathers before the network reads them.
GATHERED = 2_000_000
# Words the network knows by themselves; its word 0 stands for all others.
_KNOWN = CLASSES * MEMBERS - 1
# Weights are averaged in slices of so many numbers, first within so many groups of tasks.
_SLICE, _GROUPS = 4096, 64

_SPACE = re.compile(rb"[ \t-\r]")


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """Words of a text with A-Z lower-cased, four million bytes at a time; at last its end."""
    data, start = (text or "").encode("utf-8", "surrogatepass").lower(), 0
    while start < len(data):
        cut = _SPACE.search(data, start + (1 << 22))
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end + 1
    yield [END.encode()]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, ends included; added up before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            found = pa.record_batch([pa.array(seen.keys(), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return found

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for words in words_of(text):
                    seen.update(words)
                    if len(seen) > 500_000:
                        yield rows()
        yield rows()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The listed words with their counts, most frequent first, and totals over all words."""

    def __init__(self, counts: DataFrame):
        self.total, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
        self.number = {word.encode(): i for i, word in enumerate(top.column("word").to_pylist())}
        self.counts = top.column("n").to_numpy().astype(np.int64)
        # Smoothed occurrences of all words that the network does not know, unseen ones counting half.
        known = self.counts[:_KNOWN]
        self.rare = float(self.total - known.sum() + 0.5 * (self.distinct - len(known) + 1))

    def network_counts(self) -> np.ndarray:
        """Occurrences of the network's words; the first is for all rarer words."""
        return np.concatenate([[self.rare], self.counts[:_KNOWN]])

    def encode(self, text: str | None) -> tuple[np.ndarray, Counter[bytes]]:
        """Numbers of a text's words, -1 for those that are not listed, and how often these occur."""
        found, unlisted = [], Counter()
        for words in words_of(text):
            found.append(np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, len(words)))
            unlisted.update(map(words.__getitem__, np.flatnonzero(found[-1] < 0).tolist()))
        return np.concatenate(found), unlisted

    @staticmethod
    def network_ids(numbers: np.ndarray) -> np.ndarray:
        return np.where((numbers >= 0) & (numbers < _KNOWN), numbers + 1, 0)


def _trained(docs: DataFrame, vocabulary: Vocabulary, weights: Weights) -> Weights:
    """Train on all texts of ``docs``, each task from ``weights`` on, and average by words read."""

    known = {word: i + 1 for word, i in vocabulary.number.items() if i < _KNOWN}

    def ids(text: str | None) -> np.ndarray:
        return np.concatenate([np.fromiter(map(known.get, words, repeat(0)), np.int32, len(words)) for words in words_of(text)])

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, texts = Trainer(weights), []
        for batch in few_rows(batches):
            texts += map(ids, batch.column(0).to_pylist())
            if sum(map(len, texts)) > GATHERED // 2:
                trainer.read(texts)
                texts = []
        if texts:
            trainer.read(texts)
        if trainer.words:
            flat = np.concatenate([trainer.weights[name].ravel() for name in sorted(weights)])
            slices = [flat[i : i + _SLICE].tobytes() for i in range(0, len(flat), _SLICE)]
            group = np.random.default_rng(trainer.words).integers(_GROUPS)
            columns = [range(len(slices)), [int(group)] * len(slices), [trainer.words] * len(slices), slices]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.binary()))], ["slice", "part", "words", "weights"])

    def averaged(rows: pa.Table) -> pa.Table:
        words = rows.column("words").to_numpy()
        mean = np.zeros(len(rows.column("weights")[0].as_py()) // 4)
        for n, values in zip(words, rows.column("weights")):
            mean += np.frombuffer(values.as_py(), np.float32) * (n / words.sum())
        columns = [rows.column("slice")[:1], pa.array([0], pa.int32()), [int(words.sum())], [mean.astype(np.float32).tobytes()]]
        return pa.table(dict(zip(("slice", "part", "words", "weights"), columns)))

    schema = "slice int, part int, words long, weights binary"
    parts = docs.select("text").mapInArrow(learnt, schema)
    for keys in (["slice", "part"], ["slice"]):
        parts = parts.groupBy(*keys).applyInArrow(averaged, schema)
    flat = b"".join(r["weights"] for r in parts.orderBy("slice").collect())
    if not flat:
        return weights
    new, values = {}, np.frombuffer(flat, np.float32)
    for name in sorted(weights):
        size = weights[name].size
        new[name], values = values[:size].reshape(weights[name].shape), values[size:]
    return new


def _score(vocabulary: Vocabulary, weights: Weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, what the listed words give, and the other words with how often they occur."""
    logs = np.log10(vocabulary.counts + 0.5)
    # A listed word that the network does not know costs its share of the rarer words.
    rare = np.where(np.arange(len(logs)) < _KNOWN, 0.0, logs - np.log10(vocabulary.rare))

    def finished(waiting: list[pa.RecordBatch], read: list[tuple[np.ndarray, Counter[bytes]]]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        listed = [numbers[numbers >= 0] for numbers, _ in read]
        network = log_probabilities(weights, [vocabulary.network_ids(numbers) for numbers, _ in read])
        words = [word for _, unlisted in read for word in unlisted]
        times = [n for _, unlisted in read for n in unlisted.values()]
        ends = np.cumsum([0, *[len(unlisted) for _, unlisted in read]])
        pairs = pa.StructArray.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], ["word", "times"])
        columns = {
            "row": rows.column("row").combine_chunks(),
            "doc_id": rows.column("doc_id").combine_chunks(),
            "n_tokens": pa.array([len(numbers) for numbers, _ in read], pa.int64()),
            "n_listed": pa.array([len(numbers) for numbers in listed], pa.int64()),
            "listed_log": pa.array([logs[numbers].sum() for numbers in listed], pa.float64()),
            "score": pa.array([x / np.log(10) + rare[numbers].sum() for x, numbers in zip(network, listed)], pa.float64()),
            "unlisted": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
        }
        return pa.record_batch(columns)

    waiting, read, gathered = [], [], 0
    for batch in few_rows(batches):
        waiting.append(batch.select(["row", "doc_id"]))
        read += [vocabulary.encode(text) for text in batch.column("text").to_pylist()]
        gathered += sum(len(numbers) for numbers, _ in read[-len(batch) :])
        if gathered > GATHERED:
            yield finished(waiting, read)
            waiting, read, gathered = [], [], 0
    if waiting:
        yield finished(waiting, read)


def language_scores(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probability of every whole text under single words and under the language model.

    ``docs`` has ``doc_id`` and ``text``; rows for which ``trains`` is true are learnt from. A text is
    its words (runs of other characters than ASCII white space, A-Z lower-cased) and one end.
    Returns per row ``doc_id``, ``n_tokens``, ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` by smoothed shares of all words, and ``score`` by the model. Null
    and empty texts are an end alone. Repeated rows are scored each; other columns are ignored.
    Without training texts, every word is unseen. One text is read by one task, as each state of the
    network follows from the one before.
    """
    learning = docs.where(trains).select("doc_id", "text")
    counts = materialize(count_words(learning), "word-counts")
    vocabulary = Vocabulary(counts)
    weights = start_weights(vocabulary.network_counts())
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    for i in range(ROUNDS):
        weights = _trained(learning.where(turn == i), vocabulary, weights)

    id_type = docs.schema["doc_id"].dataType
    scored = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        partial(_score, vocabulary, weights),
        f"row long, doc_id {id_type.simpleString()}, n_tokens long, n_listed long, listed_log double, score double, "
        "unlisted array<struct<word string, times long>>",
    )
    # The numbers of rows are fixed by writing them.
    scored = materialize(scored, "scored-texts")
    times = F.col("times")
    found = (
        scored.select("row", F.inline("unlisted"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(times * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("unlisted_log"),
            F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("n_found"),
        )
    )
    unlisted_log, n_found = (F.coalesce(c, F.lit(0)) for c in ("unlisted_log", "n_found"))
    everything = np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))
    rarer = (F.col("n_tokens") - F.col("n_listed")) * float(np.log10(vocabulary.rare))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + n_found).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("listed_log") + unlisted_log - F.col("n_tokens") * float(everything)).alias("base_score"),
        (F.col("score") + unlisted_log - rarer).alias("score"),
    )


def document_language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores of all ``documents``; one in five is held out from learning."""
    docs = read_table(spark, source, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 1
    scores = language_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])
