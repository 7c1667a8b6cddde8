"""Score texts for quality with naive Bayes support vectors.

A text is turned into a sequence of word shapes: short lower-case words stand for themselves, longer
ones for their kinds of characters, and a word that repeats the one before for just that. The
features are the 1- to 3-grams of this sequence, each with the share of the text that it takes, and
the 1- and 2-grams of the words themselves, in lower case and without punctuation.
Every feature is an indicator, scaled by the logarithm of the ratio of its frequencies in the two
classes. A linear hinge-loss model is fitted to the scaled indicators by dual coordinate descent,
and a logistic curve over rows kept aside turns its margins into scores from 0 to 1.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import read_table

#: The model is fitted to at most so many labelled texts, those with the smallest hashes of their ids.
TRAINING_ROWS = 12_000
#: Features are hashed to so many bits.
FEATURE_BITS = 20
#: An n-gram gives one more feature for each of these shares of the text that it reaches.
SHARES = (0.0, 0.02, 0.1, 0.3)
KEPT_WORDS = 500_000

_PUNCTUATION = re.compile(r"\W+")
_KINDS = re.compile(r"([A-ZÀ-ÖØ-Þ]+)|([a-zß-öø-ÿ]+)|([0-9]+)|([^\W\d_]+)|(.)\5*", re.DOTALL)


def _shape(word: str) -> str:
    if word.isalpha():
        if word.islower():
            return word if len(word) <= 3 else "a"
        if word.isupper():
            return "A"
        if word[1:].islower():
            return "Aa"
    elif word[:-1].isalpha():
        return _shape(word[:-1]) + word[-1]
    return "".join("AaLL"[m.lastindex - 1] if m.lastindex in (1, 2, 4) else "0" if m.lastindex == 3 else m[5] for m in _KINDS.finditer(word))


class _WordCodes(dict):
    """Number of each word, with the number of its shape in the lowest bits."""

    SHAPE_BITS = 24

    def __init__(self) -> None:
        self.shapes: dict[str, int] = {}
        self.hashes = np.zeros(1 << 10, np.uint64)
        self.word_hashes = np.zeros(1 << 10, np.uint64)

    def __missing__(self, word: str) -> int:
        shape = _shape(word)
        number = self.shapes.setdefault(shape, len(self.shapes))
        if number == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
        self.hashes[number] = zlib.crc32(shape.encode("utf-8", "surrogatepass")) | 1 << 32
        if len(self) == len(self.word_hashes):
            self.word_hashes = np.concatenate([self.word_hashes, np.zeros_like(self.word_hashes)])
        plain = _PUNCTUATION.sub("", word.lower()) or word
        self.word_hashes[len(self)] = zlib.crc32(plain.encode("utf-8", "surrogatepass")) | 2 << 32
        code = self[word] = len(self) << self.SHAPE_BITS | number
        return code


class ShapeFeatures:
    """Distinct hashed features of a text."""

    def __init__(self) -> None:
        self._codes = _WordCodes()

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        codes = np.array(list(map(self._codes.__getitem__, words)), np.int64)
        one = self._codes.hashes[codes & ((1 << _WordCodes.SHAPE_BITS) - 1)]
        one[1:][codes[1:] == codes[:-1]] = 7
        word = self._codes.word_hashes[codes >> _WordCodes.SHAPE_BITS]
        if len(self._codes) > KEPT_WORDS:
            self._codes = _WordCodes()
        factor = np.uint64(0x9E3779B97F4A7C15)
        two = one[:-1] * factor + one[1:]
        three = two[:-1] * factor + one[2:] if len(one) > 2 else two[:0]
        grams = np.sort(np.concatenate([one, two, three]))
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
        grams, counts = grams[starts], np.diff(np.append(starts, len(grams)))
        found = [np.zeros(1, np.uint64)]  # every text has the first feature, the constant
        for i, share in enumerate(SHARES):
            mixed = (grams[counts > share * len(words)] + np.uint64(i)) * factor
            found.append(mixed >> np.uint64(64 - FEATURE_BITS))
        for own in (word, word[:-1] * factor + word[1:]):
            found.append((own + np.uint64(len(SHARES))) * factor >> np.uint64(64 - FEATURE_BITS))
        return np.unique(np.concatenate(found)).astype(np.int32)


@dataclass
class QualityModel:
    """Weight of each feature, and the logistic curve over the margin."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(len(features)))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def _log_count_ratio(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    ratio = np.zeros(1 << FEATURE_BITS)
    for label, sign in ((1, 1), (0, -1)):
        counts = np.ones(1 << FEATURE_BITS)
        for row, own in zip(rows, labels):
            if own == label:
                counts[row] += 1
        ratio += sign * np.log(counts / ((labels == label).sum() + 2))
    ratio[0] = 1
    return ratio


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the hinge-loss model, one dual variable per row, each step solved exactly."""
    signs, alpha, weights = 2 * labels - 1, np.zeros(len(rows)), np.zeros(len(ratio))
    # Scaled rows are worked out when needed: kept, they would take twice the memory of all features.
    norms = np.array([ratio[r] @ ratio[r] / len(r) for r in rows])
    order = np.random.default_rng(3)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            scaled = ratio[rows[i]] / np.sqrt(len(rows[i]))
            slack = signs[i] * (weights[rows[i]] @ scaled) - 1
            new = min(max(alpha[i] - slack / max(norms[i], 1e-12), 0), cost)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * scaled
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return weights * ratio


def _fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, with a weak pull towards slope 1."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    curve, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * (curve - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        curve += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 30) -> QualityModel:
    """Fit a model to feature sets and 0/1 labels; every fourth row is kept aside for the curve.

    Without rows of both classes every text gets the same score, the share of label 1, or 0.5 without labels.
    """
    labels = np.asarray(labels, np.int64)
    share = labels.mean() if len(labels) else 0.5
    if not 0 < share < 1:
        return QualityModel(np.zeros(1 << FEATURE_BITS), 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    aside = np.arange(len(rows)) % 4 == 3
    learnt = [r for r, a in zip(rows, aside) if not a]
    model = QualityModel(_descend(learnt, labels[~aside], _log_count_ratio(learnt, labels[~aside]), cost, rounds))
    if aside.any():
        model.slope, model.offset = _fit_curve(np.array([model.margin(r) for r, a in zip(rows, aside) if a]), labels[aside])
    return model


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to texts of ``docs`` that ``labels`` (``doc_id, quality``) marks 0 or 1.

    Documents held out for evaluation and rows with null ids or labels are left out. A document
    labelled more than once takes the lowest label.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~_held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = ShapeFeatures()
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["doc_id", "quality", "features"])

    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    found = texts.mapInArrow(described, "doc_id long, quality int, features binary").toArrow()
    # The features stay where Arrow has put them; only views of them are put in order.
    views = [np.frombuffer(f.as_buffer(), np.int32) for f in found.column("features")]
    ids, quality = found.column("doc_id").to_pylist(), found.column("quality").to_numpy()
    order = sorted(range(len(views)), key=lambda i: (ids[i], zlib.crc32(views[i])))
    return fit([views[i] for i in order], quality[order])


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` per row of ``docs``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, fitted = ShapeFeatures(), shared.value
        for batch in batches:
            scores = [fitted.score(features(t.as_py())) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scores = docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``threshold``. Rows without an id stay."""
    scores = score_documents(docs, train(docs, labels), threshold)
    return docs.join(scores.where("predicted = 0").select("doc_id").distinct(), "doc_id", "left_anti")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, source, "documents")
    return score_documents(docs, train(docs, read_table(spark, source, "labels")))
