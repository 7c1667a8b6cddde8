"""Language model, vector codes and spelling groups against plain versions of the same work.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import cProfile
import hashlib
import math
import pstats
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import gated_network, language_model, spelling, vector_codes
from carestar.llm.language_model import language_scores

ODD_TEXTS = [None, "", " \n\t ", "one", "ONE One", "x " * 5000, "naïve 日本語 text", "y" * 100_000]


def _docs(spark, texts, schema="doc_id long, text string, row string, n int"):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], schema)


# Language model -----------------------------------------------------------------------------


def test_slopes_equal_differences():
    draw = np.random.default_rng(1)
    w = {k: v.astype(float) + draw.normal(0, 0.1, v.shape) for k, v in gated_network.start_weights(draw.integers(1, 50, 900)).items()}
    ids, starts, _ = gated_network.lanes([draw.integers(0, 200, n) for n in (5, 9, 3, 1, 7)], 2)
    state = np.zeros((2, gated_network.UNITS))
    _, slope, _ = gated_network.slopes(w, ids, starts, state)
    for name in ("carry", "gates", "classes", "class_start", "members", "member_start"):
        at = np.unravel_index(np.abs(slope[name]).argmax(), slope[name].shape)
        sides = []
        for step in (0.01, -0.01):
            moved = dict(w) | {name: w[name].copy()}
            moved[name][at] += step
            sides.append(gated_network.slopes(moved, ids, starts, state)[0])
        assert (sides[0] - sides[1]) / 0.02 == pytest.approx(slope[name][at], rel=1e-2)


def test_few_calls_work_out_a_window():
    # Most of the time of training is spent on calls, so their number may not grow with steps times classes.
    draw = np.random.default_rng(4)
    w = gated_network.start_weights(draw.integers(1, 50, 4000))
    ids, starts, _ = gated_network.lanes([draw.integers(0, 4000, gated_network.WINDOW) for _ in range(64)], 64)
    profile = cProfile.Profile()
    profile.runcall(gated_network.slopes, w, ids, starts, np.zeros((64, gated_network.UNITS), np.float32))
    assert pstats.Stats(profile).total_calls < 300


def test_state_is_carried_through_whole_texts_and_not_between_them():
    draw = np.random.default_rng(2)
    w = gated_network.start_weights(draw.integers(1, 50, 900))
    texts = [draw.integers(0, 900, n) for n in (200, 1, 70, 33, 500)]
    together = list(gated_network.log_probabilities(w, texts, width=2))
    for text, found in zip(texts, together):
        state, total = np.zeros((1, gated_network.UNITS), np.float32), 0.0
        for word in text:
            total += gated_network.predict(w, state, np.array([word]))[0]
            _, _, state = gated_network.read_window(w, np.array([[word]]), np.array([[False]]), state)
        assert found == pytest.approx(total, rel=1e-4)


def test_counts_and_base_scores(spark):
    texts = [*ODD_TEXTS, "one two", "unseen words", "one"]
    docs = _docs(spark, texts).union(_docs(spark, texts).where("doc_id = 3"))
    got = language_scores(docs, F.col("doc_id") != 9).collect()
    split = {i: [w.decode() for w in (t or "").encode().lower().split()] + ["\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in split.items() if i != 9 for w in words)
    counts.update(split[3])
    total = sum(counts.values())
    assert len(got) == len(texts) + 1
    for r in got:
        words = split[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score <= 0


def test_model_learns_what_follows(spark):
    # Each word tells the next one, which single-word shares can't know.
    draw = random.Random(3)
    texts = []
    for _ in range(600):
        at = draw.randrange(50)
        texts.append(" ".join(f"w{(at + i) % 50}" for i in range(100)))
    held_out = language_scores(_docs(spark, texts), F.col("doc_id") < 500).where("doc_id >= 500")
    row = held_out.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > 0.7 * row.base


def test_no_text_to_learn_from(spark):
    got = language_scores(_docs(spark, ["a b", None]), F.lit(False)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0), (1, 0, 0)]
    assert language_scores(_docs(spark, []), F.lit(True)).count() == 0


# Vector codes -------------------------------------------------------------------------------


def test_hilbert_order_visits_neighbours():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    path = grid[vector_codes.hilbert_order(grid * 63 // 15, bits=6)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) <= 2).mean() > 0.95


def _plain_codes(vectors: np.ndarray):
    """Every distance to every entry, without blocks."""
    parts = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for _ in range(7):
        distances = [((parts[:, p, None] - books[p]) ** 2).sum(2) for p in range(8)]
        code, error = np.stack([d.argmin(1) for d in distances], 1), sum(d.min(1) for d in distances)
        final = books.copy()
        for p in range(8):
            for e in set(code[:, p]):
                chosen = parts[code[:, p] == e, p]
                books[p, e] = chosen.sum(0) // len(chosen)
    return [bytes(c.astype(np.uint8)).hex() for c in code], error, final


@pytest.mark.parametrize("n", [3, 16, 700])
def test_codes_equal_all_distances(spark, n):
    draw = np.random.default_rng(n)
    vectors = draw.normal(0, 1, (n, 16)).astype(np.float32)
    vectors[n // 2 :] = np.round(vectors[n // 2 :])  # Many equal parts and ties.
    rows = [(i, i % 3 or None, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-1, 1, None), (-2, 1, [None] + [0.0] * 15), (-3, 1, [math.nan] * 16), (-4, 1, [math.inf] * 16), (-5, 1, [])]
    kept = [r for r in odd if r[2] != []]
    frame = spark.createDataFrame(rows + kept, "id long, label int, vector array<float>")
    codes, books = vector_codes.compress_vectors(frame)
    expected, error, final = _plain_codes(vectors)
    got = {r.id: (r.label, r.code, r.error) for r in codes.collect()}
    assert got == {i: (rows[i][1], expected[i], error[i]) for i in range(n)}
    digest = hashlib.sha256(",".join(str(x) for x in final.ravel()).encode()).hexdigest()
    assert vector_codes.codebooks_digest(books) == digest


def test_vectors_that_cannot_be_cut(spark):
    schema = "id long, label int, vector array<float>"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, 1, [1.0] * 9)], schema))
    mixed = spark.createDataFrame([(1, 1, [1.0] * 8), (2, 1, [1.0] * 16), (3, 1, [2.0] * 8)], schema)
    assert {r.id for r in vector_codes.compress_vectors(mixed)[0].collect()} == {1, 3}


# Spelling groups ----------------------------------------------------------------------------


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [7, spelling.TILE])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    draw = random.Random(tile)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))): draw.choice([2, 3, 4, 9, 20, 90]) for _ in range(500)}
    words |= {"a" * 3000: 5, "a" * 3001: 50, "b" + "a" * 3000: 5}
    frame = spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, form int")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_groups(frame).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in best.items() if kept[v] >= 2 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert got == {w: (form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}


def test_words_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "Ünder ünder UNDER×under"]
    got = {r.word: r.n for r in spelling.word_counts(_docs(spark, texts)).collect()}
    assert got["Ünder"] == got["ünder"] == 1 and got["under×under"] == 1
    assert got["one"] == 3 and got["x"] == 5000 and got["y" * 100_000] == 1 and "日本語" not in got
    assert spelling.word_counts(_docs(spark, [])).count() == 0


def test_words_over_slices_of_long_texts(monkeypatch):
    monkeypatch.setattr(spelling, "_SLICE", 10)
    text = "short words and one-averyveryverylongword1x"
    assert [w for words in spelling.runs_of(text) for w in words] == ["short", "words", "and", "one", "averyveryverylongword", "x"]


def test_network_learns_from_every_training_document(spark, monkeypatch):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('word', id % 7, ' of a text') AS text")
    read = []

    def record(texts, vocabulary, weights):
        read.extend(r.doc_id for r in texts.collect())
        return weights

    monkeypatch.setattr(language_model, "_trained", record)
    language_scores(docs, F.col("doc_id") % 5 != 1)
    assert sorted(read) == [i for i in range(200) if i % 5 != 1]
