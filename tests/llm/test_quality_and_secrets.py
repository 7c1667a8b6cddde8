"""Compression bands reject what the counts let pass, and secrets are found through the words near them.

All texts, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import random
import string

from carestar.llm.compression_rules import quality_rules
from carestar.llm.personal_data import personal_data


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, share double")


def test_bands_follow_the_corpus(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    prose = [" ".join(draw.choices(words, k=1000)) for _ in range(150)]
    # Neither text repeats five words in a row, so the base rule passes both.
    repetitive = " ".join(f"{draw.choice('abcdefgh')}-very-long-word-of-one-template" for _ in range(180))
    noise = " ".join("".join(draw.choices(string.printable[:94], k=40)) for _ in range(150))
    odd = [None, "", " \n", "x" * 200_000, "ab " * 40_000]
    got = {r.doc_id: r for r in quality_rules(_frame(spark, [*prose, repetitive, noise, *odd])).collect()}
    assert len(got) == 157 and all(got[i].kept for i in range(150))
    assert [(got[i].base_failed, got[i].kept) for i in (150, 151)] == [(False, False)] * 2
    assert all(got[i].base_failed and not got[i].kept for i in range(152, 157))


def test_a_random_part_of_a_long_text_is_seen(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    prose = [" ".join(draw.choices(words, k=6000)) for _ in range(60)]
    half = prose[0][:20_000] + " ".join("".join(draw.choices(string.printable[:94], k=40)) for _ in range(400))
    rows = {r.doc_id: r for r in quality_rules(_frame(spark, [*prose, half])).collect()}
    assert rows[60].bad_chunks > 0.3 and not rows[60].kept and rows[1].bad_chunks == 0 and rows[1].kept


def test_secrets_need_words_that_name_them(spark):
    token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    texts = [f'é token = "{token}"', f"commit {token} of May", f"API_KEY: {token}=", "the token of appreciation-and-friendship", "y" * 100_000, None]
    found = {r.doc_id: r.secret for r in personal_data(_frame(spark, texts)).collect()}
    assert texts[0][slice(*found[0][0])] == token and texts[2][slice(*found[2][0])] == f"{token}="
    assert all(found[i] == [] for i in (1, 3, 4, 5))
