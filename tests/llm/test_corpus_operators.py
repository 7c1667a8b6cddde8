"""Corpus operators against brute-force versions, the public tokenizer libraries and exact round trips.

All texts, addresses and personal data here are made up for the tests.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestar.llm import compression_rules, decontamination, mixing, packed_ids, personal_data, quality_classifier
from carestar.llm import shingle_join, token_counts, url_templates, warc
from carestar.llm.text import few_rows
from carestar.session import work_location

DOCS = "doc_id long, text string, source string, score int"


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, edits, empty and null texts, a repeated row and long runs."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(3, 80))]
        texts.append(base)
        for _ in range(rng.randint(0, 5)):
            edited = list(base)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(edited)
    made = [(i, " ".join(t), f"s{i % 4}") for i, t in enumerate(texts)]
    odd = [None, "", " \n\t ", "one", "One", "x " * 5000, "  <|endoftext|> two  spaces\r\n", "naïve 日本語 　 text's we'll"]
    made += [(1000 + i, t, None if i % 2 else "s0") for i, t in enumerate(odd)]
    return [(*r, 1) for r in made + [made[5]]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _sets(rows):
    found = {}
    for i, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        found[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return found


@pytest.mark.parametrize("block_rows, paired_rows", [(1024, 64), (3, 1)])
def test_similar_documents_match_all_pairs(docs, rows, monkeypatch, block_rows, paired_rows):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(shingle_join, "PAIRED_ROWS", paired_rows)
    sets = _sets(rows)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = shingle_join.similar_documents(docs).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(sets[i]), group[i]) for i, *_ in rows)


def test_a_chain_of_similar_documents_stays_whole_across_blocks(spark, monkeypatch):
    """Each document is similar to its neighbours only, so most links lie between blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 5)
    monkeypatch.setattr(shingle_join, "PIVOTS", 1)
    ids = random.Random(2).sample(range(60), 60)
    chain = [(i, " ".join(f"w{n}" for n in range(2 * at, 2 * at + 60))) for at, i in enumerate(ids)]
    got = shingle_join.similar_documents(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, 56, 0) for i in range(60)]


def _numbered(n, start=0):
    """Made-up text of ``n`` different words."""
    return " ".join(f"w{start + i}" for i in range(n))


def test_copies_do_not_look_for_partners(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "ORDER_SAMPLE", 1 << 40)
    seen, meetings = [], shingle_join._meetings
    monkeypatch.setattr(shingle_join, "_meetings", lambda *a: seen.append(meetings(*a)) or seen[-1])
    docs = spark.createDataFrame([(i, _numbered(40)) for i in range(30)], "doc_id long, text string")
    assert {r.component_id for r in shingle_join.similar_documents(docs).collect()} == {0}
    assert seen[0].count() == 0


def test_every_text_of_a_repeated_id_finds_its_partners(spark):
    copied, own = _numbered(40), _numbered(60, 100)
    made = [(0, copied), (5, copied), (5, own), (9, own + " more")]
    got = shingle_join.similar_documents(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 5: 0, 9: 0}


def test_texts_are_looked_up_without_a_shuffle(spark, monkeypatch):
    plans, materialize = {}, shingle_join.materialize

    def watched(df, purpose):
        plans[purpose] = df._jdf.queryExecution().toString()
        return materialize(df, purpose)

    monkeypatch.setattr(shingle_join, "materialize", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        made = [(1, _numbered(40)), (2, _numbered(41)), (3, _numbered(40, 500))]
        got = shingle_join.similar_documents(spark.createDataFrame(made, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3}
    assert "Exchange" not in plans["texts"]


def test_token_counts_and_ids_equal_the_library(docs, rows, tokenizer_path, spark):
    library = Tokenizer.from_file(tokenizer_path)
    ids = [(i, t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows]
    counts = token_counts.token_counts(docs, tokenizer_path, limit=50).collect()
    assert Counter(map(tuple, counts)) == Counter((i, len(t.encode()), len(x), len(x) > 50) for i, t, x in ids)
    files = packed_ids.write_packed_ids(docs, tokenizer_path, 2, work_location(spark, "ids"))
    got = packed_ids.read_packed_ids(files).orderBy("start").collect()
    ids.sort(key=lambda r: r[:2])
    start, want = 0, []
    for i, _, x in ids:
        want.append((i, start, len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())))
        start += len(x) + 1
    assert [tuple(r) for r in got] == want


def test_new_pieces_go_to_the_library_together(tokenizer_path):
    encode, library = packed_ids.PieceEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    sent, one_by_one = [], encode._encode
    encode._encode = lambda texts: sent.extend(texts) or one_by_one(texts)
    texts = [" ".join(f"a{k}b{i},\nc  d" for i in range(300)) for k in range(10)] + [None, "", "<|endoftext|> 's \n x"]
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode(texts) == want
    assert len(sent) < 100


def test_workers_forget_pieces_when_a_task_ends(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(200)], "doc_id long, text string")
    packed_ids.write_packed_ids(docs, tokenizer_path, 2, work_location(spark, "ids"))

    def kept(batches):
        for _ in batches:
            pass
        found = [x for x in gc.get_objects() if type(x).__name__ == "PieceEncoder"]
        yield pa.record_batch([pa.array([sum(len(x._known) for x in found)], pa.int64())], ["n"])

    assert spark.range(16).repartition(16).mapInArrow(kept, "n long").agg(F.sum("n")).first()[0] == 0


def test_chunks_of_any_size_give_the_same_count(tokenizer_path):
    library, counter, rng = Tokenizer.from_file(tokenizer_path), token_counts.TokenCounter(tokenizer_path), random.Random(2)
    parts = [" ", "  ", "\n", " \n", "\t", "　", "the", "'s", "'re", "'", "2024", "é", "日本", "<|endoftext|>", "!!", "🙂", "a" * 30]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert token_counts.count_tokens(text, counter, rng.choice([1, 3, 7, 100])) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_files_give_any_slice_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, dtype=np.uint32)
    packed = packed_ids.PackedFile(packed_ids.encode_file(np.array([4, 9]), np.array([300, 1000]), ids, bits, block=64))
    for start, end in ((0, 1000), (0, 0), (63, 65), (128, 192), (999, 1000)):
        assert (packed.ids(start, end) == ids[start:end]).all()


def test_archives_give_every_page_back(spark):
    pages = [(i, f"http://a.example/{i}\n", None if i % 7 == 0 else f"<p>{i % 5} é</p>\r\n\r\n" * (i % 5 * 40)) for i in range(200)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(df, work_location(spark, "warc"), revisit_bytes=1)).collect()
    last = {(h or ""): i for i, _, h in pages}
    want = []
    for i, _, h in pages:
        data = (h or "").encode()
        target = last[h or ""] if data and last[h or ""] != i else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if target is None else "revisit", target))
    assert Counter(map(tuple, got)) == Counter(want)


def test_base_spans_equal_plain_regular_expressions(spark):
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "com", "22", "255", "256", "4111 1111 1111 1111", "5500-0000-0000-0004", "+1", "(", "-", " ", "_", "é", "10.0.0.1", "x@y.zz"]
    texts = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for k in range(2000)] + [(5000, None)]

    def luhn(match):
        d = [int(c) for c in match if c.isdigit()]
        return 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10 == 0

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    }
    want = {i: [[(m.start(), m.end()) for m in re.finditer(p, t or "") if ok(m[0])] for p, ok in plain.values()] for i, t in texts}
    found = personal_data.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: [[tuple(s) for s in r[k]] for k in plain] for r in found} == want


def test_account_numbers_need_their_checksum(spark):
    texts = [(1, "iban GB82 WEST 1234 5698 7654 32."), (2, "iban GB83 WEST 1234 5698 7654 32."), (3, "my ssn 123-45-6789"), (4, "part 123-45-6789")]
    found = personal_data.personal_data_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.spans for r in sorted(found)] == ["iban:5:32", "", "national_id:7:18", ""]


def test_account_numbers_end_where_their_country_ends_them(spark):
    """The account numbers are published examples, the texts are made up."""
    number, french = "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606"
    after = ["", " Please pay", " BIC COBADEFF", " 2024", f" {french}", "X"]
    texts = [(i, f"To {number}{a}") for i, a in enumerate(after)]
    found = personal_data.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.iban] for r in found] == [[(3, 30)]] * 4 + [[(3, 30), (31, 64)], []]


def test_national_ids_share_the_context_of_their_list(spark):
    """All numbers and names are made up."""
    far = " and so on" * 9
    table = "name, ssn\n" + "".join(f"Person {i}, 123-45-{i}\n" for i in range(1000, 9000))
    texts = ["SSN 123-45-6789, 234-56-7890", "é 123-45-6789 (SSN)", "123-45-6789; 234-56-7890 (SSN)", f"ssn 123-45-6789{far} 234-56-7890", "part 123-45-6789, 234-56-7890", table]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    got = [[t[a:b] for a, b in r.national_id] for t, r in zip(texts, found)]
    both = ["123-45-6789", "234-56-7890"]
    assert got == [both, both[:1], both, both[:1], [], [f"123-45-{i}" for i in range(1000, 9000)]]


def test_mixture_reaches_its_targets(docs, rows):
    got = mixing.mixture(docs).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    source = {i: s for i, _, s, _ in rows}
    for r in got:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in size:
        assert target[s] <= 2 * size[s] + 1e-6
        largest = max(r.size for r in got if source[r.doc_id] == s)
        assert abs(taken[s] - target[s]) <= largest
    assert sorted(map(tuple, mixing.mixture(docs).collect())) == sorted(map(tuple, got))


def test_leaks_are_found_through_edits(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(5)] + [(9, None), (10, "too short")]
    noise = " ".join(word() for _ in range(300))
    edited = items[1][1].split()
    edited[7], edited[19] = "other", "words"
    del edited[30]
    texts = [(1, f"{noise} {items[0][1].upper()} {noise}"), (2, f"{noise}, {' '.join(edited)}."), (3, noise), (4, None), (5, " ".join(items[2][1].split()[:6]))]
    made = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 300):
        got = decontamination.benchmark_leaks(*made, part_characters=size).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (2, 1)]


def test_leaks_are_found_where_edits_are_spread(spark):
    short, long = [f"s{i}" for i in range(18)], [f"l{i}" for i in range(50)]
    edited = [" ".join("other" if i % 10 == 9 else w for i, w in enumerate(words)) for words in (short, long)]
    texts = [(1, f"before it {edited[0]} after"), (2, edited[1]), (3, " ".join(short))]
    made = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    got = decontamination.benchmark_leaks(*made).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 33 / 36, 2, 20), (2, 2, 0.86, 0, 49), (3, 1, 1.0, 0, 18)]


def test_leaks_equal_alignment_with_whole_documents():
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 8, 12, 18, 24, 40, 60, 120])))) for i in range(40)]
    index, leaked = decontamination.BenchmarkIndex(items, 0.5), 0
    for _ in range(150):
        copy, rate = [], rng.random() * 0.6
        for word in rng.choice(items)[1].split():
            edit = rng.choice(["change", "drop", "add"]) if rng.random() < rate else None
            copy += {"change": ["new"], "drop": [], "add": [word, rng.choice(words)], None: [word]}[edit]
        text = rng.choices(words, k=60) + copy + rng.choices(words, k=60)
        numbers = np.array([index.numbers.get(w, -1) for w in text])
        scores = {i: decontamination.align(item, numbers)[0] for i, item in index.items}
        want = {i: scores[i] / (2 * len(item)) for (i, item), needed in zip(index.items, index.needed) if scores[i] >= needed}
        assert {i: score for i, score, *_ in index.leaks(" ".join(text))} == want
        leaked += len(want)
    assert leaked > 50


def test_rules_count_repeats_like_all_windows():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 25))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert compression_rules.repeated_words(words) == len(want)


def test_addresses_follow_the_longest_rule(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2", "http://b.com/de/", "x.org/", None, "http://org", "http://n.net/a"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_templates.judge_urls(df).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/")
    assert [got[i][2] for i in range(1, 8)] == ["example.org/en/1", "org/", "com/de/", None, None, None, None]
    assert got[5] == ("", "", None) and got[6] == ("org", "", None)


def test_addresses_are_told_apart_by_deep_segments(spark):
    rules = (("block", "x.org", "/a/b/c/d/bad/1"), ("allow", "x.org", "/a/b/c/d/good/1"))
    urls = [f"http://x.org/a/b/c/d/{kind}/{n}" for kind in ("bad", "good") for n in [*range(100, 120), 7]]
    got = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule IS NULL")
    assert sorted((r.path, r.verdict) for r in got.collect()) == [("/a/b/c/d/bad/7", "block"), ("/a/b/c/d/good/7", "allow")]


def test_templates_without_examples_follow_their_host(spark):
    urls = [f"http://bad.com/de/{i}" for i in range(8)] + ["http://bad.com/fr/1", "http://bad.com/en/5", "http://bad.com/"]
    urls += [f"http://good.com/fr/{i}" for i in range(8)] + ["http://good.com/en/5", "http://new.net/en/5", None]
    judged = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    found = {urls[r.page_id]: r.verdict for r in judged.collect() if r.rule is None}
    assert found == {
        "http://bad.com/en/5": "block", "http://bad.com/": "block",
        "http://good.com/en/5": "allow", "http://new.net/en/5": "allow", None: "allow",
    }


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "'one two' AS text", "if(id % 3 = 0, null, 'a') AS source",
        "id AS times", "id AS row", "id AS threshold", "id AS position", "id AS `a.b`",
    )
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r.times == r.row == r.threshold == r.position == r["a.b"] == r.doc_id for r in rows)


def test_classifier_separates_held_out_documents(spark, data_dir):
    r = quality_classifier.document_quality(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = r.where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_classifier_learns_from_wording():
    """All words have the same shape, only their choice differs."""
    rng, features = random.Random(8), quality_classifier.ShapeFeatures()
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(words[100 * (i % 2) : 100 * (i % 2) + 200], k=60)) for i in range(400)]
    model = quality_classifier.fit([features(t) for t in texts[:300]], np.arange(300) % 2)
    assert sum((model.score(features(t)) > 0.5) == i % 2 for i, t in enumerate(texts[300:])) > 95


def test_empty_tables_give_empty_results(none, tokenizer_path, spark):
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    labels = none.select("doc_id", F.col("score").alias("quality"))
    for result in (
        shingle_join.similar_documents(none),
        mixing.mixture(none),
        token_counts.token_counts(none, tokenizer_path),
        packed_ids.read_packed_ids(packed_ids.write_packed_ids(none, tokenizer_path, 2, work_location(spark, "ids"))),
        warc.read_archives(warc.write_archives(pages, work_location(spark, "warc"))),
        url_templates.judge_urls(pages),
        decontamination.benchmark_leaks(none, items),
        compression_rules.quality_rules(none),
        personal_data.personal_data_report(none),
        quality_classifier.score_documents(none, quality_classifier.train(none, labels)),
    ):
        assert result.count() == 0


def test_texts_are_taken_in_small_batches_whatever_the_size_of_those_that_arrive():
    batches = [pa.record_batch([pa.array(range(n))], ["doc_id"]) for n in (1000, 0, 3)]
    cut = list(few_rows(iter(batches)))
    assert max(map(len, cut)) == 256
    assert [i for b in cut for i in b.column(0).to_pylist()] == [*range(1000), *range(3)]
