"""Operators on text corpora against brute force, exact round trips and planted cases.

All texts, pages and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from rakbuku.llm import (byte_bpe, chat_format, decision_rules, exact_dedup, lattice_lm, licence_scan, ngram_join,
                         quality_classifier, source_mixing, url_trust)

SCHEMA = "doc_id long, text string, source string, kept string, n long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def near_copies(seed=3):
    """Texts with exact and near copies, short, empty and null ones, and an id that stands twice."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["ka", "ri", "to", "Me", "sü", "lo"]) for _ in range(r.randint(1, 4)))
    shared, rows = [word() for _ in range(30)], []
    for _ in range(25):
        base = [word() for _ in range(r.randint(3, 120))]
        for _ in range(r.randint(1, 5)):
            own = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 6])):
                own[r.randrange(len(own))] = word()
            rows.append(" ".join(own + (shared if r.random() < 0.3 else [])))
    rows += ["", None, " \n ", "one two", "ONE  two", "Äb", "äb", rows[0].upper()]
    return [(i, t, f"s{i % 3}", "x", i) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(near_copies(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("counters", [2, 1000])
def test_exact_duplicates_equal_brute_force(spark, docs, counters):
    groups = {}
    for i, text, *_ in near_copies():
        groups.setdefault(lower(text), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, counters=counters).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_duplicates_keep_one_of_repeated_rows(spark, nothing):
    rows = spark.createDataFrame([(1, "a", "", "", 1), (1, "A", "", "", 1), (None, "a", "", "", 1)], SCHEMA)
    assert exact_dedup.exact_duplicates(rows).where("kept").count() == 1
    assert exact_dedup.drop_exact_duplicates(rows).count() == 1
    assert exact_dedup.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("block, common", [(4_000_000, 0.01), (4_000_000, 0.2), (150, 10)])
def test_similar_components_equal_brute_force(docs, monkeypatch, block, common):
    monkeypatch.setattr(ngram_join, "COMMON", common)  # from nearly all shingles to none
    sets = {}
    for i, text, *_ in near_copies():
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = ngram_join.similar_components(docs, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_components_of_odd_rows(spark, nothing):
    assert ngram_join.similar_components(nothing).count() == 0
    rows = spark.createDataFrame([(None, "a b c", "", "", 1), (4, "a b c", "", "", 1), (4, "x", "", "", 1),
                                  (7, "x", "", "", 1), (9, None, "", "", 1)], SCHEMA)
    found = {(r.doc_id, r.component_id) for r in ngram_join.similar_components(rows).collect()}
    assert found == {(None, None), (4, 4), (7, 4), (9, 9)}


def test_byte_bpe_equals_library_and_decodes(spark, docs):
    tokens = byte_bpe.load_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    odd = spark.createDataFrame([(1000, "aaaaaaa  \n\n é😀 <|endoftext|> it's 12345\x00", "", "", 0)], SCHEMA)
    rows = byte_bpe.encode_and_decode(docs.union(odd), tokens).collect()
    assert rows == byte_bpe.decode(byte_bpe.encode(docs.union(odd), tokens), tokens).collect()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_mixture_reads_all_and_keeps_to_the_limit(spark, nothing):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.expr("if(id % 10 < 7, 'large', if(id % 10 < 9, 'small', null))").alias("source"))
    mixed = source_mixing.mix(rows, max_repeats=3.0, block_tokens=2000, slice_rows=100).cache()
    reads = {r.source: (r.n, r.ids) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert reads["large"] == (2800, 2800) and reads["small"][1] == 800
    assert abs(reads[None][0] - 1200) <= 1 and reads[None][1] == 400
    shares = [r.s for r in mixed.groupBy("mix_block").agg(F.avg((F.col("source") == "large").cast("int")).alias("s"))
              .collect()]
    assert max(shares) - min(shares) < 0.05
    assert source_mixing.mix(nothing).count() == 0


def test_mixture_keeps_columns_and_a_budget(spark):
    rows = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("mine").alias("_source"), F.lit(7).alias("mix_note"),
        F.lit(0).alias("_row"), F.when(F.col("id") < 800, "large").otherwise("small").alias("source"), F.lit(9).alias("mix_pass"))
    mixed = source_mixing.mix(rows, entropy=0.6, budget_tokens=1200, slice_rows=100)
    assert mixed.columns == [*rows.columns[:-1], "mix_pass", "mix_block", "mix_order", "mix_weight"]
    found = mixed.collect()
    assert {(r._source, r.mix_note, r._row, r.mix_pass) for r in found} == {("mine", 7, 0, 0)}
    assert abs(4 * len(found) - 1200) <= 8  # every text has three words and its end
    weight = {r.source: r.mix_weight for r in found}
    assert abs(sum(r.source == "small" for r in found) / len(found) - weight["small"]) < 0.01
    assert -sum(w * __import__("math").log(w) for w in weight.values()) == pytest.approx(0.6, abs=1e-4)


def test_quality_without_labels_or_documents(spark, nothing, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.train(docs, none)
    assert {r.score for r in quality_classifier.score(docs, model).collect()} == {1.0}
    assert quality_classifier.score(nothing, quality_classifier.train(nothing, none)).collect() == []


def test_likelihood_sums_all_segmentations():
    model = lattice_lm.PieceModel([b" ", b"a", b"b", b" a", b"ab", b" ab"],
                                  __import__("numpy").log([0.1, 0.2, 0.1, 0.2, 0.3, 0.1]))
    found = lattice_lm.Lattice(model).log_probabilities([b"ab", b"a"])
    by_hand = [0.1 * 0.2 * 0.1 + 0.2 * 0.1 + 0.1 * 0.3 + 0.1, 0.1 * 0.2 + 0.2]
    assert [round(2.718281828459045 ** x, 9) for x in found] == [round(x, 9) for x in by_hand]


def test_long_words_get_the_same_likelihood_as_in_one_go(monkeypatch):
    r = random.Random(2)
    pieces = [b" "] + [bytes([b]) for b in b"abc"] + [bytes(r.choices(b"abc", k=k)) for k in (2, 3, 4, 7) for _ in range(6)]
    pieces = list(dict.fromkeys(pieces))
    model = lattice_lm.PieceModel(pieces, __import__("numpy").log([1 / len(pieces)] * len(pieces)))
    found = [bytes(r.choices(b"abc", k=k)) for k in (1, 40, 300, 500, 500)]
    whole = lattice_lm.Lattice(model).log_probabilities(found)
    monkeypatch.setattr(lattice_lm, "LONG", 30)
    monkeypatch.setattr(lattice_lm, "STRETCH", 64)
    assert lattice_lm.Lattice(model).log_probabilities(found) == pytest.approx(whole, rel=1e-12)


def test_a_long_text_without_blanks(spark):
    pieces = lattice_lm.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    r = random.Random(1)
    text = "".join(r.choices("日本語のテキストには空白がありません", k=330_000))  # about 1 MB
    started = time.monotonic()
    row = lattice_lm.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), pieces, F.lit(True)).first()
    assert row.n_tokens == 2 and row.score < 0 and time.monotonic() - started < 60


def test_likelihood_of_documents(docs, nothing):
    pieces = lattice_lm.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in lattice_lm.score(docs, pieces, F.col("doc_id") % 4 != 0).collect()}
    for i, text, *_ in near_copies():
        assert found[i].n_tokens == len(words(text)) + 1 and found[i].score < 0
    assert lattice_lm.score(nothing, pieces, F.lit(True)).count() == 0


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_classifier.documents_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.85 * len(rows)


def test_statistics_equal_brute_force_and_rules_find_bad_texts(spark, docs):
    texts = {i: t for i, t, *_ in near_copies()} | {900: "a b c d e f a b c d e\nx\nx\n \n #", 901: "a a a a a a a"}
    more = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in decision_rules.text_statistics(more).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
    rows = spark.range(600).select((F.col("id") % 100 / 100).alias("a"), (F.col("id") % 7).cast("double").alias("b"),
                                   (F.col("id") % 100 < 80).cast("int").alias("good"))
    rules = decision_rules.learn(rows, ["a", "b"], "good")
    assert rows.where(rules.keeps() == (F.col("good") == 1)).count() >= 585


def test_url_rules_and_trust(spark):
    link = '<a href="{}">x</a>'.format
    rows = [(1, "http://good.org/a", link("https://Friend.net/x")), (2, "http://friend.net/?q", None),
            (3, "http://bad.com/de/1", None), (4, "http://fan.net/", link("http://bad.com/")), (5, None, None),
            (6, "http://www.good.org/es/1#x", ""), (7, "no url", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(
        pages, {"org/": "allow", "good.org/es/": "block", "com/de/": "block"}).collect()}
    assert found == {1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/", None, "allow"),
                     3: ("bad.com", "/de/1", "com/de/", "block"), 4: ("fan.net", "/", None, "block"),
                     5: ("", "", None, "allow"), 6: ("www.good.org", "/es/1", "good.org/es/", "block"),
                     7: ("", "", None, "allow")}


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    html = """<a href="//Other.host/x?from=http://third.org/">x</a> <a href='//a.com'>a</a> <a href="/b//c.com/">b</a>
              <a href=https://other.host/>y</a> <a href="?to=//d.com">d</a>"""
    pages = spark.createDataFrame([("https://a.com/", html)], "url string, html string")
    assert [tuple(r) for r in url_trust.host_links(pages).collect()] == [("a.com", "other.host", 2)]


def test_chat_snapshots_collapse(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (3, 0, "user", "hi"),
            (3, 1, "assistant", "yes"), (4, 0, None, None), (5, 0, "user", "hi"), (5, 1, "user", "<|im_end|>"),
            (5, 1, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    found = {r.conv_id: (r.n_turns, r.copies, r.text) for r in chat_format.render(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {1, 4, 5} and found[1][:2] == (2, 2) and found[5][0] == 2
    assert found[1][2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert found[5][2].count("<|im_end|>") == 2


def wrapped(text, mark="# ", width=60):
    """A notice as it stands at the top of a source file."""
    return "\n".join(mark + line for line in textwrap.wrap(text, width))


@pytest.fixture(scope="module")
def licences(spark, sf001):
    templates = licence_scan.load_templates()
    return templates, licence_scan.train(spark.read.parquet(f"{sf001}/documents.parquet"), templates)


def families(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in licence_scan.scan(rows, model).collect():
        found.setdefault(r.doc_id, []).append(r.family)
    return [found.get(i, []) for i in range(len(texts))]


def test_licences_of_known_and_unknown_families(spark, licences):
    _, model = licences
    rows = [(1, "Some words that are much longer than a line of a file ever is, " * 3 + "\nReleased under the MIT License.\n\nEnd"),
            (2, "The cat sat on the mat."), (3, None),
            (4, "This work is licensed under the GNU General Public License, version 3.")]
    found = licence_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 1, "MIT"), (4, 0, "GPL")}
    assert licence_scan.scan(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_wrapped_licences(spark, licences):
    templates, model = licences
    whole = [(family, wrapped(text, mark)) for family in ("MIT", "BSD", "Apache-2.0", "GPL") for text in templates[family]
             for mark in ("# ", " * ", "")]
    found = families(spark, model, [f"import os\n\n{text}\n\nprint(os.name)" for _, text in whole])
    assert [f for (family, text), f in zip(whole, found) if f != [family]] == []


def test_other_licences_and_other_meanings(spark, licences):
    _, model = licences
    other = ["This tool is distributed under the terms of the ISC licence.", "Released under the Ruby license."]
    assert families(spark, model, other) == [["unknown"], ["unknown"]]
    assert families(spark, model, ["SPDX-License-Identifier: BSD-3-Clause",
                                   "Dieses Bild ist lizenziert unter einer Creative Commons Namensnennung 4.0 International Lizenz."]
                    ) == [["BSD"], ["CC-BY"]]
    plain = ["My brother got his driving licence in June.", "They asked for permission to park, free of charge.",
             "He forgot the license plate in the garage.", "The software runs on any computer.", ""]
    assert families(spark, model, plain) == [[]] * 5
