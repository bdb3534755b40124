"""Repeated lines, whitened embeddings and phrases against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rakbuku.llm import embedding_whitening, line_dedup, phrase_mining

BLANKS = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# ---- lines -------------------------------------------------------------------

def pages_with_menus(seed=5):
    """Texts that share lines of many kinds, a very long one, null and empty ones, and ids that stand twice."""
    r = random.Random(seed)
    shared = ["Home | News | Contact us", "  HOME | news | Contact US\t", "short", "é" * 19, "É" * 20, "x" * 20, ""]
    rows = []
    for i in range(60):
        lines = [r.choice(shared) if r.random() < 0.6 else f"line {r.randint(0, 200)} of some text here" for _ in range(
            r.randint(0, 200))]
        rows.append((i if i % 7 else 14, "\n".join(lines)))
    return rows + [(100, None), (101, ""), (102, "x" * 20 + "\n" + "y" * 3_000_000 + "\r\n" + "x" * 20 + "\n"), (None, "x" * 20),
                   rows[3], rows[3]]


def without_repeats(rows, min_docs=3):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(BLANKS)) >= 20:
                holders.setdefault(lower(line.strip(BLANKS)), set()).add(-math.inf if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        own = -math.inf if doc is None else doc
        kept = [ln for ln in lines if len(h := holders.get(lower(ln.strip(BLANKS)), ())) < min_docs or max(h) == own]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_lines_equal_brute_force(spark, partitions):
    rows = pages_with_menus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep", F.lit("x")).withColumn(
        "copy", F.lit(1)).repartition(6)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that one line's rows span partitions
    try:
        got = line_dedup.without_repeated_lines(docs).select(
            "row.doc_id", "found.n_lines", "found.n_dropped", F.sha2("found.kept", 256), "row.keep").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted(without_repeats(rows), key=key)


def test_a_line_in_every_document(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("the same long line everywhere\nand more").alias("text"))
    got = line_dedup.without_repeated_lines(docs).where("found.n_dropped = 0").select("row.doc_id").collect()
    assert [r.doc_id for r in got] == [4999]


def test_lines_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.without_repeated_lines(docs).collect() == []


# ---- embeddings --------------------------------------------------------------

def vectors_with_gaps(seed=2):
    r = np.random.default_rng(seed)
    good = (r.normal(size=(700, 12)) * np.linspace(2, 0.01, 12) @ r.normal(size=(12, 12))).tolist()
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1e200] + [0.0] * 11]
    return list(enumerate(good + good[:5] + odd)), good + good[:5]


def test_whitening_equals_a_dense_solution(spark):
    rows, good = vectors_with_gaps()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x")).repartition(5)
    model = embedding_whitening.fit(table)
    done = embedding_whitening.transform(table, model)
    x = np.floor(1024 * np.array(good)).astype(int) + 100000
    centred = x - x.sum(axis=0) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = np.abs(centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    got = {r.vec_id: r for r in done.collect()}
    assert sorted(got) == list(range(len(good)))
    assert np.allclose([np.abs(got[i].whitened) for i in range(len(good))], expected, atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:8] / values.sum(), rtol=1e-10)
    assert [got[i].deviation for i in range(len(good))] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert embedding_whitening.identity_error(done) < 1e-10


@pytest.mark.parametrize("matrix", [
    np.eye(9), np.ones((5, 5)), np.diag([3.0, 3, 3, 1, 1, 0, 0]), np.zeros((3, 3)), np.array([[2.0]]),
    np.random.default_rng(1).normal(size=(40, 40)) * np.logspace(0, -9, 40)],
    ids=["identity", "one direction", "equal values", "nothing", "one entry", "graded"])
def test_singular_values_and_directions(matrix):
    diagonal, upper, right = embedding_whitening.bidiagonal(matrix)
    squares = embedding_whitening.dqds(diagonal, upper)
    true = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(squares, true, rtol=1e-9, atol=1e-28)
    top = squares[:4][squares[:4] > 1e-20]
    found = right @ embedding_whitening.twisted_vectors(diagonal, upper, top)
    assert np.allclose(matrix.T @ (matrix @ found), found * top, atol=1e-12)
    assert np.allclose(found.T @ found, np.eye(len(top)), atol=1e-12)


def test_vectors_without_spread(spark):
    schema = "vec_id long, embedding array<double>"
    assert embedding_whitening.fit(spark.createDataFrame([], schema)) is None
    assert embedding_whitening.fit(spark.createDataFrame([(1, None)], schema)) is None
    model = embedding_whitening.fit(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))
    assert model.vectors.shape == (2, 0)


# ---- phrases -----------------------------------------------------------------

def common_phrases(rows, top, min_count, max_words):
    """All phrases of all languages, counted and scored one by one."""
    counts, total = {}, {}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] = total.get(lang, 0) + len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    key = (lang, *words[i:i + size])
                    counts[key] = counts.get(key, 0) + 1
    out = {}
    for (lang, *words), a in counts.items():
        extended = [(lang, *words)]
        if len(words) < 2 or a < min_count or any(
                n >= a and len(longer) > len(words) + 1 and longer[0] == lang
                and any(list(longer[i:i + len(words)]) == words for i in range(1, len(longer) - len(words) + 1))
                for longer, n in counts.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, found in out.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("seed, top, reach", [(1, 5, 1), (2, 12, 2), (3, 1000, 1), (4, 3, 4)])
def test_phrases_equal_brute_force(spark, seed, top, reach):
    r = random.Random(seed)
    names = ["Ka", "ri", "to", "mé", "lo", "su", "ÄB", "ne", "pi", "wa", "zu", "ox", "ye", "qi", "ul", "fa"]
    fixed = [" ".join(r.choices(names, k=r.randint(2, 6))) for _ in range(6)]
    rows = []
    for _ in range(60):
        words = []
        for _ in range(r.randint(0, 12)):
            words += [r.choice(fixed) if r.random() < 0.3 else names[min(15, int(r.expovariate(0.3)))]]
        rows.append((r.choice(["x", "x", "y", None]), r.choice([" ", "  ", "\t"]).join(words).replace("ne", "ne,")))
    rows += [("x", None), ("y", ""), ("z", " \n."), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(1)).repartition(3)
    got = phrase_mining.phrases(docs, top=top, min_count=4, first_reach=reach)
    assert {tuple(row) for row in got.collect()} == common_phrases(rows, top, 4, 5)


def test_scores_beyond_64_bits(spark):
    big = [("x", 1, "a", 3 * 10**15), ("x", 1, "b", 7 * 10**15), ("x", 2, "a b", 2 * 10**15 + 1)]
    counts = spark.createDataFrame(big, "lang string, words int, phrase string, n long")
    totals = spark.createDataFrame([("x", 9 * 10**16, 10**17)], "lang string, n long, reach long")
    row = phrase_mining._scored(counts, totals).first()
    assert row.score == 1000 * (2 * 10**15 + 1) * 9 * 10**16 // (21 * 10**30)


def test_phrases_of_no_documents(spark):
    assert phrase_mining.phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_long_texts_are_cut_between_stretches(monkeypatch):
    monkeypatch.setattr(phrase_mining, "SLICE", 10)
    text = b"one two three four, five six seven. eight nine ten eleven twelve"
    parts = list(phrase_mining._stretches(text))
    assert parts == [b"one two three four", b" five six seven", b" eight nine ten eleven twelve"]
