"""The corpus pipeline on a folder of made-up documents, and on empty tables."""

import random

import pytest

import corpus_pipeline


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_one_of_each_good_text(spark, scratch):
    r = random.Random(1)
    prose = lambda: " ".join(r.choice(["river", "stone", "walks", "under", "bright", "morning", "quiet", "Ann"]) + r.choice(
        ["", ",", "s"]) for _ in range(80))
    junk = lambda: " ".join(r.choice(["$$$", "###", "c1ick", "0ffer", "w1n"]) for _ in range(80))
    texts = [prose() for _ in range(60)] + [junk() for _ in range(60)]
    near = texts[0].split()
    near[40] = "changed"
    copies = [texts[1].upper(), " ".join(near)]
    docs = [(i, t, "en", "web" if i % 3 else None, len(t)) for i, t in enumerate(texts + copies)]
    write(spark, scratch, docs, [(i, int(i < 60), 0) for i in range(120)])
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {row.doc_id for row in rows}
    assert len(kept & set(range(60, 120))) <= 3  # junk goes
    assert len(kept & {0, 121}) == 1 and len(kept & {1, 120}) == 1  # one of each group of copies stays
    assert len(kept) >= 58 and all(row.decodes and row.n_tokens == len(row.ids) > 0 for row in rows)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_pipeline_of_empty_tables(spark, scratch, labels):
    write(spark, scratch, [], labels)
    assert corpus_pipeline.run(spark, scratch).collect() == []
