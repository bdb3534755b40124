"""Groupings are dealt to more tasks as the tables grow."""

from pyspark.sql import functions as F

from rakbuku.operators import spread
from rakbuku.plans import ingest, rfm, sequences
from rakbuku.sources.tables import SCHEMAS


def lines(spark, rows):
    known = {"transaction_id": F.col("id").cast("string"), "transaction_date": F.lit("2024-07-01"),
             "loaded_at": F.lit("2024-07-02")}
    return spark.range(rows).select(*[known.get(f.name, F.col("id") % 1 + 1).cast(f.dataType).alias(f.name)
                                      for f in SCHEMAS["retail_lines"].fields])


def test_clean_lines_are_told_apart_in_tasks_of_equal_size(spark):
    good = ingest.split(lines(spark, 10 * spread.TASK_ROWS))[0]
    assert good.rdd.getNumPartitions() == 10


def test_transactions_are_totalled_in_as_many_tasks_as_asked_for(spark):
    assert rfm.transaction_totals(lines(spark, 100), ["member_id"], 20).rdd.getNumPartitions() == 20


def test_more_lists_of_visits_are_followed_in_more_tasks(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(sequences, "TASK_LISTS", 2)
    monkeypatch.setattr(sequences, "spread", lambda df, tasks, *keys: asked.append(tasks) or spread.spread(df, tasks, *keys))
    visits = spark.createDataFrame([([["a"], [f"b{n}"]], 1) for n in range(40)], "visits array<array<string>>, w long")
    assert sequences.sequences(visits).count() == 40
    assert asked and set(asked) == {20}
