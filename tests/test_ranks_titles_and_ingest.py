"""Ranks over many partitions, title cleaning, component chains and repeated ingest, on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rakbuku.operators.components import connected_components
from rakbuku.operators.near_strings import near_pairs
from rakbuku.operators.ranking import exact_percentiles, global_rank
from rakbuku.plans import audience, ingest, rfm
from rakbuku.sources.tables import SCHEMAS, Tables


def test_global_rank_and_percentiles_of_three_million_rows(spark):
    n = 3_000_000
    rows = spark.range(0, n, 1, 40).select(((F.col("id") * 1_000_003) % n).alias("v"))
    ranked = global_rank(rows, [F.col("v")])
    assert ranked.where(F.col("rank") != F.col("v") + 1).count() == 0
    assert exact_percentiles(rows, "v", [0.3333, 0.5]) == {0.3333: 0.3333 * (n - 1), 0.5: 0.5 * (n - 1)}


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(600).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(700).withColumnRenamed("id", "node")
    found = connected_components(nodes, edges).groupBy("component").count().collect()
    assert len(found) == 100 and max((r["count"], -r["component"]) for r in found) == (601, 0)


def changed_strings(seed=5):
    """Random strings of 0 to 40 characters, each with copies that have a few characters put in, out or changed."""
    r, found = random.Random(seed), {"", "a", "é😀"}
    for _ in range(120):
        base = [r.choice("abé ") for _ in range(r.randint(1, 40))]
        for _ in range(4):
            own = list(base)
            for _ in range(r.randint(0, 1 + len(base) // 4)):
                at = r.randrange(len(own) + 1)
                own[at:at + r.randint(0, 1)] = r.choice(["", "a", "b", "😀"])
            found.add("".join(own))
    return sorted(found)


@pytest.mark.parametrize("similarity, cell", [(0.8, 1000), (0.8, 2), (0.55, 1000), (1.0, 1000)])
def test_near_pairs_equal_brute_force(spark, similarity, cell):
    strings = spark.createDataFrame([(s,) for s in changed_strings()], "s string")
    a, b = strings.toDF("a").where("a != ''"), strings.toDF("b").where("b != ''")
    distance = a.crossJoin(b).where("a < b").withColumn("d", F.levenshtein("a", "b"))
    near = distance.where(F.col("d") * 100 <= F.greatest(F.length("a"), F.length("b")) * round(100 - 100 * similarity))
    found = near_pairs(strings, "s", similarity, cell).collect()
    assert {tuple(sorted(r)) for r in found} == {(r.a, r.b) for r in near.collect()}


def line(number, **changed):
    row = dict(transaction_id=f"t{number}", line_num=1, transaction_date=dt.date(2024, 7, 1), member_id="m1",
               customer_id="c1", area_id="nsa", item_id="i", qty=1, net=600000, discount=0, promo_name=None,
               store_id="s", sales_pool="001", loaded_at=dt.datetime(2024, 7, 2)) | changed
    return [row[f.name] if f.name not in ("qty", "net", "discount") else __import__("decimal").Decimal(row[f.name])
            for f in SCHEMAS["retail_lines"].fields]


def test_a_second_file_of_a_month_adds_to_the_first(spark, scratch):
    first, second = (spark.createDataFrame([line(i) for i in r], SCHEMAS["retail_lines"]) for r in ((1, 2), (2, 3)))
    for raw in (first, second, second):
        ingest.publish(raw, f"{scratch}/lines", f"{scratch}/bad")
    found = spark.read.parquet(f"{scratch}/lines")
    assert sorted(r.transaction_id for r in found.collect()) == ["t1", "t2", "t3"]


def test_the_quarantine_keeps_bad_rows_of_earlier_files(spark, scratch):
    files = [[line(1, item_id=None), line(2)], [line(3, customer_id=None), line(3, customer_id=None)], [line(4)]]
    for rows in (*files, files[1]):
        counts = ingest.publish(spark.createDataFrame(rows, SCHEMAS["retail_lines"]), f"{scratch}/lines", f"{scratch}/bad")
    found = [(r.transaction_id, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()]
    assert sorted(found) == [("t1", "missing item_id"), ("t3", "missing customer_id")]
    assert counts == {"read": 2, "clean": 0, "quarantined": 2, "duplicate": 0}


def test_lapsed_lists_leave_lines_without_a_channel_out(spark):
    tables = Tables(spark, "")
    tables._cache["retail_lines"] = spark.createDataFrame([line(1), line(2, sales_pool=None)], SCHEMAS["retail_lines"])
    group = audience.season_groups(tables, "2024-06-01", "2024-08-01", "2024-12-31").first()
    assert group.transactions == 1


def test_monetary_is_a_whole_number(spark, sf001):
    for report in (rfm.rfm_segments_by_email, rfm.rfm_report, rfm.rfm_monthly_history):
        assert dict(report(spark, sf001).dtypes)["monetary"] == "int"
    assert dict(rfm.rfm_segments(spark, sf001).dtypes)["monetary"] == "bigint"
