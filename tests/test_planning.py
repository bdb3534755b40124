"""Forecasts, sequences, promotions and title matches; the rows built here are made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rakbuku.operators.near_strings import nearest
from rakbuku.plans import forecast, promotions, range_check, sequences
from rakbuku.plans.sales import store_month_sales
from tests.fixtures import make_tables


def months_after(month, n):
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


@pytest.mark.parametrize("folder, last, limit", [("sf0.1", dt.date(2025, 2, 1), 0.95), ("sf0.1", dt.date(2024, 8, 1), 0.95),
                                                 ("sf0.01", dt.date(2025, 1, 1), 1.1)])
def test_forecast_beats_the_month_a_year_earlier(spark, data_root, folder, last, limit):
    data_dir = os.path.join(data_root, folder)
    rows = forecast.store_sales_forecast(spark, data_dir, last).collect()
    actual = {(r.store_id, r.month): (float(r.net), r.transactions) for r in store_month_sales(spark, data_dir).collect()}
    stores = {s for s, m in actual if months_after(last, -12) < m <= last}
    assert sorted((r.store_id, r.month) for r in rows) == sorted((s, months_after(last, k)) for s in stores for k in (1, 2, 3))
    for i, name in enumerate(["net", "transactions"]):
        error = sum(abs(r[name] - actual.get((r.store_id, r.month), (0, 0))[i]) for r in rows)
        naive = sum(abs(actual.get((r.store_id, months_after(r.month, -12)), (0, 0))[i]
                        - actual.get((r.store_id, r.month), (0, 0))[i]) for r in rows)
        assert error <= limit * naive, (name, error / naive)
    assert all(r.net_low <= r.net <= r.net_high and r.transactions >= 0 for r in rows)
    inside = sum(r.net_low <= actual.get((r.store_id, r.month), (0, 0))[0] <= r.net_high for r in rows)
    assert 0.6 <= inside / len(rows) <= 0.97


def line(n, day, **more):
    return {"transaction_id": f"t{n}", "line_num": 1, "transaction_date": day, "customer_id": "c", "area_id": "a", "item_id": "i",
            "qty": Decimal(1), "net": Decimal(100), "store_id": "s"} | more


@pytest.mark.parametrize("months", [1, 5, 12, 13, 40])
def test_forecast_of_steady_sales_ignores_what_comes_later(spark, months):
    last = dt.date(2024, 5, 1)
    lines = [line(i, months_after(last, -i)) for i in range(months)]
    later = [line(f"later{i}", months_after(last, i), net=Decimal(9999)) for i in range(1, 4)]
    found = forecast.store_forecasts(make_tables(spark, retail_lines=lines + later), last, 14).collect()
    assert [r.month for r in sorted(found, key=lambda r: r.month)] == [months_after(last, k) for k in range(1, 15)]
    assert all(r.transactions == pytest.approx(1) and r.net == pytest.approx(100) for r in found)
    assert all(r.net_low <= r.net <= r.net_high for r in found)


def test_forecast_of_closed_stores_and_returns(spark):
    last = dt.date(2024, 5, 1)
    lines = [line(i, months_after(last, -i)) for i in range(5)]
    lines += [line("old", months_after(last, -12), store_id="closed"), line("back", last, store_id="r", net=Decimal(-50))]
    found = forecast.store_forecasts(make_tables(spark, retail_lines=lines), last).collect()
    assert sorted(r.store_id for r in found) == ["r"] * 3 + ["s"] * 3
    assert all(None not in r and r.net_low <= r.net <= r.net_high and r.transactions >= 0 for r in found)


def test_sequences_equal_brute_force(spark):
    r = random.Random(4)
    visits = [tuple(tuple(sorted(set(r.choices("ABCD", k=r.randint(1, 2))))) for _ in range(r.randint(1, 6))) for _ in range(60)]
    df = spark.createDataFrame([(list(map(list, v)), 1) for v in visits], "visits array<array<string>>, w long")

    def followed(visit_list, steps):
        at = 0
        for step in steps:
            while at < len(visit_list) and step not in visit_list[at]:
                at += 1
            if at == len(visit_list):
                return False
            at += 1
        return True

    count, wanted, level = {}, {}, [()]
    for _ in range(4):
        level = [s + (d,) for s in level for d in "ABCD"]
        count |= {s: sum(followed(v, s) for v in visits) for s in level}
    for s, n in count.items():
        if len(s) > 1 and n / 60 >= 0.1:
            wanted[s] = (n, pytest.approx(n / 60), pytest.approx(n / count[s[:-1]]))
    found = sequences.sequences(df, 0.1, 4).collect()
    assert {tuple(x.departments): (x.members, x.support, x.confidence) for x in found} == wanted and len(found) == len(wanted)


def test_promotions_compare_members_alike(spark):
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    after = end + dt.timedelta(days=5)
    lines = [line(1, start, member_id="p", promo_name=" Fair "), line(2, after, member_id="p", net=Decimal(70)),
             line(3, end, member_id=" q ", promo_name=" "), line(4, after, member_id="q", net=Decimal(30)),
             line(5, end, member_id="z"), line(6, end + dt.timedelta(days=91), member_id="z"),
             line(7, dt.date(2024, 2, 1), member_id="old"), line(8, start, member_id="old", promo_name="Solo"),
             line(9, start, member_id="p", promo_name="Returned", qty=Decimal(-1))]
    accounts = [{"customer_id": "c", "area_id": "a", "member_id": "x"}]
    found = promotions.uplift(make_tables(spark, retail_lines=lines + lines[:4], member_accounts=accounts), start, end)
    assert {tuple(r) for r in found.collect()} == {("Fair", 1, 1, 70.0, 15.0, 55.0), ("Solo", 1, 0, None, None, None)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_titles_equal_brute_force(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abé", k=r.randint(0, 14))) for _ in range(400)]
    left, right = set(words[:200]), set(words[200:])
    wanted = set()
    for a in left - {""}:
        near = {b: 1 - distance(a, b) / max(len(a), len(b)) for b in right - {""}}
        best = max(near.values())
        wanted |= {(a, b, round(s, 9)) for b, s in near.items() if s == best and s >= 0.7}
    found = nearest(*[spark.createDataFrame([(w,) for w in [*part, None]], "s string") for part in (left, right)], "s", 0.7, 5)
    assert {(a, b, round(s, 9)) for a, b, s in found.collect()} == wanted and found.count() == len(wanted)


def test_empty_tables(spark):
    folder = make_tables(spark).data_dir
    for job in (forecast.store_sales_forecast, sequences.department_sequences, promotions.promotion_uplift,
                range_check.marketplace_range_check):
        assert job(spark, folder).collect() == []


def test_nearest_long_titles_with_the_same_ending(spark):
    ending = " edisi revisi lengkap dengan bonus" * 6
    listed, own = ([(w + ending,) for w in words] for words in (["laut", "hujan"], ["laur", "hujau", "kota"]))
    found = nearest(spark.createDataFrame(listed, "s string"), spark.createDataFrame(own, "s string"), "s", 0.8)
    assert {(r.s.split()[0], r.other.split()[0]) for r in found.collect()} == {("laut", "laur"), ("hujan", "hujau")}


def test_titles_are_not_sent_whole_through_the_driver(spark):
    known = spark.range(60_000).select(F.concat(F.lpad(F.col("id").cast("string"), 6, "0"), F.lit(" kota" * 12)).alias("s"))
    listed = spark.createDataFrame([("laut biru",), ("000007" + " kota" * 12,)], "s string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        found = nearest(listed, known, "s", 0.8).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert [(r.other[:6], r.similarity) for r in found] == [("000007", 1.0)]
