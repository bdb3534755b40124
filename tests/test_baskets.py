"""Frequent department sets against brute force on made-up baskets."""

import os
import random
from itertools import combinations

import pytest

from rakbuku.plans import basket


def frequent(baskets, min_support, max_size):
    counts = {}
    for items in baskets:
        for size in range(1, min(len(items), max_size or len(items)) + 1):
            for part in combinations(sorted(items), size):
                counts[part] = counts.get(part, 0) + 1
    return {(part, len(part), n, n / len(baskets)) for part, n in counts.items() if n / len(baskets) >= min_support}


@pytest.mark.parametrize("min_support, max_size", [(0.1, None), (0.1, 2), (0.02, 3), (0.9, None)])
def test_frequent_sets_equal_brute_force(spark, min_support, max_size):
    r = random.Random(7)
    baskets = [r.sample("abcdefgh", r.choice([1, 1, 2, 3, 5])) for _ in range(200)]
    df = spark.createDataFrame([(str(i), sorted(items)) for i, items in enumerate(baskets)],
                               "transaction_id string, depts array<string>")
    got = basket.itemsets(df, min_support, max_size).collect()
    assert {(tuple(r["items"]), r["size"], r.freq, r.support) for r in got} == frequent(baskets, min_support, max_size)
    assert len(got) == len({tuple(r["items"]) for r in got})


def test_frequent_sets_of_receipts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    baskets = [r.depts for r in basket.baskets(spark, folder).collect()]
    got = basket.frequent_itemsets(spark, folder, max_size=3).collect()
    assert {(tuple(r["items"]), r["size"], r.freq, r.support) for r in got} == frequent(baskets, basket.MIN_SUPPORT, 3)


def test_no_baskets(spark):
    assert basket.itemsets(spark.createDataFrame([], "transaction_id string, depts array<string>")).collect() == []
