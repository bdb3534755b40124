"""Streams over several files with copies, late lines and restarts. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rakbuku.sources.tables import SCHEMAS
from rakbuku.streaming import keyed, sales, scoring, upsert

LINES = [("t1", 1, "m1", 1, 10), ("t1", 2, "m1", 1, 5), ("t2", 1, " m1 ", 9, 7), ("t3", 1, None, 1, 2),
         ("t4", 1, "m2", 200, 4), ("t5", 1, "m1", 3, 1)]


def add_file(spark, folder, table, rows, columns):
    known = spark.createDataFrame(rows, columns)
    full = [(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table]]
    known.select(*full).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def add_lines(spark, folder, numbers):
    start = dt.date(2024, 1, 1)
    add_file(spark, folder, "retail_lines",
             [(t, n, m, start + dt.timedelta(days=d), Decimal(net), Decimal(1), "s1")
              for t, n, m, d, net in (LINES[i] for i in numbers)],
             "transaction_id string, line_num int, member_id string, transaction_date date, net decimal(18,2), "
             "qty decimal(18,2), store_id string")


def test_sales_streams_count_copies_once_over_files_and_restarts(spark, scratch):
    add_lines(spark, scratch, [4, 0])
    add_lines(spark, scratch, [0, 1, 3])
    sales.daily_store_sales_stream(spark, scratch, f"{scratch}/daily", max_files=1)
    sales.member_activity_stream(spark, scratch, f"{scratch}/members", max_files=1)
    add_lines(spark, scratch, [0, 2, 4, 5, 5])  # copies of lines that are months older than the latest one
    daily = sales.daily_store_sales_stream(spark, scratch, f"{scratch}/daily", max_files=1).collect()
    assert {(r.transaction_date.timetuple().tm_yday - 1, r.lines, r.transactions, int(r.net), int(r.qty))
            for r in daily} == {(1, 3, 2, 17, 3), (9, 1, 1, 7, 1), (200, 1, 1, 4, 1), (3, 1, 1, 1, 1)}
    members = sales.member_activity_stream(spark, scratch, f"{scratch}/members", max_files=1).collect()
    assert {(r.member_id, r.first_date.day, r.last_date.day, r.transactions, int(r.net)) for r in members} == {
        ("m1", 2, 10, 3, 23), ("m2", 19, 19, 1, 4)}


def test_a_gender_that_arrives_later_withdraws_the_prediction(spark, scratch, monkeypatch):
    monkeypatch.setattr(scoring.names, "with_gender", lambda rows, model: rows.withColumn("predicted_gender", F.lit("F")))
    columns = "customer_id string, member_id string, gender string, customer_name string, area_id string"
    for rows, expected in (([("1", "a", None), ("2", "b", None)], {"a", "b"}),
                           ([("3", "b", "Male"), ("4", "c", None)], {"a", "c"})):
        add_file(spark, scratch, "member_accounts", [(*row, "Ann", "x") for row in rows], columns)
        stream = scoring.account_stream(spark, scratch)
        scoring.run_to_end(scoring.start_scoring(stream, None, f"{scratch}/scores"))
        assert {r.member_id for r in scoring.read_predictions(spark, f"{scratch}/scores").collect()} == expected


def by_first_letter(rows, model):
    """Stands in for the name model: names up to M are F."""
    return rows.withColumn("predicted_gender", F.when(F.lower("first_name") < "n", "F").otherwise("M"))


def expected_predictions(accounts, changes):
    """Latest values per account, then one prediction for each member without a usable gender."""
    current = {a[:2]: a[2:] for a in accounts}
    for change in sorted(changes, key=lambda c: (c[6], c[0])):
        current[change[1:3]] = change[3:6]
    members = {}
    for account, (member, name, gender) in sorted(current.items()):
        if member and member.strip():
            members.setdefault(member.strip(), []).append((name, gender))
    out = set()
    for member, found in members.items():
        name = (found[0][0] or "").strip()
        if name and "#" not in name and not any((g or "").strip().upper() in scoring.USABLE for _, g in found):
            out.add((member, name, "F" if name.lower() < "n" else "M"))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_edits_in_any_order_with_copies_and_restarts(spark, scratch, monkeypatch, seed):
    monkeypatch.setattr(scoring.names, "with_gender", by_first_letter)
    monkeypatch.setattr(scoring.names, "load_or_train", lambda t, path: None)
    monkeypatch.setattr(keyed.add, "__defaults__", (3,))
    r = random.Random(seed)

    def account():
        return (r.choice(["m1", " m2", "m3", "m4", "m5", "", None]), r.choice(["Ann", " Zoe ", "Bob B", "Nn#", None, ""]),
                r.choice([None, None, "U", " male", "F"]))

    accounts = [(f"c{i}", r.choice("ab"), *account()) for i in range(12)]
    start = dt.datetime(2024, 1, 1)
    changes = [(i, f"c{r.randrange(15)}", r.choice("ab"), *account(), start + dt.timedelta(days=r.randrange(20)))
               for i in range(40)]
    arriving = changes + r.sample(changes, 8)
    r.shuffle(arriving)
    add_file(spark, scratch, "member_accounts", accounts,
             "customer_id string, area_id string, member_id string, customer_name string, gender string")
    for i in range(0, len(arriving), 8):
        add_file(spark, scratch, "account_changes", arriving[i:i + 8], SCHEMAS["account_changes"])
        if i % 24 == 8:  # a run over what is there so far; the next one goes on after it
            scoring.gender_rescoring_stream(spark, scratch, run_dir=f"{scratch}/run", max_files=1)
    done = scoring.gender_rescoring_stream(spark, scratch, run_dir=f"{scratch}/run", max_files=1)
    assert {tuple(row) for row in done.collect()} == expected_predictions(accounts, changes)
    once = scoring.gender_rescoring_stream(spark, scratch, run_dir=f"{scratch}/once")
    assert {tuple(row) for row in once.collect()} == expected_predictions(accounts, changes)


def test_lines_upserted_over_many_batches_and_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed.add, "__defaults__", (2,))
    columns = "transaction_id string, line_num int, qty decimal(18,2), loaded_at timestamp"
    start, latest = dt.datetime(2024, 1, 1), {}
    r = random.Random(4)
    for day in r.sample(range(30), 7):
        rows = [(f"t{r.randrange(6)}", 1, Decimal(day), start + dt.timedelta(days=day)) for _ in range(3)]
        for key, _, qty, _ in rows:
            latest[key] = max(latest.get(key, qty), qty)
        add_file(spark, scratch, "retail_lines", rows, columns)
    got = upsert.retail_lines_upsert(spark, scratch, f"{scratch}/run", max_files=1).collect()
    assert {r.transaction_id: r.qty for r in got} == latest and len(got) == len(latest)
