"""Contact groups, offers and repurchase chances; the rows built here are made up for the tests."""

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rakbuku.plans import contacts, recommendations, repurchase, rfm
from rakbuku.sources.tables import Tables
from tests.fixtures import make_tables


def grouped(accounts):
    """Merges groups of accounts until none share a value."""
    owner, members = {}, {a: [a] for a in accounts}
    root = {a: a for a in accounts}
    for account, (member, email, phone) in accounts.items():
        digits = re.sub("^0+", "", re.sub("^62", "", re.sub("[^0-9]", "", phone or "")))
        for key in (("m", (member or "").strip(" ")), ("e", (email or "").strip(" ").lower()), ("p", digits)):
            if key[1]:
                other = root[owner.setdefault(key, account)]
                if other != root[account]:
                    gone = root[account]
                    for a in members.pop(gone):
                        root[a] = other
                        members[other].append(a)
    out = set()
    for found in members.values():
        ids = {(accounts[a][0] or "").strip(" ") for a in found} - {""}
        out |= {(*a, *min(found), len(found), len(ids)) for a in found}
    return out


def check_groups(spark, rows):
    accounts = {(r["customer_id"], r["area_id"]): (r["member_id"], r["email"], r["phone"]) for r in rows}
    got = [tuple(r) for r in contacts.groups(make_tables(spark, member_accounts=rows).member_accounts).collect()]
    assert len(got) == len(accounts) and set(got) == grouped(accounts)


def test_contact_groups_equal_brute_force(spark):
    r = random.Random(9)
    rows = [{"customer_id": f"c{i % 250}", "area_id": r.choice(["a", "b b"]) if i < 250 else "z",
             "member_id": r.choice([None, "", f"m{r.randrange(200)}", f" m{r.randrange(200)} "]),
             "email": r.choice([None, " ", f"E{r.randrange(300)}@x"]),
             "phone": r.choice([None, "-", f"+62 0{r.randrange(300)}", f"0{r.randrange(300)}-"])} for i in range(400)]
    check_groups(spark, rows + rows[:3])


def test_a_chain_and_a_phone_of_very_many(spark):
    chain = [{"customer_id": f"c{i:03}", "area_id": "a", "member_id": f"m{i // 2}", "email": f"e{(i + 1) // 2}", "phone": None}
             for i in range(100)]
    many = [{"customer_id": f"d{i}", "area_id": "a", "member_id": None, "email": None, "phone": "0811"} for i in range(3000)]
    check_groups(spark, chain + many)


def test_contact_groups_of_the_tables(spark, data_root):
    rows = [r.asDict() for r in Tables(spark, os.path.join(data_root, "sf0.001")).member_accounts.collect()]
    check_groups(spark, rows)


def test_offers_do_not_depend_on_how_heavy_buyers_are_split(spark, monkeypatch):
    r = random.Random(3)
    pairs = {("big", f"i{i}") for i in range(60)} | {(f"m{r.randrange(30)}", f"i{r.randrange(80)}") for _ in range(200)}
    df = spark.createDataFrame(sorted(pairs), "member_id string, item_id string")
    monkeypatch.setattr(recommendations, "BLOCK", 7)
    bought = {}
    for m, i in pairs:
        bought.setdefault(m, set()).add(i)
    both = {}
    for items in bought.values():
        for a in items:
            for b in items:
                if a < b:
                    both[a, b] = both.get((a, b), 0) + 1
    assert {(r.a, r.b): r.both for r in recommendations.item_pairs(df).collect()} == both
    near = recommendations.neighbours(df, 3).collect()
    assert max(sum(r.item_id == i for r in near) for _, i in pairs) <= 3


def test_repurchase_chances(spark, data_root, scratch):
    folder, end = os.path.join(data_root, "sf0.1"), dt.date(2025, 2, 28)
    t = Tables(spark, folder)
    scores = repurchase.repurchase_scores(spark, folder, end, root=f"{scratch}/run").persist()
    base = {(r.member_id, r.recency_days, r.frequency, r.monetary) for r in rfm.base(t, end).collect()}
    assert {tuple(r)[:4] for r in scores.collect()} == base
    later = rfm.member_lines(t, end + dt.timedelta(days=1), end + dt.timedelta(days=90)).select("member_id").distinct()
    rows = scores.join(later.withColumn("label", F.lit(1.0)), "member_id", "left").na.fill(0.0, ["label"])
    found = repurchase.quality(rows).first()
    assert found.members >= 1000 and found.lift >= 1.5 and abs(found.expected - found.bought) <= 0.15
    held_out = spark.read.parquet(f"{scratch}/run/quality").first()
    assert 0 < held_out.members < found.members and held_out.lift > 1


def lines_of(members, start, days):
    return [{"transaction_id": f"{m}-{d}", "line_num": 1, "transaction_date": start + dt.timedelta(days=d), "member_id": m,
             "customer_id": m, "area_id": "a", "item_id": "i", "qty": Decimal(1), "net": Decimal(100 + d)}
            for i, m in enumerate(members) for d in range(i, days, 20 + 7 * i)]


@pytest.mark.parametrize("extra", ["later", "copies"])
def test_later_lines_and_copies_change_nothing(spark, extra):
    members, start, end = [f"m{i}" for i in range(12)], dt.date(2023, 1, 1), dt.date(2024, 6, 1)
    accounts = [{"customer_id": m, "area_id": "a", "member_id": m} for m in members]
    lines = lines_of(members, start, (end - start).days)
    more = lines_of(members, end + dt.timedelta(days=1), 100) if extra == "later" else lines[::3]
    scores = []
    for rows in (lines, lines + more):
        t = make_tables(spark, member_accounts=accounts, retail_lines=rows)
        scores.append({r.member_id: r.probability for r in repurchase.repurchase_scores(spark, t.data_dir, end).collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-6) and len(scores[0]) == 12


def test_no_members(spark):
    folder = make_tables(spark).data_dir
    for job in (repurchase.repurchase_scores, contacts.contact_groups, recommendations.member_recommendations):
        assert job(spark, folder).collect() == []
