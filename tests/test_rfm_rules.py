"""Edge cases of member scoring, built from small invented rows."""

import datetime as dt
from decimal import Decimal

import pytest

from rakbuku.operators.ranking import exact_percentiles, global_rank
from rakbuku.plans import rfm
from tests.fixtures import make_tables

END = dt.date(2025, 5, 31)


def line(member, txn, days_ago, net, qty=1, item="I1", pool="001", customer=None, line_num=1):
    return {"transaction_id": txn, "line_num": line_num, "transaction_date": END - dt.timedelta(days=days_ago),
            "member_id": member, "customer_id": customer or f"C-{member}", "area_id": "nsa", "item_id": item,
            "qty": Decimal(qty), "net": Decimal(net), "store_id": "S1", "sales_pool": pool,
            "loaded_at": dt.datetime(2025, 6, 1)}


def account(member, email=None, customer=None):
    return {"customer_id": customer or f"C-{member}", "area_id": "nsa", "member_id": member,
            "email": email, "cust_group": "Retail"}


@pytest.fixture(scope="module")
def scored(spark):
    lines, accounts = [], []
    # recency edges: one purchase each, a days_ago
    for d in (89, 90, 180, 181, 364, 365):
        m = f"R{d}"
        lines.append(line(m, f"T{m}", d, 100))
        accounts.append(account(m))
    # frequency edges: n transactions yesterday-ish
    for n in (2, 3, 5, 6):
        m = f"F{n}"
        lines += [line(m, f"T{m}-{i}", 10, 100) for i in range(n)]
        accounts.append(account(m))
    # monetary edges
    for v in (199999, 200000, 500000, 500001):
        m = f"M{v}"
        lines.append(line(m, f"T{m}", 10, v))
        accounts.append(account(m))
    # trader: qty 60 vs 61 with visits/qty just under and at 0.12
    lines += [line("Q60", f"TQ60-{i}", 5, 1000, qty=10 if i < 6 else 0) for i in range(7)]
    lines += [line("Q61", f"TQ61-{i}", 5, 1000, qty=61 if i == 0 else 0) for i in range(7)]      # 7/61 = 0.1148
    lines += [line("Q61B", f"TQ61B-{i}", 5, 1000, qty=60 if i == 0 else 0) for i in range(8)]    # 8/60 no: qty 60
    lines += [line("Q100", f"TQ100-{i}", 5, 1000, qty=100 if i == 0 else 0) for i in range(12)]  # 12/100 = 0.12
    lines += [line("Q0", "TQ0", 5, 1000, qty=0)]
    accounts += [account(m) for m in ("Q60", "Q61", "Q61B", "Q100", "Q0")]
    # partners: blank email on both sides is no match; repeated partner email gives one row
    lines += [line("P1", "TP1", 5, 100), line("B1", "TB1", 5, 100)]
    accounts += [account("P1", email=" Partner@Shop.test "), account("B1", email="")]
    partners = [{"partner_name": "A", "email": "partner@shop.test"}, {"partner_name": "B", "email": "PARTNER@shop.test"},
                {"partner_name": "C", "email": ""}, {"partner_name": "D", "email": None}]
    # re-sent line counted once
    lines += [line("D1", "TD1", 5, 150000), line("D1", "TD1", 5, 150000)]
    accounts.append(account("D1"))
    t = make_tables(spark, retail_lines=lines, member_accounts=accounts, partner_list=partners)
    rows = rfm.segments(t, end_date=END).collect()
    return {r["member_id"]: r for r in rows}


def test_recency_cut_offs(scored):
    assert [scored[f"R{d}"]["r_score"] for d in (89, 90, 180, 181)] == [3, 2, 2, 1]
    assert scored["R364"]["status"] != "Inactive" and scored["R365"]["status"] == "Inactive"


def test_frequency_and_monetary_cut_offs(scored):
    assert [scored[f"F{n}"]["f_score"] for n in (2, 3, 5, 6)] == [1, 2, 2, 3]
    assert [scored[f"M{v}"]["m_score"] for v in (199999, 200000, 500000, 500001)] == [1, 2, 2, 3]


def test_trader_rule(scored):
    assert scored["Q61"]["status"] == "Trader"          # qty 61, 7 visits / 61 < 0.12
    assert scored["Q60"]["status"] != "Trader"          # qty 60 is not above 60
    assert scored["Q61B"]["status"] != "Trader"
    assert scored["Q100"]["status"] != "Trader"         # 12 / 100 is not below 0.12
    assert scored["Q0"]["status"] != "Trader"           # qty 0 raises nothing


def test_partner_flag(scored):
    assert scored["P1"]["is_partner"] == 1 and scored["P1"]["status"] == "Trader"
    assert scored["B1"]["is_partner"] == 0
    assert list(scored).count("P1") == 1


def test_resent_line_counts_once(scored):
    assert scored["D1"]["monetary"] == 150000 and scored["D1"]["frequency"] == 1


def test_statuses_partition_members(scored):
    assert {r["status"] for r in scored.values()} <= {"Trader", "Inactive", "High attention",
                                                      "Hero Customer", "Mid attention"}


def test_percentile_orders(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 5, 9, 11)], "x int")
    got = exact_percentiles(df, "x", [1 - 0.3333, 0.3333])
    assert got[1 - 0.3333] == pytest.approx(7.6672, abs=1e-9)   # 0.3333 of the descending order
    assert got[0.3333] == pytest.approx(2.9996, abs=1e-9)


def test_global_rank_is_consecutive(spark):
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS g").repartition(13)
    from pyspark.sql import functions as F
    ranked = global_rank(df, [F.col("g").desc(), F.col("id")], "r").collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 5001))
    by_rank = sorted(ranked, key=lambda r: r["r"])
    assert [(r["g"], r["id"]) for r in by_rank] == sorted(((r["g"], r["id"]) for r in ranked),
                                                          key=lambda x: (-x[0], x[1]))


def test_members_count_once_for_the_store_of_their_first_signup(spark):
    # Members and sign-ups are made up for the test.
    scored = spark.createDataFrame([("2024-06-30", "a", "Gold"), ("2024-07-31", "a", "Silver"), ("2024-06-30", "b", "Gold"),
                                    ("2024-06-30", "c", "Gold"), ("2024-06-30", "d", "Gold")],
                                   "period string, member_id string, status string")
    signups = spark.createDataFrame([(" a", "s2 ", "2024-01-02"), ("a", "s1", "2024-01-03"), ("a", " ", "2024-01-01"),
                                     ("a", "s0", None), ("b", "s3", "2024-01-01"), ("b", "s2", "2024-01-01"),
                                     ("b", "s2", "2024-01-01"), ("c", None, "2024-01-01"), (None, "s2", "2024-01-01")],
                                    "member_id string, referral_from string, signup_date string")
    found = {tuple(r) for r in rfm.status_by_store(scored, signups).collect()}
    assert found == {("2024-06-30", "s2", "Gold", 2), ("2024-07-31", "s2", "Silver", 1)}
