"""Calendar month offsets, timestamp range ends and the churn table rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.plans import churn, cohort
from tests.fixtures import make_tables


def test_month_offset_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31), dt.date(2025, 1, 1)),
                                (dt.date(2024, 1, 1), dt.date(2024, 1, 31))], "a date, b date")
    assert [r[0] for r in df.select(C.month_offset("a", "b")).collect()] == [1, 0]


def test_cohort_end_is_midnight_of_last_day(spark):
    header = [{"transaction_id": f"H{i}", "area_id": "nsa", "trans_date": d.date(), "trans_time": 0,
               "created_at": d, "cust_account": "C1", "store_id": "S1", "type": 2, "entry_status": 0}
              for i, d in enumerate([dt.datetime(2024, 12, 31, 10), dt.datetime(2025, 1, 1, 0),
                                     dt.datetime(2025, 1, 31, 12)])]
    acc = [{"customer_id": "C1", "area_id": "nsa", "member_id": "M1", "cust_group": "Retail"}]
    t = make_tables(spark, pos_header=header, member_accounts=acc)
    rows = cohort.retention(t, "2024-12-01", "2025-01-31").collect()
    got = {(r["cohort_month"], r["month_offset"]): r["active_users"] for r in rows}
    # noon on the last day is outside [start 00:00, end 00:00]; 31 Dec -> 1 Jan is offset 1
    assert got == {(dt.date(2024, 12, 1), 0): 1, (dt.date(2024, 12, 1), 1): 1}
    assert rows[0]["cohort_label"] == "December 2024"


def test_churn_rules(spark):
    active = spark.createDataFrame(
        [("2024-01", "S1", "One", 10), ("2024-02", "S1", "One", 8), ("2024-03", "S1", "One", 0),
         ("2024-01", "S2", "Two", 0), ("2024-02", "S2", "Two", 0), ("2024-04", "S3", "Three", 0)],
        "month string, store_id string, store_name string, active_members long")
    new = spark.createDataFrame(
        [("2024-02", "S1", "One", 3), ("2024-05", "S3", "Three", 30)],
        "month string, store_id string, store_name string, new_members long")
    rows = {(r["store_id"], r["month_number"]): r for r in churn.combine(active, new).collect()}
    assert rows[("S1", "01")]["opening"] is None and rows[("S1", "01")]["churn_rate"] is None
    feb = rows[("S1", "02")]
    assert (feb["opening"], feb["closing"], feb["new"], feb["stopped"]) == (10, 8, 3, 5)
    assert feb["churn_rate"] == Decimal("55.56")               # 5 * 100 / 9, half away from zero
    assert rows[("S1", "03")]["churn_rate"] == Decimal("200.00")
    assert rows[("S2", "01")]["opening"] is None               # never the previous store's figures
    assert rows[("S2", "02")]["churn_rate"] == Decimal("0.00")  # opening 0 gives 0
    may = rows[("S3", "05")]                                     # new-only month: closing 0, not null
    assert (may["closing"], may["new"], may["store_name"]) == (0, 30, "Three")
    assert may["churn_rate"] == Decimal("0.00")


def test_churn_rate_overflow_is_null(spark):
    active = spark.createDataFrame([("2024-01", "S1", "One", 1), ("2024-02", "S1", "One", 0)],
                                   "month string, store_id string, store_name string, active_members long")
    new = spark.createDataFrame([("2024-02", "S1", "One", 20)],
                                "month string, store_id string, store_name string, new_members long")
    rows = {r["month_number"]: r for r in churn.combine(active, new).collect()}
    assert rows["02"]["stopped"] == 21 and rows["02"]["churn_rate"] is None   # 4200 does not fit (5,2)
