"""Point-of-sale receipts: valid sales lines, receipt totals and product quantities.

A valid sale is a posted receipt (type 2 sale or 19 order pick-up, entry
status 0 or 2) whose lines are in status 0 or 2.  Lines store sales as
negative amounts; these jobs flip the sign so sales are positive.  Small
dimensions (outlets, catalog) are joined by key and left to adaptive query
execution to broadcast when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.sources.tables import Tables

SALE_TYPES = (2, 19)
POSTED = (0, 2)
VALID_LINE = (0, 2)

FIRST_DAY = "2022-12-01"
LAST_DAY = "2025-05-31"
MONEY = "decimal(28,2)"


def valid_headers(t: Tables, start_date=None, end_date=None) -> DataFrame:
    h = t.pos_header.where(F.col("type").isin(*SALE_TYPES) & F.col("entry_status").isin(*POSTED))
    if start_date is not None:
        h = h.where(F.col("trans_date") >= C.lit_date(start_date))
    if end_date is not None:
        h = h.where(F.col("trans_date") <= C.lit_date(end_date))
    return h


def valid_lines(t: Tables) -> DataFrame:
    """Distinct valid lines (re-sent copies once; copies share transaction and line number)."""
    return (t.pos_line.where(F.col("transaction_status").isin(*VALID_LINE))
            .dropDuplicates(["transaction_id", "line_num"]))


def accounts(t: Tables) -> DataFrame:
    """One row per (customer_id, area_id); repeated account rows are copies."""
    return t.member_accounts.dropDuplicates(["customer_id", "area_id"])


def sales_lines(t: Tables, start_date, end_date, store_ids: Sequence[str] | None = None) -> DataFrame:
    """Valid sale lines joined to their header, sign flipped so sales are positive.

    Only lines of the chosen receipts are looked at for copies, on the partitioning that the join left.
    """
    h = valid_headers(t, start_date, end_date).select(
        "transaction_id", "area_id", F.col("trans_date").alias("h_date"), "trans_time",
        F.col("store_id").alias("h_store"), "cust_account", "description", "comment")
    if store_ids is not None:
        h = h.where(F.col("h_store").isin(*store_ids))
    ln = t.pos_line.where(F.col("transaction_status").isin(*VALID_LINE)).select(
        "transaction_id", "area_id", "line_num", "item_id",
        (-F.col("qty")).alias("qty"), (-F.col("net_amount")).alias("net_amount"),
        F.col("trans_date").alias("l_date"), F.col("receipt_id").alias("l_receipt"))
    return ln.join(h, ["transaction_id", "area_id"]).dropDuplicates(["transaction_id", "area_id", "line_num"])


def detail(t: Tables, start_date=FIRST_DAY, end_date=LAST_DAY, store_ids=None) -> DataFrame:
    lines = sales_lines(t, start_date, end_date, store_ids)
    cat = t.catalog.select("item_id", "area_id", "item_desc", "dept_name").dropDuplicates(["item_id", "area_id"])
    out = t.outlets.select(F.col("store_id").alias("h_store"), "store_name", "region_name")
    acc = accounts(t).select(F.col("customer_id").alias("cust_account"), "area_id", "member_id")
    d = (lines.join(cat, ["item_id", "area_id"], "left")
         .join(out, "h_store", "left")
         .join(acc, ["cust_account", "area_id"], "left"))
    return d.select("transaction_id", "line_num", F.col("h_date").alias("trans_date"),
                    C.seconds_to_clock("trans_time").alias("trans_time"),
                    F.col("h_store").alias("store_id"), "store_name", "region_name", "item_id",
                    "item_desc", "dept_name", F.col("qty").cast("decimal(18,2)").alias("qty"),
                    F.col("net_amount").cast("decimal(18,2)").alias("net_amount"), "member_id")


def receipt_totals(t: Tables, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    h = (valid_headers(t, start_date, end_date).where(C.non_blank("receipt_id"))
         .select("transaction_id", "area_id", "store_id", "trans_date", "created_at", "cust_account"))
    ln = (valid_lines(t).groupBy("transaction_id")
          .agg(F.count(F.lit(1)).alias("items"), (-F.sum("qty")).cast(MONEY).alias("qty"),
               (-F.sum("net_amount")).cast(MONEY).alias("amount")))
    acc = accounts(t).select(F.col("customer_id").alias("cust_account"), "area_id",
                             C.blank_to_null("member_id").alias("member_id"))
    return (h.join(ln, "transaction_id").join(acc, ["cust_account", "area_id"], "left")
            .select("transaction_id", "store_id", "trans_date", "created_at", "member_id",
                    "items", "qty", "amount"))


def store_lines(t: Tables, start_date, end_date, store_name_pattern: str) -> DataFrame:
    """Valid sale lines at stores whose name contains the pattern (case-insensitive)."""
    stores = (t.outlets.where(F.lower("store_name").contains(store_name_pattern.lower()))
              .select(F.col("store_id").alias("h_store")))
    return sales_lines(t, start_date, end_date).join(stores, "h_store", "left_semi")


def item_totals(t: Tables, start_date=FIRST_DAY, end_date=LAST_DAY, store_name_pattern: str = "") -> DataFrame:
    lines = store_lines(t, start_date, end_date, store_name_pattern)
    agg = (lines.groupBy("item_id", "area_id")
           .agg(F.sum("qty").cast(MONEY).alias("qty"), F.count(F.lit(1)).alias("lines"),
                F.sum("net_amount").cast(MONEY).alias("amount")))
    cat = t.catalog.select("item_id", "area_id", "item_desc").dropDuplicates(["item_id", "area_id"])
    return (agg.join(cat, ["item_id", "area_id"], "left")
            .select("item_id", "area_id", "item_desc", "qty", "lines", "amount")
            .orderBy(F.col("qty").desc(), "item_id", "area_id"))


# ---- registered queries ------------------------------------------------------

def pos_detail(spark: SparkSession, data_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY,
               store_ids=None) -> DataFrame:
    return detail(Tables(spark, data_dir), start_date, end_date, store_ids)


def pos_receipt_totals(spark: SparkSession, data_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY) -> DataFrame:
    return receipt_totals(Tables(spark, data_dir), start_date, end_date)


def item_quantity(spark: SparkSession, data_dir: str, start_date=FIRST_DAY, end_date=LAST_DAY,
                  store_name_pattern: str = "") -> DataFrame:
    return item_totals(Tables(spark, data_dir), start_date, end_date, store_name_pattern)
