"""Monthly member churn per acquiring store.

A referred member is active for its acquiring store in a month when it has a
qualifying POS purchase at that store.  Opening members of a month are the
previous month's closing members of the same store (a window partitioned by
store, so one store never reads another's figures).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.plans.pos import POSTED, SALE_TYPES, VALID_LINE
from rakbuku.plans.rfm import DEFAULT_AS_OF, partner_members
from rakbuku.sources.tables import Tables

PARTNERLESS_START, PARTNERLESS_NEW_START, PARTNERLESS_FIRST_MONTH = "2022-12-01", "2023-05-01", "2023-06"
START = "2023-01-01"
END = "2025-05-31"


def qualifying_lines(t: Tables, start_date=None, end_date=None) -> DataFrame:
    """Valid receipt lines of referred members bought at their acquiring store."""
    h = t.pos_header.where(F.col("type").isin(*SALE_TYPES) & F.col("entry_status").isin(*POSTED)
                           & F.col("cust_account").isNotNull())
    if start_date is not None:
        h = h.where(F.col("trans_date") >= C.lit_date(start_date))
    if end_date is not None:
        h = h.where(F.col("trans_date") <= C.lit_date(end_date))
    h = h.select("transaction_id", "area_id", "store_id", "cust_account", "comment",
                 F.col("trans_date").alias("h_date"))
    ln = (t.pos_line.where(F.col("transaction_status").isin(*VALID_LINE) & C.non_blank("receipt_id"))
          .select("transaction_id", F.col("trans_date").alias("l_date")))
    acc = (t.member_accounts.dropDuplicates(["customer_id", "area_id"])
           .select(F.col("customer_id").alias("cust_account"), "area_id",
                   C.blank_to_null("member_id").alias("member_id")))
    stores = t.outlets.select("store_id", "store_name")
    referred = (t.member_signups.where(C.non_blank("member_id") & C.non_blank("referral_from"))
                .select(F.trim("member_id").alias("member_id"),
                        F.trim("referral_from").alias("store_id")).distinct())
    return (h.join(acc, ["cust_account", "area_id"])
            .where(F.lower(F.col("comment")).startswith("v") | F.col("member_id").isNotNull())
            .join(referred, ["member_id", "store_id"], "left_semi")
            .join(stores, "store_id")
            .join(ln, "transaction_id"))


def active_members(t: Tables, start_date=START, end_date=END, without: DataFrame | None = None) -> DataFrame:
    """``without`` lists members to leave out."""
    q = qualifying_lines(t, start_date, end_date)
    if without is not None:
        q = q.join(without, "member_id", "left_anti")
    return (q.select(C.month_key("h_date").alias("month"), "store_id", "store_name",
                     F.col("cust_account").alias("customer_id")).distinct()
            .groupBy("month", "store_id", "store_name")
            .agg(F.count(F.lit(1)).alias("active_members")))


def new_members(t: Tables, new_start=START, new_end=END, without: DataFrame | None = None) -> DataFrame:
    """``without`` lists members to leave out."""
    q = qualifying_lines(t)
    if without is not None:
        q = q.join(without, "member_id", "left_anti")
    first = (q.groupBy("member_id", "store_id", "store_name")
             .agg(F.min(F.least("h_date", "l_date")).alias("first_date"))
             .where(F.col("first_date").between(C.lit_date(new_start), C.lit_date(new_end))))
    return (first.groupBy(C.month_key("first_date").alias("month"), "store_id", "store_name")
            .agg(F.count_distinct("member_id").alias("new_members")))


def churn(t: Tables, start_date=START, end_date=END, new_start=START, new_end=END) -> DataFrame:
    return combine(active_members(t, start_date, end_date), new_members(t, new_start, new_end))


def closed_months(t: Tables, as_of=DEFAULT_AS_OF, start_date=PARTNERLESS_START, new_start=PARTNERLESS_NEW_START,
                  first_month: str = PARTNERLESS_FIRST_MONTH) -> DataFrame:
    """Churn without registered partners, up to the last month that was over at ``as_of``.

    Months before ``first_month`` only supply the opening of the next one.
    """
    end, partners = C.as_date(as_of).replace(day=1) - dt.timedelta(days=1), partner_members(t)
    table = combine(active_members(t, start_date, end, partners), new_members(t, new_start, end, partners))
    return table.where(F.concat_ws("-", "year", "month_number") >= first_month)


def combine(active: DataFrame, new: DataFrame) -> DataFrame:
    """Churn table from monthly active (closing) and new members per store."""
    a = active.withColumnRenamed("store_name", "a_name")
    n = new.withColumnRenamed("store_name", "n_name")
    m = (a.join(n, ["month", "store_id"], "full")
         .select("month", "store_id", F.coalesce("a_name", "n_name").alias("store_name"),
                 F.coalesce("active_members", F.lit(0)).alias("closing"),
                 F.coalesce("new_members", F.lit(0)).alias("new")))
    w = Window.partitionBy("store_id").orderBy("month")
    m = (m.withColumn("opening", F.lag("closing").over(w))
         .withColumn("stopped", F.col("opening") + F.col("new") - F.col("closing")))
    # rate = stopped * 100 / ((opening + closing) / 2), rounded half away from zero
    # to 2 decimals with integer arithmetic, so no intermediate rounding.
    hundredths = F.expr(
        "(abs(stopped) * 40000 + (opening + closing)) div (2 * (opening + closing))")
    rate = (F.signum("stopped").cast("bigint") * hundredths).cast("decimal(38,0)") / 100
    churn_rate = (F.when(F.col("opening").isNull(), F.lit(None))
                  .when(F.col("opening") == 0, F.lit(0))
                  .otherwise(rate.try_cast("decimal(5,2)")))
    return m.select("store_id", "store_name", F.substring("month", 1, 4).alias("year"),
                    F.substring("month", 6, 2).alias("month_number"),
                    F.col("opening").cast("bigint").alias("opening"),
                    F.col("closing").cast("bigint").alias("closing"),
                    F.col("new").cast("bigint").alias("new"),
                    F.col("stopped").cast("bigint").alias("stopped"),
                    churn_rate.cast("decimal(5,2)").alias("churn_rate"))


def active_members_approx_counts(t: Tables, start_date=START, end_date=END, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct members per (month, store): one map-side-combined aggregate."""
    h = (t.pos_header.where(F.col("type").isin(*SALE_TYPES) & F.col("entry_status").isin(*POSTED)
                            & F.col("trans_date").between(C.lit_date(start_date), C.lit_date(end_date)))
         .select(F.col("cust_account").alias("customer_id"), "area_id", "store_id", "trans_date"))
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .select("customer_id", "area_id", F.trim("member_id").alias("member_id"))
           .dropDuplicates(["customer_id", "area_id"]))
    return (h.join(acc, ["customer_id", "area_id"])
            .groupBy(C.month_key("trans_date").alias("month"), "store_id")
            .agg(F.approx_count_distinct("member_id", rsd).alias("approx_members")))


def write_churn_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("store_id").parquet(path)


# ---- registered queries ------------------------------------------------------

def active_members_by_store_month(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return active_members(Tables(spark, data_dir), start_date, end_date)


def new_members_by_store_month(spark: SparkSession, data_dir: str, new_start=START, new_end=END) -> DataFrame:
    return new_members(Tables(spark, data_dir), new_start, new_end)


def monthly_churn(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                  new_start=START, new_end=END) -> DataFrame:
    return churn(Tables(spark, data_dir), start_date, end_date, new_start, new_end)


def monthly_churn_no_partners(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start_date=PARTNERLESS_START,
                              new_start=PARTNERLESS_NEW_START, first_month: str = PARTNERLESS_FIRST_MONTH) -> DataFrame:
    return closed_months(Tables(spark, data_dir), as_of, start_date, new_start, first_month)


def active_members_approx(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return active_members_approx_counts(Tables(spark, data_dir), start_date, end_date)
