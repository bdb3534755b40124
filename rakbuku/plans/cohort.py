"""Monthly acquisition cohorts of member customers and their retention.

Activity is reduced to distinct (customer, month) rows before any window or
join, so the work per customer is bounded by the number of months (times
stores or store kinds for the split variants) however many receipts the
customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.sources.tables import Tables

START = "2022-12-01"
END = "2025-05-31"


def activity(t: Tables, start_date=START, end_date=END) -> DataFrame:
    """Member receipts with created_at in [start 00:00, end 00:00] (timestamps as written)."""
    lo = C.lit_date(start_date).cast("timestamp")
    hi = C.lit_date(end_date).cast("timestamp")
    h = (t.pos_header.where(F.col("created_at").between(lo, hi))
         .select(F.coalesce("cust_account", "description").alias("customer_id"), "area_id",
                 "store_id", F.to_date("created_at").alias("activity_date")))
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .select("customer_id", "area_id").distinct())
    return h.join(acc, ["customer_id", "area_id"], "left_semi")


def retention(t: Tables, start_date=START, end_date=END) -> DataFrame:
    months = (activity(t, start_date, end_date)
              .select("customer_id", C.month_start("activity_date").alias("month")).distinct())
    w = Window.partitionBy("customer_id")
    cohorts = (months.withColumn("cohort_month", F.min("month").over(w))
               .withColumn("month_offset", C.month_offset("cohort_month", "month")))
    return (cohorts.groupBy("cohort_month", "month_offset")
            .agg(F.count(F.lit(1)).alias("active_users"))
            .withColumn("cohort_label", F.date_format("cohort_month", "MMMM yyyy"))
            .select("cohort_month", "cohort_label", "month_offset", "active_users"))


def retention_rate(t: Tables, start_date=START, end_date=END) -> DataFrame:
    r = retention(t, start_date, end_date)
    size = (r.where(F.col("month_offset") == 0)
            .select("cohort_month", F.col("active_users").alias("cohort_size")))
    return (r.join(size, "cohort_month", "left")
            .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
            .select("cohort_month", "month_offset", "active_users", "cohort_size", "retention"))


def split_retention(t: Tables, key: str, start_date=START, end_date=END) -> DataFrame:
    """Cohorts per (customer, key) where key is a store attribute; any later activity counts."""
    stores = t.outlets.select("store_id", "area", F.trim("store_name").alias("store_name"))
    act = (activity(t, start_date, end_date).join(stores, "store_id")
           .select("customer_id", key, C.month_start("activity_date").alias("month")))
    cohorts = act.groupBy("customer_id", key).agg(F.min("month").alias("cohort_month"))
    months = act.select("customer_id", "month").distinct()
    joined = (cohorts.join(months, "customer_id")
              .where(F.col("month") >= F.col("cohort_month"))
              .withColumn("month_offset", C.month_offset("cohort_month", "month")))
    return (joined.groupBy(key, "cohort_month", "month_offset")
            .agg(F.count_distinct("customer_id").alias("active_users")))


def by_area(t: Tables, start_date=START, end_date=END) -> DataFrame:
    return split_retention(t, "area", start_date, end_date).select(
        "area", "cohort_month", "month_offset", "active_users")


def by_store(t: Tables, start_date=START, end_date=END) -> DataFrame:
    r = split_retention(t, "store_id", start_date, end_date)
    names = t.outlets.select("store_id", F.trim("store_name").alias("store_name"))
    return r.join(names, "store_id", "left").select(
        "store_id", "store_name", "cohort_month", "month_offset", "active_users")


def write_cohort_table(df: DataFrame, path: str) -> None:
    """Cohort table (label, offset, active users) as parquet."""
    (df.select("cohort_label", "cohort_month", "month_offset", "active_users")
     .write.mode("overwrite").parquet(path))


# ---- registered queries ------------------------------------------------------

def cohort_retention(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return retention(Tables(spark, data_dir), start_date, end_date)


def cohort_retention_rate(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return retention_rate(Tables(spark, data_dir), start_date, end_date)


def cohort_by_area(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return by_area(Tables(spark, data_dir), start_date, end_date)


def cohort_by_store(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return by_store(Tables(spark, data_dir), start_date, end_date)
