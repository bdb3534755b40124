"""Sales-line extracts and monthly store sales over the flat sales lines.

Re-sent copies of a line share (transaction_id, line_num), so deduplication
keys on those two columns and shuffles only the columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.sources.tables import Tables

MONEY = "decimal(28,2)"
DETAIL_START = "2023-01-01"
START = "2022-12-01"
END = "2025-05-31"


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["transaction_id", "line_num"])


def detail(t: Tables, start_date=DETAIL_START) -> DataFrame:
    lines = distinct_lines(t.retail_lines.where(
        (F.col("transaction_date") >= C.lit_date(start_date)) & C.non_blank("member_id")))
    cat = t.catalog.select("item_id", "area_id", "item_desc", "dept_name").dropDuplicates(["item_id", "area_id"])
    d = lines.join(cat, ["item_id", "area_id"], "left")
    unit = F.when(F.col("qty") != 0, F.col("net") / F.col("qty")).cast("decimal(38,6)")
    return d.select("transaction_id", "line_num", "transaction_date", F.trim("member_id").alias("member_id"),
                    "item_id", "item_desc", "dept_name", "qty", "net", "discount", "promo_name",
                    "store_id", unit.alias("unit_price"))


def store_months(t: Tables, start_date=START, end_date=END) -> DataFrame:
    lines = (t.retail_lines.where(F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date)))
             .select("transaction_id", "line_num", "store_id", "transaction_date", "net", "member_id")
             .repartition("transaction_id"))
    lines = distinct_lines(lines)
    per_txn = (lines.groupBy("store_id", C.month_start("transaction_date").alias("month"), "transaction_id")
               .agg(F.sum("net").alias("net"), F.max(C.non_blank("member_id").cast("int")).alias("member")))
    agg = (per_txn.groupBy("store_id", "month")
           .agg(F.sum("net").cast(MONEY).alias("net"), F.count(F.lit(1)).alias("transactions"),
                F.sum("member").alias("member_transactions")))
    regions = t.outlets.select("store_id", "region_name")
    return (agg.join(regions, "store_id", "left")
            .withColumn("member_share", F.col("member_transactions") / F.col("transactions"))
            .select("store_id", "month", "region_name", "net", "transactions",
                    F.col("member_transactions").cast("bigint").alias("member_transactions"), "member_share"))


def transaction_detail(spark: SparkSession, data_dir: str, start_date=DETAIL_START) -> DataFrame:
    return detail(Tables(spark, data_dir), start_date)


def store_month_sales(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return store_months(Tables(spark, data_dir), start_date, end_date)
