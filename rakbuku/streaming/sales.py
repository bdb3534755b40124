"""Continuously maintained daily store sales and per-member purchase state.

Each table is kept by two streams over the arriving sales lines: one adds up
new lines, the other counts new transactions.  Reading a table sums what the
micro-batches left per key, so the result depends neither on their bounds nor
on the order in which lines arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rakbuku.functions import columns as C
from rakbuku.sources.workspace import new_run_dir
from rakbuku.streaming.lines import read_stream, run_to_end, start_fold

MONEY = "decimal(28,2)"
LINE = ["transaction_id", "line_num"]
DAY = ["store_id", "transaction_date"]


def _start(lines: DataFrame, keys: list[str], fold_lines, root: str, available_now: bool) -> list[StreamingQuery]:
    def fold_transactions(new: DataFrame) -> DataFrame:
        return new.groupBy(*keys).agg(F.count("transaction_id").alias("transactions"))

    seen = lines.select(*keys, "transaction_id")
    return [start_fold(lines, LINE, fold_lines, f"{root}/lines", f"{root}/checkpoints/lines", available_now),
            start_fold(seen, seen.columns, fold_transactions, f"{root}/transactions",
                       f"{root}/checkpoints/transactions", available_now)]


def _read(spark: SparkSession, root: str, part: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, part))


def start_daily_store_sales(lines: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep lines, transactions, net and quantity per store and day under ``root``."""
    def fold(new: DataFrame) -> DataFrame:
        return new.groupBy(*DAY).agg(F.count(F.lit(1)).alias("lines"), F.sum("net").cast(MONEY).alias("net"),
                                     F.sum("qty").cast(MONEY).alias("qty"))

    return _start(lines.select(*LINE, *DAY, "net", "qty"), DAY, fold, root, available_now)


def start_member_activity(lines: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep first and last purchase, transactions and net per member under ``root``."""
    def fold(new: DataFrame) -> DataFrame:
        return new.groupBy("member_id").agg(
            F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
            F.sum("net").cast(MONEY).alias("net"))

    members = (lines.where(C.non_blank("member_id"))
               .select(*LINE, F.trim("member_id").alias("member_id"), "transaction_date", "net"))
    return _start(members, ["member_id"], fold, root, available_now)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    sums = _read(spark, root, "lines").groupBy(*DAY).agg(
        F.sum("lines").alias("lines"), F.sum("net").cast(MONEY).alias("net"), F.sum("qty").cast(MONEY).alias("qty"))
    counts = _read(spark, root, "transactions").groupBy(*DAY).agg(F.sum("transactions").alias("transactions"))
    same_day = [sums[c].eqNullSafe(counts[c]) for c in DAY]
    return sums.join(counts, same_day).select(*(sums[c] for c in DAY), "lines", "transactions", "net", "qty")


def read_members(spark: SparkSession, root: str) -> DataFrame:
    sums = _read(spark, root, "lines").groupBy("member_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("net").cast(MONEY).alias("net"))
    counts = _read(spark, root, "transactions").groupBy("member_id").agg(F.sum("transactions").alias("transactions"))
    return sums.join(counts, "member_id").select("member_id", "first_date", "last_date", "transactions", "net")


# ---- registered queries ------------------------------------------------------

def daily_store_sales_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Daily sales per store after all lines that have arrived; a later run with the same ``run_dir`` goes on."""
    root = run_dir or new_run_dir(spark, "daily-store-sales")
    for query in start_daily_store_sales(read_stream(spark, data_dir, "retail_lines", max_files), root):
        run_to_end(query)
    return read_daily(spark, root)


def member_activity_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Purchases per member after all lines that have arrived; a later run with the same ``run_dir`` goes on."""
    root = run_dir or new_run_dir(spark, "member-activity")
    for query in start_member_activity(read_stream(spark, data_dir, "retail_lines", max_files), root):
        run_to_end(query)
    return read_members(spark, root)
