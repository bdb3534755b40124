"""Keyed upsert of arriving sales lines: the latest load of every line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rakbuku.sources.workspace import new_run_dir
from rakbuku.streaming import keyed
from rakbuku.streaming.lines import read_stream, run_to_end

KEY = ("transaction_id", "line_num")
VERSION = ("loaded_at",)
COLUMNS = ("transaction_id", "line_num", "transaction_date", "member_id", "item_id", "qty", "net", "store_id",
           "loaded_at")


def start_upsert(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    return keyed.start(lines.select(*COLUMNS), lambda batch: batch, table, checkpoint, KEY, VERSION, available_now)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read(spark, table, KEY, VERSION).select(*COLUMNS)


def retail_lines_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "retail-lines-upsert")
    run_to_end(start_upsert(read_stream(spark, data_dir, "retail_lines", max_files), f"{run}/table", f"{run}/checkpoint"))
    return read_table(spark, f"{run}/table")
