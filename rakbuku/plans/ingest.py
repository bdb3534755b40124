"""Ingest of raw sales-line files: declared schema, validation, quarantine,
deduplication and a clean table partitioned by transaction month.

Publishing overwrites only the months present in the input (dynamic
partition overwrite), so rerunning the same input leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.spread import spread, tasks_for
from rakbuku.sources.tables import SCHEMAS, Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir, path_exists

REQUIRED = ("transaction_id", "transaction_date", "customer_id", "area_id", "item_id", "qty", "net")
COLUMNS = [f.name for f in SCHEMAS["retail_lines"].fields]


def bad_reason(df: DataFrame) -> F.Column:
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing {c}")) if reason is None else reason.when(cond, F.lit(f"missing {c}"))
    return reason.when(F.col("transaction_date") > F.to_date("loaded_at"), F.lit("dated after load"))


def split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean distinct rows with normalised member and channel, bad rows with a reason)."""
    marked = raw.withColumn("_reason", bad_reason(raw))
    bad = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    good = marked.where(F.col("_reason").isNull()).drop("_reason")
    good = (spread(good, tasks_for(raw.count()), "transaction_id", "line_num").distinct()
            .withColumn("member_id", C.blank_to_null("member_id"))
            .withColumn("sales_pool", C.pool_or_retail()))
    return good.select(*COLUMNS), bad


def publish(raw: DataFrame, table: str, quarantine: str) -> dict[str, int]:
    """Write clean lines by month and bad rows with reasons; return the counts."""
    ensure_checkpoint_dir(raw.sparkSession)
    good, bad = split(raw)
    lines = good.withColumn("month", F.date_format("transaction_date", "yyyy-MM"))
    if path_exists(raw.sparkSession, table):  # keep what earlier files brought for the same months
        before = raw.sparkSession.read.schema(lines.schema).parquet(table)
        before = before.join(lines.select("month").distinct(), "month", "left_semi")
        lines = lines.unionByName(before).distinct()
    # Written out before the months are replaced, as it is read from them.
    (lines.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(table))
    # Rows of earlier files stay, and rows that are there already don't come twice.
    known = raw.sparkSession.read.schema(bad.schema).parquet(quarantine) if path_exists(raw.sparkSession, quarantine) else None
    (bad.subtract(known).checkpoint() if known else bad.distinct()).write.mode("append").parquet(quarantine)
    counts = raw.agg(F.count(F.lit(1)).alias("read")).first()["read"]
    n_bad = bad.count()
    n_clean = good.count()
    return {"read": counts, "clean": n_clean, "quarantined": n_bad, "duplicate": counts - n_bad - n_clean}


def ingest_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(Tables(spark, data_dir).retail_lines)[0]
