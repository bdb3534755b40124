"""Ranking operators that stay distributed.

``global_rank`` numbers rows 1..n in a total order without pulling every row
into one partition (which a window with no PARTITION BY would do): rows are
range-partitioned, sorted and written to the checkpoint folder once, each
partition is counted, and the per-partition offsets (one small row per
partition) are joined back.  Counting and numbering read the same written rows,
as a second sort may cut the partitions elsewhere.

``top_ties`` keeps, per group, every row that shares the best value: a
rank()=1 window on a pre-aggregated frame.

``exact_percentiles`` returns exact continuous percentiles (linear
interpolation at position p*(n-1)) by picking the neighbouring order
statistics out of a globally ranked column; no group of values is ever held
by one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rakbuku.sources.workspace import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint())
    counts = (sorted_df.groupBy("_pid")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
              .collect())
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_first"]))
        running += row["_n"]
    off = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    return (sorted_df.join(F.broadcast(off), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_mid", "_offset", "_first"))


def top_ties(df: DataFrame, group: Sequence[str], score: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` whose ``score`` order puts them first within ``group`` (ties kept)."""
    w = Window.partitionBy(*group).orderBy(*score)
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def top_one(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first in ``order`` (give a full tie-break)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def exact_percentiles(df: DataFrame, column: str, fractions: Sequence[float]) -> dict[float, float | None]:
    """Exact ascending continuous percentiles of a numeric column (nulls ignored)."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return {p: None for p in fractions}
    wanted = {}
    for p in fractions:
        pos = p * (n - 1)
        lo = math.floor(pos)
        wanted[p] = (lo, min(lo + 1, n - 1), pos - lo)
    ranks = sorted({r + 1 for lo, hi, _ in wanted.values() for r in (lo, hi)})
    ranked = global_rank(values, [F.col("v")], "_rank")
    picked = {r["_rank"]: r["v"] for r in ranked.where(F.col("_rank").isin(ranks)).collect()}
    out = {}
    for p, (lo, hi, frac) in wanted.items():
        a, b = picked[lo + 1], picked[hi + 1]
        out[p] = a + (b - a) * frac
    return out
