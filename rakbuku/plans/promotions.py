"""What promotions changed in their buyers' later spending.

Buyers of a promotion are compared with members who bought in the same period
without any promotion and had the same recency, frequency and monetary scores
before it.  Members are reduced to one row per score group and promotion
before anything is compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.plans import rfm
from rakbuku.plans.sales import distinct_lines
from rakbuku.sources.tables import Tables

START, END, HORIZON_DAYS = "2024-12-01", "2025-02-28", 90


def buyers(t: Tables, start: dt.date, end: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Members with purchases in the period: their ``promotions`` in it and ``later``, what they spent after it."""
    date, until = F.col("transaction_date"), end + dt.timedelta(days=horizon_days)
    lines = distinct_lines(
        t.retail_lines.where(date.between(C.lit_date(start), C.lit_date(until)) & C.non_blank("member_id"))
        .select("transaction_id", "line_num", "transaction_date", C.trimmed("member_id").alias("member_id"),
                "qty", "net", C.blank_to_null("promo_name").alias("promo_name")))
    bought = (date <= C.lit_date(end)) & (F.col("qty") > 0)
    return (lines.groupBy("member_id")
            .agg(F.max(bought).alias("bought"), F.collect_set(F.when(bought, F.col("promo_name"))).alias("promotions"),
                 F.coalesce(F.sum(F.when(date > C.lit_date(end), F.col("net"))), F.lit(0)).alias("later"))
            .where("bought").drop("bought"))


def uplift(t: Tables, start_date=START, end_date=END, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Later spending of each promotion's buyers beside that of members alike; traders are left out."""
    start, end = C.as_date(start_date), C.as_date(end_date)
    before = rfm.segments(t, start - dt.timedelta(days=1)).select(
        "member_id", "status", F.concat("r_score", "f_score", "m_score").alias("scores"))
    groups = (buyers(t, start, end, horizon_days).join(before, "member_id", "left")
              .where(F.coalesce("status", F.lit("")) != C.TRADER)
              .select(F.coalesce("scores", F.lit("none")).alias("scores"), "later",
                      F.explode_outer("promotions").alias("promo_name"))  # null: bought without a promotion
              .groupBy("scores", "promo_name").agg(F.count(F.lit(1)).alias("n"), F.sum("later").cast("double").alias("later")))
    control = F.max(F.when(F.col("promo_name").isNull(), F.col("later") / F.col("n"))).over(Window.partitionBy("scores"))
    alike = F.col("control").isNotNull()
    matched = F.sum(F.when(alike, F.col("n")).otherwise(0))
    return (groups.withColumn("control", control).where(F.col("promo_name").isNotNull()).groupBy("promo_name")
            .agg(F.sum("n").alias("buyers"), matched.alias("matched"),
                 F.try_divide(F.sum(F.when(alike, F.col("later"))), matched).alias("mean_net"),
                 F.try_divide(F.sum(F.col("n") * F.col("control")), matched).alias("expected_net"))
            .withColumn("uplift", F.col("mean_net") - F.col("expected_net")))


def promotion_uplift(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                     horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Estimated effect of every promotion of a period on what its buyers spent in the days after it."""
    return uplift(Tables(spark, data_dir), start_date, end_date, horizon_days)
