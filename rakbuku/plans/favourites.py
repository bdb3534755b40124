"""Each member's favourite departments, classes, subclasses and categories.

Lines are first counted per (member, value) -- a map-side-combined aggregate
-- and the rank window then runs over those counts, so a member's window
holds one row per distinct value, never one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.ranking import top_one, top_ties
from rakbuku.sources.tables import Tables

START = "2024-06-01"
END = "2025-05-31"
LEVELS = ("dept_name", "class_name", "subclass_name")


def member_product_lines(t: Tables, start_date=START, end_date=END) -> DataFrame:
    lines = (t.retail_lines.where(
        F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date))
        & C.non_blank("member_id"))
        .select(F.trim("member_id").alias("member_id"), "item_id", "area_id", "net"))
    cat = (t.catalog.select("item_id", "area_id", *LEVELS).dropDuplicates(["item_id", "area_id"]))
    return lines.join(cat, ["item_id", "area_id"])


def favourite_values(lines: DataFrame, level: str) -> DataFrame:
    counts = (lines.where(F.col(level).isNotNull()).groupBy("member_id", level)
              .agg(F.count(F.lit(1)).alias("lines")))
    return top_ties(counts, ["member_id"], [F.col("lines").desc()])


def favourite_levels(t: Tables, start_date=START, end_date=END) -> DataFrame:
    lines = member_product_lines(t, start_date, end_date)
    members = lines.select("member_id").distinct()
    out = members
    for level in LEVELS:
        fav = favourite_values(lines, level).withColumnRenamed("lines", level.replace("_name", "_lines"))
        out = out.join(fav, "member_id", "left")
    return out.select("member_id", "dept_name", "dept_lines", "class_name", "class_lines",
                      "subclass_name", "subclass_lines")


def favourite_categories(t: Tables, start_date=START, end_date=END) -> DataFrame:
    lines = member_product_lines(t, start_date, end_date).withColumn(
        "category", F.concat_ws(" / ", *[C.nz(level) for level in LEVELS]))
    return favourite_values(lines, "category").select("member_id", "category", "lines")


def favourite_department(t: Tables, start_date=START, end_date=END) -> DataFrame:
    lines = member_product_lines(t, start_date, end_date).where(F.col("dept_name").isNotNull())
    counts = (lines.groupBy("member_id", "dept_name")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net")))
    return top_one(counts, ["member_id"], [F.col("lines").desc(), F.col("net").desc(),
                                           F.col("dept_name").asc()]).select("member_id", "dept_name", "lines")


def favourite_dept_class_subclass(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return favourite_levels(Tables(spark, data_dir), start_date, end_date)


def favourite_category(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return favourite_categories(Tables(spark, data_dir), start_date, end_date)


def favourite_dept_single(spark: SparkSession, data_dir: str, start_date=START, end_date=END) -> DataFrame:
    return favourite_department(Tables(spark, data_dir), start_date, end_date)
