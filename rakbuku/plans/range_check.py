"""Marketplace best sellers beside our own range: which listings are products that we sell, and how both sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.near_strings import nearest
from rakbuku.operators.spread import growing
from rakbuku.plans.products import SIMILARITY, normalize_title, sources
from rakbuku.plans.sales import END, MONEY, START, distinct_lines
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir


def own_matches(t: Tables, similarity: float = SIMILARITY) -> DataFrame:
    """(title, similarity, item_id): items whose title is the most similar one to a listing's title."""
    titles = t.marketplace_listings.select(normalize_title(F.col("product")).alias("title"))
    items = t.catalog.select(normalize_title(F.col("item_desc")).alias("title"), "item_id").distinct()
    return (nearest(titles, items, "title", similarity).join(growing(items.withColumnRenamed("title", "other")), "other")
            .select(F.col("s").alias("title"), "similarity", "item_id").distinct())


def matched_listings(t: Tables, start_date=START, end_date=END, similarity: float = SIMILARITY) -> DataFrame:
    """Every listing with the items that match it, and what these sold in the period."""
    ensure_checkpoint_dir(t.spark)
    matches = own_matches(t, similarity).checkpoint()
    sold = (distinct_lines(t.retail_lines.where(F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date)))
                           .select("transaction_id", "line_num", "item_id", "qty", "net")
                           .join(growing(matches.select("item_id").distinct()), "item_id", "left_semi"))
            .groupBy("item_id").agg(F.sum("qty").alias("qty"), F.sum("net").alias("net")))
    own = (matches.join(growing(sold), "item_id", "left").groupBy("title")
           .agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"),
                *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(f"own_{c}") for c in ("qty", "net")]))
    return (sources(t).withColumn("title", normalize_title(F.col("product"))).join(growing(own), "title", "left")
            .select("listing_id", "product", "category", "revenue", "units_sold", "item_ids", "similarity", "own_qty", "own_net"))


def marketplace_range_check(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                            similarity: float = SIMILARITY) -> DataFrame:
    """Listings beside our own sales; those without items are missing from the range."""
    return matched_listings(Tables(spark, data_dir), start_date, end_date, similarity)
