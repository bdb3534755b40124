"""Personal offers: the products closest to what a member bought, by who bought them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.plans.basket import ITEMS_END, ITEMS_START, member_items_without_partners
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir

NEIGHBOURS = 20
OFFERS = 10
#: Items of one member that a task pairs with all of that member's items.
BLOCK = 500


def item_pairs(pairs: DataFrame) -> DataFrame:
    """How many members bought both of two items: a, b (a < b) and both.

    A heavy buyer's items are cut into blocks that go to different tasks.
    """
    blocks = pairs.groupBy("member_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sized = pairs.join(blocks, "member_id")
    left = sized.select("member_id", F.col("item_id").alias("a"), F.pmod(F.xxhash64("item_id"), "blocks").cast("int").alias("block"))
    right = sized.select("member_id", F.col("item_id").alias("b"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (left.join(right, ["member_id", "block"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("both")))


def neighbours(pairs: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` items most similar to each item: item_id, neighbour, similarity."""
    buyers = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    a = buyers.select(F.col("item_id").alias("a"), F.col("n").alias("n_a"))
    b = buyers.select(F.col("item_id").alias("b"), F.col("n").alias("n_b"))
    similarity = F.round(F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b")), 6).cast("decimal(18,6)")
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("neighbour")),
                                  F.struct(F.col("b").alias("item_id"), F.col("a").alias("neighbour"))))
    scored = (item_pairs(pairs).join(a, "a").join(b, "b")
              .select(both_ways.alias("p"), similarity.alias("similarity")).select("p.*", "similarity"))
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "neighbour")
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def recommended(pairs: DataFrame, near: DataFrame, n: int = OFFERS) -> DataFrame:
    """The ``n`` best items for each member among the neighbours of what it bought, without what it has."""
    scores = (pairs.join(near, "item_id").groupBy("member_id", F.col("neighbour").alias("item_id"))
              .agg(F.sum("similarity").cast("decimal(18,6)").alias("score"))
              .join(pairs, ["member_id", "item_id"], "left_anti"))
    best = Window.partitionBy("member_id").orderBy(F.desc("score"), "item_id")
    return (scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
            .select("member_id", "item_id", "position", "score"))


def write_neighbours(near: DataFrame, path: str) -> None:
    near.write.mode("overwrite").parquet(path)


def member_recommendations(spark: SparkSession, data_dir: str, start_date=ITEMS_START, end_date=ITEMS_END,
                           k: int = NEIGHBOURS, n: int = OFFERS) -> DataFrame:
    ensure_checkpoint_dir(spark)
    pairs = (member_items_without_partners(Tables(spark, data_dir), start_date, end_date)
             .select("member_id", "item_id").checkpoint())
    return recommended(pairs, neighbours(pairs, k), n)
