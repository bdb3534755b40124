"""Market baskets, department pair rules, frequent sets and look-alike audiences.

Pair and set counting first collapses baskets to their distinct department
sets with a weight (a map-side-combined aggregate), so pairs are generated
once per distinct set, not once per receipt, and a hot set costs one row.
Frequent sets grow level by level from those weighted sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.plans import pos
from rakbuku.plans.rfm import partner_emails
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir

MONEY = "decimal(28,2)"
MIN_SUPPORT = 0.00005
START = "2022-12-01"
END = "2025-05-31"
ITEMS_START = "2024-06-01"
ITEMS_END = "2025-05-31"
# Default look-alike campaign: buyers of ten popular titles who never bought the best seller.
SEED_ITEMS = ("IT0100002", "IT0100003", "IT0100004", "IT0100005", "IT0100006",
              "IT0100007", "IT0100008", "IT0100009", "IT0100010", "IT0100011")
TARGET_ITEMS = ("IT0100001",)


def basket_sets(t: Tables, start_date=START, end_date=END, store_name_pattern: str = "",
                division: str = "Books") -> DataFrame:
    lines = pos.store_lines(t, start_date, end_date, store_name_pattern)
    cat = (t.catalog.where((F.lower("div_name") == division.lower()) & F.col("dept_name").isNotNull())
           .select("item_id", "area_id", "dept_name").dropDuplicates(["item_id", "area_id"]))
    return (lines.join(cat, ["item_id", "area_id"])
            .groupBy("transaction_id")
            .agg(F.array_sort(F.collect_set("dept_name")).alias("depts")))


def weighted_sets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("depts").agg(F.count(F.lit(1)).alias("w"))


def department_pairs() -> F.Column:
    """All pairs (a, b) of a basket's departments, a before b."""
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("depts")),
        lambda i: F.transform(F.filter(F.sequence(F.lit(1), F.size("depts")), lambda j: j > i),
                              lambda j: F.struct(F.element_at("depts", i).alias("a"), F.element_at("depts", j).alias("b")))))


def pair_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    sets = weighted_sets(baskets)
    n = sets.agg(F.sum("w").alias("n"))
    singles = (sets.select(F.explode("depts").alias("item"), "w")
               .groupBy("item").agg(F.sum("w").alias("cnt")))
    pairs = sets.select("w", F.explode(department_pairs()).alias("p"))
    counts = (pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
              .agg(F.sum("w").alias("both")))
    sa = singles.select(F.col("item").alias("a"), F.col("cnt").alias("cnt_a"))
    sb = singles.select(F.col("item").alias("b"), F.col("cnt").alias("cnt_b"))
    r = (counts.join(sa, "a").join(sb, "b").crossJoin(F.broadcast(n))
         .withColumn("support", F.col("both") / F.col("n"))
         .where(F.col("support") >= min_support))
    a_first = F.col("cnt_a") <= F.col("cnt_b")
    return r.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("antecedent"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("consequent"),
        "support",
        (F.col("both") / F.least("cnt_a", "cnt_b")).alias("confidence"),
        (F.col("both") * F.col("n") / (F.col("cnt_a") * F.col("cnt_b"))).alias("lift"),
    ).orderBy(F.col("lift").desc(), "antecedent", "consequent")


def store_pair_rules(t: Tables, start_date=START, end_date=END, division: str = "Books",
                     min_support: float = MIN_SUPPORT) -> DataFrame:
    """``pair_rules`` for every store by itself, all in one pass; stores need no row in ``outlets``."""
    cat = (t.catalog.where((F.lower("div_name") == division.lower()) & F.col("dept_name").isNotNull())
           .select("item_id", "area_id", "dept_name").dropDuplicates(["item_id", "area_id"]))
    baskets = (pos.sales_lines(t, start_date, end_date).join(cat, ["item_id", "area_id"])
               .groupBy(F.col("h_store").alias("store_id"), "transaction_id")
               .agg(F.array_sort(F.collect_set("dept_name")).alias("depts")))
    sets = baskets.groupBy("store_id", "depts").agg(F.count(F.lit(1)).alias("w"))
    n = sets.groupBy("store_id").agg(F.sum("w").alias("n"))
    single = sets.select("store_id", F.explode("depts").alias("item"), "w").groupBy("store_id", "item").agg(F.sum("w").alias("cnt"))
    pairs = (sets.select("store_id", "w", F.explode(department_pairs()).alias("p")).groupBy("store_id", "p.a", "p.b")
             .agg(F.sum("w").alias("both")))
    r = (pairs.join(single.select("store_id", F.col("item").alias("a"), F.col("cnt").alias("cnt_a")), ["store_id", "a"])
         .join(single.select("store_id", F.col("item").alias("b"), F.col("cnt").alias("cnt_b")), ["store_id", "b"])
         .join(n, "store_id").withColumn("support", F.col("both") / F.col("n")).where(F.col("support") >= min_support))
    a_first = F.col("cnt_a") <= F.col("cnt_b")
    return r.select("store_id", F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("antecedent"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("consequent"), "support",
                    (F.col("both") / F.least("cnt_a", "cnt_b")).alias("confidence"),
                    (F.col("both") * F.col("n") / (F.col("cnt_a") * F.col("cnt_b"))).alias("lift"))


def itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT, max_size: int | None = None) -> DataFrame:
    """Department sets in at least a share ``min_support`` of the baskets, none larger than ``max_size``.

    Sets grow by one department at a time, in sorted order, and only from frequent
    ones; growing ends at ``max_size``, so larger sets are never built.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    sets = weighted_sets(baskets).checkpoint()
    n = sets.agg(F.sum("w")).first()[0] or 0
    grown = sets.select(F.array().cast("array<string>").alias("items"), F.array_sort("depts").alias("rest"), "w")
    found, size = [], 0
    while max_size is None or size < max_size:
        size += 1
        grown = grown.select("items", "rest", "w", F.posexplode("rest").alias("place", "next")).select(
            F.array_append("items", F.col("next")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"), "w")
        frequent = (grown.groupBy("items").agg(F.sum("w").alias("freq"))
                    .where(F.col("freq") / F.lit(n) >= min_support).checkpoint())
        if frequent.isEmpty():
            break
        found.append(frequent)
        # Baskets that go on alike are one row from here on.
        grown = (grown.where(F.size("rest") > 0).join(frequent.select("items"), "items", "left_semi")
                 .groupBy("items", "rest").agg(F.sum("w").alias("w")).checkpoint())
    if not found:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint, support double")
    return reduce(DataFrame.union, found).select(
        "items", F.size("items").alias("size"), "freq", (F.col("freq") / F.lit(n)).alias("support"))


def member_item_pairs(t: Tables, start_date=ITEMS_START, end_date=ITEMS_END,
                      pools: Sequence[str] = (C.RETAIL_POOL,),
                      dept_names: Sequence[str] | None = None) -> DataFrame:
    lines = t.retail_lines.where(
        F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date))
        & C.pool_or_retail().isin(*pools) & C.non_blank("member_id") & (F.col("qty") > 0))
    if dept_names is not None:
        cat = (t.catalog.where(F.col("dept_name").isin(*dept_names))
               .select("item_id", "area_id").distinct())
        lines = lines.join(cat, ["item_id", "area_id"], "left_semi")
    return (lines.groupBy(F.trim("member_id").alias("member_id"), "item_id")
            .agg(F.min("transaction_date").alias("first_date")))


def partner_email_members(t: Tables) -> DataFrame:
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .select(F.trim("member_id").alias("member_id"), C.norm_email("email").alias("email"))
           .where(F.col("email").isNotNull()))
    return acc.join(partner_emails(t), "email", "left_semi").select("member_id").distinct()


def member_items_without_partners(t: Tables, start_date=ITEMS_START, end_date=ITEMS_END,
                                  pools=(C.RETAIL_POOL,), dept_names=None) -> DataFrame:
    return member_item_pairs(t, start_date, end_date, pools, dept_names).join(
        partner_email_members(t), "member_id", "left_anti")


def lookalike(t: Tables, seed_items=SEED_ITEMS, target_items=TARGET_ITEMS, start_date=ITEMS_START,
              end_date=ITEMS_END) -> DataFrame:
    pairs = member_items_without_partners(t, start_date, end_date).where(F.col("item_id").isin(*seed_items))
    target_buyers = (t.retail_lines.where(F.col("item_id").isin(*target_items) & C.non_blank("member_id"))
                     .select(F.trim("member_id").alias("member_id")).distinct())
    return (pairs.join(target_buyers, "member_id", "left_anti")
            .groupBy("member_id")
            .agg(F.count_distinct("item_id").alias("seed_items_bought"),
                 F.max("first_date").alias("last_seed_date")))


def top_items(t: Tables, start_date=ITEMS_START, end_date=ITEMS_END, n: int = 100,
              division: str | None = None) -> DataFrame:
    lines = (t.retail_lines.where(
        F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date))
        & C.non_blank("member_id") & (F.col("qty") > 0))
        .dropDuplicates(["transaction_id", "line_num"]))
    cat = t.catalog
    if division is not None:
        cat = cat.where(F.lower("div_name") == division.lower())
    cat = cat.select("item_id", "area_id", "item_desc").dropDuplicates(["item_id", "area_id"])
    agg = (lines.join(cat, ["item_id", "area_id"])
           .groupBy("item_id")
           .agg(F.sum("qty").cast(MONEY).alias("qty"), F.count_distinct(F.trim("member_id")).alias("buyers"),
                F.min("item_desc").alias("item_desc")))
    top = agg.orderBy(F.col("qty").desc(), F.col("item_id").asc()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("qty").desc(), F.col("item_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "item_id", "item_desc", "qty", "buyers")


# ---- registered queries ------------------------------------------------------

def baskets(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
            store_name_pattern: str = "", division: str = "Books") -> DataFrame:
    return basket_sets(Tables(spark, data_dir), start_date, end_date, store_name_pattern, division)


def basket_pair_rules(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                      store_name_pattern: str = "", division: str = "Books",
                      min_support: float = MIN_SUPPORT) -> DataFrame:
    b = basket_sets(Tables(spark, data_dir), start_date, end_date, store_name_pattern, division)
    return pair_rules(b, min_support)


def basket_pair_rules_by_store(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                               division: str = "Books", min_support: float = MIN_SUPPORT) -> DataFrame:
    return store_pair_rules(Tables(spark, data_dir), start_date, end_date, division, min_support)


def frequent_itemsets(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                      store_name_pattern: str = "", division: str = "Books",
                      min_support: float = MIN_SUPPORT, max_size: int | None = None) -> DataFrame:
    b = basket_sets(Tables(spark, data_dir), start_date, end_date, store_name_pattern, division)
    return itemsets(b, min_support, max_size)


def member_items(spark: SparkSession, data_dir: str, start_date=ITEMS_START, end_date=ITEMS_END,
                 pools=(C.RETAIL_POOL,), dept_names=None) -> DataFrame:
    return member_item_pairs(Tables(spark, data_dir), start_date, end_date, pools, dept_names)


def member_items_no_partners(spark: SparkSession, data_dir: str, start_date=ITEMS_START,
                             end_date=ITEMS_END, pools=(C.RETAIL_POOL,), dept_names=None) -> DataFrame:
    return member_items_without_partners(Tables(spark, data_dir), start_date, end_date, pools, dept_names)


def lookalike_audience(spark: SparkSession, data_dir: str, seed_items=SEED_ITEMS,
                       target_items=TARGET_ITEMS, start_date=ITEMS_START, end_date=ITEMS_END) -> DataFrame:
    return lookalike(Tables(spark, data_dir), seed_items, target_items, start_date, end_date)


def top_member_items(spark: SparkSession, data_dir: str, start_date=ITEMS_START, end_date=ITEMS_END,
                     n: int = 100, division: str | None = None) -> DataFrame:
    return top_items(Tables(spark, data_dir), start_date, end_date, n, division)
