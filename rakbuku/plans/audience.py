"""Campaign audiences: lapsed season buyers, store event lists, brand buyers,
partner contacts and clean member profiles.

Audiences that depend on loyalty status join the ``rfm.segments`` DataFrame
of the given period directly (no stored view).  Per-member aggregates are
computed in two map-side-combinable steps (member/area/transaction, then
member/area) so a wholesale member with a large share of all lines is
pre-aggregated before its rows meet in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.ranking import top_one
from rakbuku.plans import rfm
from rakbuku.sources.tables import Tables

MONEY = "decimal(28,2)"
SEASON_START = "2024-06-01"
SEASON_END = "2024-07-31"
LAST_ALLOWED = "2024-12-31"
RFM_END = "2025-05-31"
MIN_SALES = 500000
# Statuses invited to store events by default.
EVENT_STATUSES = (C.HERO, C.MID, C.HIGH)
# Import label whose buyers a brand campaign targets by default.
DEFAULT_OWNERS = ("Harbor Import",)
PERIOD_START = "2024-06-01"
PERIOD_END = "2025-05-31"
PLACEHOLDER_BIRTHDATE = dt.date(1900, 1, 1)


def contacts(t: Tables, by_area: bool = False, prefer_email: bool = False) -> DataFrame:
    """One contact row per member (or per member and area).

    The chosen account is the smallest (area_id, customer_id) -- or smallest
    customer_id within an area -- optionally preferring accounts with an email.
    """
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .withColumn("member_id", F.trim("member_id")))
    group = ["member_id", "area_id"] if by_area else ["member_id"]
    order = [F.col("area_id"), F.col("customer_id")] if not by_area else [F.col("customer_id")]
    if prefer_email:
        order = [F.when(C.non_blank("email"), 0).otherwise(1)] + order
    return top_one(acc, group, order).select(*group, "customer_name", "phone", "email")


def season_groups(t: Tables, season_start, season_end, last_allowed) -> DataFrame:
    """Per (member, area): lines, visits, sales, last date and season-purchase flag."""
    lines = (t.retail_lines.where((F.col("sales_pool") == C.RETAIL_POOL) & C.non_blank("member_id"))
             .select(F.trim("member_id").alias("member_id"), "area_id", "transaction_id", "net",
                     "transaction_date"))
    in_season = F.col("transaction_date").between(C.lit_date(season_start), C.lit_date(season_end))
    per_txn = (lines.groupBy("member_id", "area_id", "transaction_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("net"),
                    F.max("transaction_date").alias("last"),
                    F.max(in_season.cast("int")).alias("season")))
    return (per_txn.groupBy("member_id", "area_id")
            .agg(F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("visits"),
                 F.sum("net").cast(MONEY).alias("total_sales"), F.max("last").alias("last_date"),
                 F.max("season").alias("season"))
            .where((F.col("season") == 1) & (F.col("last_date") <= C.lit_date(last_allowed))))


def lapsed_members(t: Tables, season_start=SEASON_START, season_end=SEASON_END,
                   last_allowed=LAST_ALLOWED, min_sales=MIN_SALES, end_date=RFM_END,
                   traders: bool = False) -> DataFrame:
    g = season_groups(t, season_start, season_end, last_allowed).where(F.col("total_sales") >= min_sales)
    seg = rfm.segments(t, end_date=end_date).select("member_id", "status", "is_partner")
    seg = seg.where(F.col("status") == C.TRADER) if traders else seg.where(F.col("status") != C.TRADER)
    out = (g.join(seg, "member_id")
           .join(contacts(t, by_area=True), ["member_id", "area_id"], "left")
           .withColumn("average_sales",
                       (F.col("total_sales") / F.col("transactions")).cast("decimal(38,6)")))
    return out.select("member_id", "area_id", "customer_name", "phone", "email", "transactions",
                      "visits", "total_sales", "average_sales", "is_partner")


def rollup(rows: DataFrame) -> DataFrame:
    contact = top_one(rows, ["member_id"], [F.col("area_id")]).select(
        "member_id", "customer_name", "phone", "email")
    sums = (rows.groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("areas"), F.sum("transactions").alias("transactions"),
                 F.sum("visits").alias("visits"), F.sum("total_sales").cast(MONEY).alias("total_sales"),
                 F.max("is_partner").alias("is_partner")))
    return (sums.join(contact, "member_id")
            .withColumn("average_sales", F.col("total_sales").cast("double") / F.col("transactions")))


def store_members(t: Tables, store_ids: Sequence[str] | None = None, start_date=PERIOD_START,
                  end_date=PERIOD_END, statuses: Sequence[str] = EVENT_STATUSES,
                  rfm_end=RFM_END) -> DataFrame:
    lines = t.retail_lines.where(
        F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date))
        & C.non_blank("member_id"))
    if store_ids is not None:
        lines = lines.where(F.col("store_id").isin(*store_ids))
    buyers = lines.select(F.trim("member_id").alias("member_id")).distinct()
    wanted = [s.strip().lower() for s in statuses]
    seg = (rfm.segments(t, end_date=rfm_end).where(C.ci_key("status").isin(*wanted))
           .select("member_id", "status"))
    return (buyers.join(seg, "member_id")
            .join(contacts(t, prefer_email=True), "member_id", "left")
            .join(first_signup(t).select("member_id", "birthdate"), "member_id", "left")
            .select("member_id", "customer_name", "phone", "email", "birthdate", "status"))


def first_signup(t: Tables) -> DataFrame:
    """Earliest registration row per trimmed member (ties: smallest referral_from)."""
    s = (t.member_signups.where(C.non_blank("member_id"))
         .select(F.trim("member_id").alias("member_id"), "signup_date",
                 C.blank_to_null("referral_from").alias("referral_from"),
                 F.when(F.col("birthdate") != F.lit(PLACEHOLDER_BIRTHDATE), F.col("birthdate"))
                 .alias("birthdate")))
    return top_one(s, ["member_id"], [F.col("signup_date"), F.col("referral_from").asc_nulls_last(),
                                      F.col("birthdate").asc_nulls_last()])


def owner_lines(t: Tables, owners, start_date, end_date) -> DataFrame:
    cat = (t.catalog.where(F.col("prod_owner").isin(*owners))
           .select("item_id", "area_id", "prod_owner", "dept_name").dropDuplicates(["item_id", "area_id"]))
    lines = t.retail_lines.where(
        F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date)))
    return lines.join(cat, ["item_id", "area_id"])


def owner_members(t: Tables, owners=DEFAULT_OWNERS, start_date=PERIOD_START, end_date=PERIOD_END,
                  min_amount=0) -> DataFrame:
    lines = (owner_lines(t, owners, start_date, end_date)
             .where((C.pool_or_retail() == C.RETAIL_POOL) & C.non_blank("member_id"))
             .select(F.trim("member_id").alias("member_id"), "transaction_id", "item_id", "net", "qty")
             .distinct())
    per_txn = lines.groupBy("member_id", "transaction_id").agg(F.sum("net").alias("net"),
                                                               F.sum("qty").alias("qty"))
    agg = (per_txn.groupBy("member_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("qty").cast(MONEY).alias("qty"),
                F.sum("net").cast(MONEY).alias("amount"))
           .where(F.col("amount") > min_amount))
    return (agg.join(contacts(t), "member_id", "left")
            .select("member_id", "customer_name", "phone", "email", "orders", "qty", "amount"))


def owner_members_by_status(t: Tables, owners=DEFAULT_OWNERS, start_date=PERIOD_START,
                            end_date=PERIOD_END, min_amount=0, rfm_end=RFM_END,
                            statuses: Sequence[str] | None = None) -> DataFrame:
    seg = rfm.segments(t, end_date=rfm_end).select("member_id", "status")
    out = (owner_members(t, owners, start_date, end_date, min_amount)
           .join(seg, "member_id", "left")
           .withColumn("status", F.coalesce("status", F.lit("Unscored"))))
    if statuses is not None:
        out = out.where(C.ci_key("status").isin(*[s.strip().lower() for s in statuses]))
    return out.select("member_id", "status", "orders", "qty", "amount")


def owner_departments(t: Tables, owners=DEFAULT_OWNERS, start_date=PERIOD_START,
                      end_date=PERIOD_END) -> DataFrame:
    lines = owner_lines(t, owners, start_date, end_date).dropDuplicates(["transaction_id", "line_num"])
    member = F.when(C.non_blank("member_id"), F.trim("member_id"))
    return (lines.groupBy("prod_owner", "dept_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast(MONEY).alias("qty"),
                 F.sum("net").cast(MONEY).alias("amount"), F.count_distinct(member).alias("buyers")))


def partners(t: Tables) -> DataFrame:
    p = (t.partner_list.select(C.norm_email("email").alias("email"), "partner_name")
         .where(F.col("email").isNotNull())
         .groupBy("email").agg(F.min("partner_name").alias("partner_name")))
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .select(C.norm_email("email").alias("email"), F.trim("member_id").alias("member_id"), "phone")
           .where(F.col("email").isNotNull())
           .join(p.select("email"), "email", "left_semi")
           .groupBy("email", "member_id").agg(F.min("phone").alias("phone")))
    return p.join(acc, "email", "left").select("email", "partner_name", "member_id", "phone")


def profiles(t: Tables) -> DataFrame:
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .withColumn("member_id", F.trim("member_id")))
    g = F.upper(F.trim("gender"))
    acc = acc.withColumn("g", F.when(g.isin("F", "FEMALE"), "F").when(g.isin("M", "MALE"), "M"))
    first = top_one(acc, ["member_id"], [F.col("customer_id"), F.col("area_id")]).select(
        "member_id", F.trim("customer_name").alias("name"))
    gender = top_one(acc.where(F.col("g").isNotNull()), ["member_id"],
                     [F.col("customer_id"), F.col("area_id")]).select("member_id", F.col("g").alias("gender"))
    agg = acc.groupBy("member_id").agg(F.count(F.lit(1)).alias("accounts"),
                                      F.count_distinct("area_id").alias("areas"),
                                      F.min(C.norm_email("email")).alias("email"))
    return (agg.join(first, "member_id").join(gender, "member_id", "left")
            .join(first_signup(t).drop(), "member_id", "left")
            .select("member_id", "accounts", "areas", "name", "email", "gender", "signup_date",
                    "referral_from", "birthdate"))


def signups(t: Tables) -> DataFrame:
    s = (t.member_signups.where(C.non_blank("referral_from") & C.non_blank("member_id"))
         .select(F.trim("member_id").alias("member_id"), F.trim("referral_from").alias("store_id"),
                 "signup_date"))
    s = top_one(s, ["member_id"], [F.col("signup_date"), F.col("store_id")])
    last_buy = (t.retail_lines.where(C.non_blank("member_id"))
                .groupBy(F.trim("member_id").alias("member_id"))
                .agg(F.max("transaction_date").alias("last_buy")))
    j = s.join(last_buy, "member_id", "left").withColumn(
        "bought", F.coalesce(F.col("last_buy") >= F.col("signup_date"), F.lit(False)))
    return (j.groupBy("store_id", C.month_key("signup_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("signups"), F.count_if("bought").alias("buyers"))
            .withColumn("buyer_share", F.col("buyers") / F.col("signups")))


# ---- registered queries ------------------------------------------------------

def lapsed_season_members(spark: SparkSession, data_dir: str, season_start=SEASON_START,
                          season_end=SEASON_END, last_allowed=LAST_ALLOWED, min_sales=MIN_SALES,
                          end_date=RFM_END) -> DataFrame:
    return lapsed_members(Tables(spark, data_dir), season_start, season_end, last_allowed,
                          min_sales, end_date).drop("is_partner")


def lapsed_season_members_rollup(spark: SparkSession, data_dir: str, season_start=SEASON_START,
                                 season_end=SEASON_END, last_allowed=LAST_ALLOWED,
                                 min_sales=MIN_SALES, end_date=RFM_END) -> DataFrame:
    rows = lapsed_members(Tables(spark, data_dir), season_start, season_end, last_allowed,
                          min_sales, end_date)
    return rollup(rows).select("member_id", "areas", "customer_name", "phone", "email",
                               "transactions", "visits", "total_sales", "average_sales")


def lapsed_season_traders(spark: SparkSession, data_dir: str, season_start=SEASON_START,
                          season_end=SEASON_END, last_allowed=LAST_ALLOWED, min_sales=0,
                          end_date=RFM_END) -> DataFrame:
    rows = lapsed_members(Tables(spark, data_dir), season_start, season_end, last_allowed,
                          min_sales, end_date, traders=True)
    return rollup(rows).select("member_id", "customer_name", "phone", "email", "transactions",
                               "visits", "total_sales", "is_partner")


def store_audience(spark: SparkSession, data_dir: str, store_ids=None, start_date=PERIOD_START,
                   end_date=PERIOD_END, statuses=EVENT_STATUSES, rfm_end=RFM_END) -> DataFrame:
    return store_members(Tables(spark, data_dir), store_ids, start_date, end_date, statuses, rfm_end)


def owner_buyers(spark: SparkSession, data_dir: str, owners=DEFAULT_OWNERS, start_date=PERIOD_START,
                 end_date=PERIOD_END, min_amount=0) -> DataFrame:
    return owner_members(Tables(spark, data_dir), owners, start_date, end_date, min_amount)


def owner_buyers_by_status(spark: SparkSession, data_dir: str, owners=DEFAULT_OWNERS,
                           start_date=PERIOD_START, end_date=PERIOD_END, min_amount=0,
                           rfm_end=RFM_END, statuses=None) -> DataFrame:
    return owner_members_by_status(Tables(spark, data_dir), owners, start_date, end_date,
                                   min_amount, rfm_end, statuses)


def owner_dept_totals(spark: SparkSession, data_dir: str, owners=DEFAULT_OWNERS,
                      start_date=PERIOD_START, end_date=PERIOD_END) -> DataFrame:
    return owner_departments(Tables(spark, data_dir), owners, start_date, end_date)


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners(Tables(spark, data_dir))


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(Tables(spark, data_dir))


def signups_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups(Tables(spark, data_dir))
