"""Households: accounts that share a member id, an email or a phone number, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.components import component_roots
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Joins customer and area id to one key that sorts as the two do.
SEPARATOR = "\0"


def phone_digits(phone: Column) -> Column:
    """The digits without country code 62 and leading zeros; null if none are left."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.nullif(F.regexp_replace(F.regexp_replace(digits, "^62", ""), "^0+", ""), F.lit(""))


def groups(accounts: DataFrame) -> DataFrame:
    """One row per account with the first account of its group and the group's numbers of accounts and members.

    Each shared value links its accounts to the first of them, not to each other, so a
    phone number that very many accounts give costs one link for each.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    rows = accounts.groupBy("customer_id", "area_id").agg(*[F.first(c).alias(c) for c in ("member_id", "email", "phone")])
    rows = rows.select(F.concat("customer_id", F.lit(SEPARATOR), "area_id").alias("node"),
                       C.blank_to_null("member_id").alias("member_id"), C.norm_email("email").alias("email"),
                       phone_digits(F.col("phone")).alias("phone")).checkpoint()
    values = rows.select("node", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("member_id", "email", "phone")]))
        .alias("has")).select("node", "has.*").where(F.col("value").isNotNull())
    first = values.groupBy("kind", "value").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = values.join(first, ["kind", "value"]).select(F.col("node").alias("src"), F.col("first").alias("dst"))
    found = rows.join(component_roots(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"), F.count_distinct("member_id").alias("members"))
    ids, group = F.split("node", SEPARATOR), F.split("component", SEPARATOR)
    return found.join(sizes, "component").select(
        ids[0].alias("customer_id"), ids[1].alias("area_id"), group[0].alias("group_customer_id"),
        group[1].alias("group_area_id"), "accounts", "members")


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups(Tables(spark, data_dir).member_accounts)
