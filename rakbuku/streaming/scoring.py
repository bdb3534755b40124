"""Gender predictions that follow the member accounts as they arrive and change.

Accounts and edits of accounts are streams.  A micro-batch looks at nothing but its
own rows: where an account has no usable gender and a valid name, the saved name
model scores it, and the latest version of each account is kept.  Edits may come in
any order and more than once; the time of the edit decides.

A member's prediction follows from the current accounts: there is one while none
of them has a usable gender, and it is that of the member's first account.  So a
recorded gender, an unusable name or an account that moves to another member
withdraws or changes a prediction without any search for earlier ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.plans import names
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import new_run_dir
from rakbuku.streaming import keyed
from rakbuku.streaming.lines import read_stream, run_to_end

ACCOUNT = ("customer_id", "area_id")
VERSION = ("modified_at", "change_id")
USABLE = ("F", "FEMALE", "M", "MALE")


def scored_accounts(batch: DataFrame, model: PipelineModel) -> DataFrame:
    """Every row with ``known`` (a usable gender) and ``predicted_gender``, null where none is needed or possible."""
    rows = batch.select(*ACCOUNT, *VERSION, C.blank_to_null("member_id").alias("member_id"),
                        F.trim("customer_name").alias("name"),
                        F.coalesce(F.upper(F.trim("gender")).isin(*USABLE), F.lit(False)).alias("known"))
    parts = names.split_name(rows.withColumn("name_clean", names.clean_name(F.col("name"))))
    needed = F.coalesce(~F.col("known") & F.col("valid") & F.col("first_name").isNotNull(), F.lit(False))
    predicted = names.with_gender(parts.where(needed), model)
    others = parts.where(~needed).withColumn("predicted_gender", F.lit(None).cast("string"))
    columns = [*rows.columns, "predicted_gender"]
    return predicted.select(*columns).unionByName(others.select(*columns))


def start_scoring(accounts: DataFrame, model: PipelineModel, root: str, available_now: bool = True):
    """Scores a stream of accounts or edits into ``root``; rows without ``modified_at`` are the oldest."""
    return keyed.start(accounts, lambda batch: scored_accounts(batch, model), f"{root}/accounts", f"{root}/checkpoint",
                       ACCOUNT, VERSION, available_now)


def read_predictions(spark: SparkSession, root: str, skip_unnamed: bool = False) -> DataFrame:
    """The current predictions: member_id, name, predicted_gender.

    A member's first account is that with the smallest customer and area id; with
    ``skip_unnamed``, the first that has a name.
    """
    accounts = keyed.read(spark, f"{root}/accounts", ACCOUNT, VERSION).where(F.col("member_id").isNotNull())
    place = F.struct(*ACCOUNT)
    if skip_unnamed:
        place = F.when(F.col("name").isNotNull(), place)
    members = accounts.groupBy("member_id").agg(
        F.bool_or("known").alias("known"), F.min_by(F.struct("name", "predicted_gender"), place).alias("first"))
    return (members.where(~F.col("known") & F.col("first.predicted_gender").isNotNull())
            .select("member_id", "first.name", "first.predicted_gender"))


def account_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Member accounts as the oldest version of themselves."""
    return (read_stream(spark, data_dir, "member_accounts", max_files)
            .select(*ACCOUNT, "member_id", "customer_name", "gender", F.lit(None).cast("timestamp").alias("modified_at"),
                    F.lit(None).cast("long").alias("change_id")))


# ---- registered queries ------------------------------------------------------

def gender_scoring_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root = run_dir or new_run_dir(spark, "gender-scoring")
    model = names.load_or_train(Tables(spark, data_dir), model_path or f"{root}/model")
    run_to_end(start_scoring(account_stream(spark, data_dir, max_files), model, root))
    return read_predictions(spark, root, skip_unnamed=True).drop("name")


def gender_rescoring_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    root = run_dir or new_run_dir(spark, "gender-rescoring")
    model = names.load_or_train(Tables(spark, data_dir), model_path or f"{root}/model")
    accounts = account_stream(spark, data_dir, max_files)
    changes = read_stream(spark, data_dir, "account_changes", max_files)
    run_to_end(start_scoring(accounts.unionByName(changes.select(*accounts.columns)), model, root))
    return read_predictions(spark, root)
