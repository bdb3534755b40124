"""Which departments members go on to buy from on later visits.

A member's purchases become a list of visits, one per date, each a set of
departments; members whose lists are alike are one row with a weight.  Sequences
grow by one department at a time, and only from frequent ones: after each step a
row keeps just the visits that come after the earliest way to follow the sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.spread import spread, tasks_for
from rakbuku.plans.sales import END, START
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir

MIN_SUPPORT, MAX_STEPS = 0.01, 3
#: Different lists of visits that one task follows: each has many ways to go on.
TASK_LISTS = 5_000


def member_visits(t: Tables, start_date=START, end_date=END) -> DataFrame:
    """``visits``: the departments bought from on each date, by date; ``w``: members with such a list."""
    departments = t.catalog.select("item_id", "area_id", "dept_name").dropDuplicates(["item_id", "area_id"])
    lines = t.retail_lines.where(F.col("transaction_date").between(C.lit_date(start_date), C.lit_date(end_date))
                                 & (F.col("qty") > 0) & C.non_blank("member_id"))
    tasks = tasks_for(t.retail_lines.count())
    bought = (lines.join(departments, ["item_id", "area_id"])
              .select(C.trimmed("member_id").alias("member_id"), "transaction_date", "dept_name"))
    dates = (spread(bought, tasks, "member_id", "transaction_date").groupBy("member_id", "transaction_date")
             .agg(F.array_sort(F.collect_set("dept_name")).alias("depts")))
    return (spread(dates, tasks, "member_id").groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("transaction_date", "depts"))).alias("dated"))
            .groupBy(F.col("dated.depts").alias("visits")).agg(F.count(F.lit(1)).alias("w")))


def sequences(visits: DataFrame, min_support: float = MIN_SUPPORT, max_steps: int = MAX_STEPS) -> DataFrame:
    """Sequences of 2 to ``max_steps`` departments that at least a share ``min_support`` of the members follow."""
    ensure_checkpoint_dir(visits.sparkSession)
    visits = visits.checkpoint()
    lists, n = visits.agg(F.count(F.lit(1)), F.coalesce(F.sum("w"), F.lit(0))).first()
    tasks = tasks_for(lists, TASK_LISTS)
    rows = spread(visits, tasks, "visits").select(F.array().cast("array<string>").alias("departments"), F.col("visits").alias("rest"), "w")
    found = []
    for step in range(1, max_steps + 1):
        grown = (rows.withColumn("next", F.explode(F.array_distinct(F.flatten("rest"))))
                 .withColumn("departments", F.array_append("departments", F.col("next"))))
        frequent = (grown.groupBy("departments").agg(F.sum("w").alias("members"))
                    .where(F.col("members") / F.lit(n) >= min_support).checkpoint())
        found.append(frequent)
        if step == max_steps or frequent.isEmpty():
            break
        place = F.array_position(F.transform("rest", lambda v: F.array_contains(v, F.col("next"))), True)
        rest = F.slice("rest", place.cast("int") + 1, F.size("rest"))
        if step == max_steps - 1:  # dates no longer matter before the last step, so more rows become alike
            rest = F.array(F.array_sort(F.array_distinct(F.flatten(rest))))
        left = (grown.join(frequent, "departments", "left_semi").select("departments", rest.alias("rest"), "w")
                .where(F.size(F.flatten("rest")) > 0))
        rows = (spread(left, tasks, "departments", "rest").groupBy("departments", "rest").agg(F.sum("w").alias("w")))
    every = reduce(DataFrame.union, found)
    begun = every.select(F.col("departments").alias("begun"), F.col("members").alias("began"))
    return (every.where(F.size("departments") > 1)
            .withColumn("begun", F.slice("departments", 1, F.size("departments") - 1)).join(begun, "begun")
            .select("departments", "members", (F.col("members") / F.lit(n)).alias("support"),
                    (F.col("members") / F.col("began")).alias("confidence")))


def department_sequences(spark: SparkSession, data_dir: str, start_date=START, end_date=END,
                         min_support: float = MIN_SUPPORT, max_steps: int = MAX_STEPS) -> DataFrame:
    """Departments that members buy from one after another, to time follow-up offers."""
    return sequences(member_visits(Tables(spark, data_dir), start_date, end_date), min_support, max_steps)
