"""The chance that a member buys again soon, learnt from how members went on at earlier dates.

At each of a few past dates, members have the measures that they had then, and a
label: whether they bought in the days after it.  All of that lies before the end
date, so nothing later can leak into the scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.spread import tasks_for
from rakbuku.plans import rfm
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import new_run_dir

HORIZON_DAYS = 90
#: Past dates to learn from, one horizon apart.
PAST_DATES = 4
#: One in this many members, by a hash of the id, is kept from training for the quality report.
HELD_OUT = 5
FEATURES_SQL = """
SELECT *, ln(1 + frequency) AS often, ln(1 + CAST(monetary AS DOUBLE)) AS spent, ln(1 + recency_days) AS quiet,
  recency_days / 365 AS years, ln(1 + frequency) * recency_days / 365 AS missed,
  CAST(recency_days < 30 AS INT) AS fresh, CAST(frequency = 1 AS INT) AS once
FROM __THIS__
"""
FEATURES = ["often", "spent", "quiet", "years", "missed", "fresh", "once"]


def history(t: Tables, end: dt.date, horizon_days: int = HORIZON_DAYS, dates: int = PAST_DATES) -> DataFrame:
    """Members' measures at past dates with ``label``, 1.0 if they bought in the days after it."""
    periods = [end - dt.timedelta(days=horizon_days * i) for i in range(1, dates + 1)]
    lines = rfm.member_lines(t, periods[-1] - dt.timedelta(days=rfm.WINDOW_DAYS), end)
    visits = rfm.transaction_totals(lines, ["member_id"], tasks_for(t.retail_lines.count())).withColumn(
        "period", F.explode(F.array(*[C.lit_date(p) for p in periods])))
    days = F.datediff("period", "last_date")  # negative for what came after
    seen = days.between(0, rfm.WINDOW_DAYS)
    members = visits.groupBy("period", "member_id").agg(
        F.count_if(seen).alias("frequency"), F.sum(F.when(seen, F.col("net"))).alias("monetary"),
        F.min(F.when(seen, days)).alias("recency_days"),
        F.max(days.between(-horizon_days, -1).cast("double")).alias("label"))
    return members.where(F.col("monetary") > 0)


def fit(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        SQLTransformer(statement=FEATURES_SQL), VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.001, probabilityCol="chances")]).fit(rows)


def scored(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with ``probability``."""
    return model.transform(rows).withColumn("probability", vector_to_array("chances")[1])


def quality(rows: DataFrame) -> DataFrame:
    """From scored rows with labels: members, the share that bought, the mean probability, and ``lift``.

    ``lift`` is how many times as often as all members the best-scored tenth bought.
    """
    cut = (rows.approxQuantile("probability", [0.9], 0.001) or [1.0])[0]
    best = F.avg(F.when(F.col("probability") >= cut, F.col("label")))
    return rows.agg(F.count(F.lit(1)).alias("members"), F.avg("label").alias("bought"),
                    F.avg("probability").alias("expected"), F.try_divide(best, F.avg("label")).alias("lift"))


def train(t: Tables, end: dt.date, root: str, horizon_days: int = HORIZON_DAYS) -> PipelineModel | None:
    """Fits the model and saves it and its quality on held-out members below ``root``; None without past members."""
    rows = history(t, end, horizon_days).withColumn(
        "held_out", F.pmod(F.xxhash64("member_id"), F.lit(HELD_OUT)) == 0).persist()
    try:
        learnt = rows.where(~F.col("held_out"))
        if learnt.isEmpty():
            return None
        model = fit(learnt)
        model.write().overwrite().save(f"{root}/model")
        quality(scored(rows.where("held_out"), model)).write.mode("overwrite").parquet(f"{root}/quality")
        return model
    finally:
        rows.unpersist()


def repurchase_scores(spark: SparkSession, data_dir: str, end_date=None, horizon_days: int = HORIZON_DAYS,
                      root: str | None = None) -> DataFrame:
    """Every member with its measures at ``end_date`` and the chance to buy within the days after it.

    Without members at earlier dates there is nothing to learn from, and every chance is 0.5.
    """
    t, end = Tables(spark, data_dir), rfm.period_bounds(end_date)[1]
    model = train(t, end, root or new_run_dir(spark, "repurchase"), horizon_days)
    members = rfm.base(t, end)
    done = scored(members, model) if model else members.withColumn("probability", F.lit(0.5))
    return done.select("member_id", "recency_days", "frequency", "monetary", "probability")
