"""Sales of each store in the coming months, with a range.

A store's share of all sales in its last twelve months is applied to what all
stores sold in the same month a year earlier, with half of the yearly growth on
top.  A store alone has too few sales to show a season; all stores together
have.  Months far above a store's usual ones, such as a single bulk order, are
cut to three times its median.

The range comes from the same forecast made at earlier months: how far actual
sales then lay from it, measured in each store's usual month.  Only the sums
per store and month are worked on, so all of this stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.plans.sales import store_months
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import ensure_checkpoint_dir

LAST_MONTH, HORIZON = "2025-05-01", 3
#: Months of history read, earlier months to try the forecast at, and how many times its median a month may count.
HISTORY, TRIALS, CAP = 48, 12, 3
#: Shares of actual sales that lie below and above the range.
TAIL = 0.1
COLUMNS = "store_id string, month date, net double, net_low double, net_high double, transactions double"


def month_panel(sales: DataFrame, first: dt.date, months: int) -> DataFrame:
    """(measure, store_id, i, value): every month ``i`` of a store since its first one with sales, 0 where it had none."""
    sums = sales.select("store_id", C.month_offset(F.lit(first), "month").alias("i"), "net", "transactions")
    stores = sums.groupBy("store_id").agg(F.min("i").alias("opened"))
    every = stores.select("store_id", F.explode(F.sequence("opened", F.lit(months - 1))).alias("i"))
    return (every.join(sums, ["store_id", "i"], "left").na.fill(0)
            .unpivot(["store_id", "i"], ["net", "transactions"], "measure", "value"))


def forecasts(panel: DataFrame, origins: list[int], horizon: int) -> DataFrame:
    """(measure, store_id, o, k, value, scale): forecast for the ``k``-th month after each origin month ``o``.

    Nothing after the origin counts.  With less than a year of history, the store's mean month is repeated.
    """
    seen = (panel.withColumn("o", F.explode(F.array(*map(F.lit, origins)))).withColumn("age", F.col("o") - F.col("i"))
            .where(F.col("age").between(0, 23)))
    usual = F.median(F.when(F.col("age") < 12, F.col("value"))).over(Window.partitionBy("measure", "store_id", "o"))
    seen = seen.withColumn("usual", usual).withColumn(
        "value", F.when(F.col("usual") > 0, F.least("value", F.col("usual") * CAP)).otherwise(F.col("value")))
    totals = seen.groupBy("measure", "o", "age").agg(F.sum("value").alias("total"))
    # Growth compares as many of the latest months as there are a year earlier, if these are three or more.
    compared = F.least(F.col("o") - 11, F.lit(12))
    latest = F.sum(F.when(F.col("age") < compared, F.col("total")))
    earlier = F.sum(F.when((F.col("age") >= 12) & (F.col("age") < compared + 12), F.col("total")))
    growth = (totals.where(compared >= 3).groupBy("measure", "o").agg(latest.alias("latest"), earlier.alias("earlier"))
              .where("latest > 0 and earlier > 0").select("measure", "o", F.sqrt(F.col("latest") / F.col("earlier")).alias("growth")))
    stores = (seen.where("age < 12").join(totals, ["measure", "o", "age"]).groupBy("measure", "store_id", "o")
              .agg(F.sum("value").alias("own"), F.sum("total").alias("all"), F.avg("value").alias("mean"),
                   F.avg(F.abs("value")).alias("scale"))
              .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("age", 11 - (F.col("k") - 1) % 12))
    seasonal = F.col("own") / F.col("all") * F.col("total") * F.coalesce("growth", F.lit(1.0))
    return (stores.join(totals, ["measure", "o", "age"], "left").join(growth, ["measure", "o"], "left")
            .select("measure", "store_id", "o", "k", "scale",
                    F.when((F.col("all") > 0) & (F.col("total") > 0), seasonal).otherwise(F.col("mean")).alias("value")))


def error_range(panel: DataFrame, last: int, horizon: int) -> tuple[float, float]:
    """How far below and above its forecast a store's net usually lies, in mean months of the store."""
    origins = list(range(max(11, last - TRIALS), last))
    if not origins:
        return -1.0, 1.0
    net = panel.where("measure = 'net'")
    actual = net.select("store_id", "i", F.col("value").alias("actual"))
    tried = (forecasts(net, origins, horizon).withColumn("i", F.col("o") + F.col("k")).join(actual, ["store_id", "i"])
             .where("scale > 0").select(((F.col("actual") - F.col("value")) / F.col("scale")).alias("error")))
    low, high = tried.approxQuantile("error", [TAIL, 1 - TAIL], 0.001) or (-1.0, 1.0)
    return min(low, 0.0), max(high, 0.0)


def store_forecasts(t: Tables, last_month=LAST_MONTH, horizon: int = HORIZON) -> DataFrame:
    """Forecast months of every store that had sales in the year up to ``last_month``."""
    ensure_checkpoint_dir(t.spark)
    last = C.as_date(last_month).replace(day=1)
    since = dt.date(last.year - HISTORY // 12, last.month, 1)
    end = (last + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    sales = store_months(t, since, end).select(
        "store_id", "month", F.col("net").cast("double"), F.col("transactions").cast("double")).checkpoint()
    first = sales.agg(F.min("month")).first()[0]
    if first is None:
        return t.spark.createDataFrame([], COLUMNS)
    now = (last.year - first.year) * 12 + last.month - first.month
    panel = month_panel(sales, first, now + 1).checkpoint()
    low, high = error_range(panel, now, horizon)
    active = sales.where(F.col("month") > F.add_months(F.lit(last), -12)).select("store_id").distinct()
    value = {m: F.max(F.when(F.col("measure") == m, F.col("value"))) for m in ("net", "transactions")}
    scale = F.max(F.when(F.col("measure") == "net", F.col("scale")))
    return (forecasts(panel, [now], horizon).join(active, "store_id", "left_semi").groupBy("store_id", "k")
            .agg(value["net"].alias("net"), (value["net"] + scale * low).alias("net_low"),
                 (value["net"] + scale * high).alias("net_high"), value["transactions"].alias("transactions"))
            .select("store_id", F.add_months(F.lit(last), F.col("k")).alias("month"), "net", "net_low", "net_high", "transactions"))


def store_sales_forecast(spark: SparkSession, data_dir: str, last_month=LAST_MONTH, horizon: int = HORIZON) -> DataFrame:
    """Net sales, with a range for 80% of cases, and transactions of each store in the months after ``last_month``."""
    return store_forecasts(Tables(spark, data_dir), last_month, horizon)
