"""Recency / frequency / monetary scoring and loyalty status of members.

A member's retail-channel lines in a two-year window are reduced in two
map-side-combinable steps -- line -> transaction -> member -- after dropping
re-sent lines (equal transaction, item, amount and quantity).  Scores are
fixed cut-offs (``segments``) or the population's own tertiles
(``percentile_scores``).  Status rules, first match wins: Trader (partner
email, or many units per visit), Inactive, High attention, Hero Customer,
Mid attention.

Every function takes explicit dates; nothing reads the wall clock.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.ranking import exact_percentiles, global_rank
from rakbuku.operators.spread import spread, tasks_for
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import path_exists

# Report date used when none is given: the day after the last business date.
DEFAULT_AS_OF = dt.date(2025, 6, 1)
WINDOW_DAYS = 730
# A member buying more than this many units, with fewer than this many visits
# per unit, is treated as a reseller ("Trader").
TRADER_MIN_QTY = 60
TRADER_RATIO = 0.12
# What can become of registered partners when they aren't to count as traders, and their own status.
PARTNER_MODES, PARTNER_STATUS = ("excluded", "own_status"), "Mitra"
# Percentile cut-offs of the percentile-based scoring.
LOW_Q, HIGH_Q = 0.3333, 0.6666

MONEY = "decimal(28,2)"


def period_bounds(end_date=None, start_date=None, as_of=None) -> tuple[dt.date, dt.date]:
    """(start, end): end defaults to as_of - 1 day, start to end - 730 days."""
    as_of = C.as_date(as_of) if as_of is not None else DEFAULT_AS_OF
    end = C.as_date(end_date) if end_date is not None else as_of - dt.timedelta(days=1)
    start = C.as_date(start_date) if start_date is not None else end - dt.timedelta(days=WINDOW_DAYS)
    return start, end


def member_lines(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Retail-channel member lines in [start, end] whose account exists."""
    lines = t.retail_lines.where(
        F.col("transaction_date").between(C.lit_date(start), C.lit_date(end))
        & (C.pool_or_retail() == C.RETAIL_POOL)
        & C.non_blank("member_id"))
    accounts = t.member_accounts.select("customer_id", "area_id")
    return (lines.join(accounts, ["customer_id", "area_id"], "left_semi")
            .withColumn("member_id", F.trim("member_id")))


def transaction_totals(lines: DataFrame, keys: list[str], tasks: int = 1) -> DataFrame:
    """Per (keys, transaction): net, qty and date after dropping repeated lines.

    One hash shuffle on (keys, transaction) serves both the line dedupe and
    the transaction totals.  It deals the lines to ``tasks`` tasks at least.
    """
    line_key = keys + ["transaction_id", "item_id", "net", "qty"]
    return (spread(lines.select(*line_key, "transaction_date"), tasks, *keys, "transaction_id")
            .groupBy(*line_key).agg(F.max("transaction_date").alias("transaction_date"))
            .groupBy(*keys, "transaction_id")
            .agg(F.sum("net").alias("net"), F.sum("qty").alias("qty"),
                 F.max("transaction_date").alias("last_date")))


def measures(lines: DataFrame, period_col: str = "period", tasks: int = 1) -> DataFrame:
    """rfm_base measures per (period, member) from lines that carry a period column."""
    txn = transaction_totals(lines, [period_col, "member_id"], tasks)
    return (txn.groupBy(period_col, "member_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("net").cast(MONEY).alias("monetary"),
                 F.sum("qty").cast(MONEY).alias("qty"),
                 F.max("last_date").alias("last_date"))
            .withColumn("recency_days", F.datediff(F.col(period_col), F.col("last_date")).cast("int"))
            .where(F.col("monetary") > 0))


def base(t: Tables, end_date=None, start_date=None, as_of=None) -> DataFrame:
    """Per member: frequency, monetary, qty, last_date, recency_days (monetary > 0)."""
    start, end = period_bounds(end_date, start_date, as_of)
    lines = member_lines(t, start, end).withColumn("period", C.lit_date(end))
    return measures(lines, tasks=tasks_for(t.retail_lines.count())).select("member_id", "frequency", "monetary", "qty",
                                  "last_date", "recency_days")


def partner_emails(t: Tables) -> DataFrame:
    """Distinct normalised partner emails (blank and null dropped)."""
    return (t.partner_list.select(C.norm_email("email").alias("email"))
            .where(F.col("email").isNotNull()).distinct())


def partner_members(t: Tables) -> DataFrame:
    """Distinct trimmed member ids having an account whose email is a partner email."""
    acc = (t.member_accounts.where(C.non_blank("member_id"))
           .select(F.trim("member_id").alias("member_id"), C.norm_email("email").alias("email"))
           .where(F.col("email").isNotNull()))
    return acc.join(partner_emails(t), "email", "left_semi").select("member_id").distinct()


def fixed_scores(df: DataFrame) -> DataFrame:
    r = (F.when(F.col("recency_days") < 90, 3).when(F.col("recency_days") <= 180, 2).otherwise(1))
    f = (F.when(F.col("frequency") < 3, 1).when(F.col("frequency") <= 5, 2).otherwise(3))
    m = (F.when(F.col("monetary") < 200000, 1).when(F.col("monetary") <= 500000, 2).otherwise(3))
    return (df.withColumn("r_score", r).withColumn("f_score", f).withColumn("m_score", m)
            .withColumn("total_score", F.col("r_score") + F.col("f_score") + F.col("m_score")))


def status_of(trader_min_qty: float = TRADER_MIN_QTY, trader_ratio: float = TRADER_RATIO):
    """Status column from scores, recency, qty, frequency and is_partner.

    The trader ratio test frequency / qty < ratio is written as
    frequency < ratio * qty, exact and safe when qty is 0.
    """
    qty, freq, rec, tot = F.col("qty"), F.col("frequency"), F.col("recency_days"), F.col("total_score")
    ratio = F.lit(trader_ratio).cast("decimal(10,6)")
    trader = (F.col("is_partner") == 1) | ((qty > trader_min_qty) & (freq.cast("decimal(20,0)") < qty * ratio))
    return (F.when(trader, C.TRADER)
            .when(rec >= 365, C.INACTIVE)
            .when((tot == 3) | (tot.between(6, 7) & (rec > 180)), C.HIGH)
            .when(tot.between(7, 9) & (rec <= 180), C.HERO)
            .otherwise(C.MID))


def with_partner_flag(df: DataFrame, t: Tables) -> DataFrame:
    flags = partner_members(t).withColumn("is_partner", F.lit(1))
    return (df.join(flags, "member_id", "left")
            .withColumn("is_partner", F.coalesce("is_partner", F.lit(0)).cast("int")))


def whole_amount(c: str) -> F.Column:
    """Amount without its fraction; what an int can't hold is reported as the largest int."""
    return F.least(F.col(c), F.lit(2**31 - 1)).cast("int")


def score_and_label(measured: DataFrame, t: Tables, trader_min_qty=TRADER_MIN_QTY,
                    trader_ratio=TRADER_RATIO) -> DataFrame:
    scored = fixed_scores(with_partner_flag(measured, t))
    return scored.withColumn("status", status_of(trader_min_qty, trader_ratio))


SEGMENT_COLUMNS = ["member_id", "recency_days", "frequency", "monetary", "qty", "r_score",
                   "f_score", "m_score", "total_score", "status", "is_partner", "period"]


def segments(t: Tables, end_date=None, start_date=None, as_of=None,
             trader_min_qty=TRADER_MIN_QTY, trader_ratio=TRADER_RATIO) -> DataFrame:
    """Scores, status and partner flag of every member for one period (period = end)."""
    start, end = period_bounds(end_date, start_date, as_of)
    lines = member_lines(t, start, end).withColumn("period", C.lit_date(end))
    out = score_and_label(measures(lines), t, trader_min_qty, trader_ratio)
    return out.withColumn("monetary", F.col("monetary").cast("bigint")).select(*SEGMENT_COLUMNS)


def partner_modes(t: Tables, end_date=None, start_date=None, as_of=None, modes=PARTNER_MODES) -> DataFrame:
    """Segments in which registered partners are left out ('excluded') or have a status of their own ('own_status')."""
    mode = F.explode(F.array(*[F.lit(m) for m in modes])).alias("partner_mode")
    rows = segments(t, end_date, start_date, as_of).withColumn("monetary", whole_amount("monetary")).select(mode, "*")
    partner = F.col("is_partner") == 1
    return (rows.where(~partner | (F.col("partner_mode") == "own_status"))
            .withColumn("status", F.when(partner, PARTNER_STATUS).otherwise(F.col("status"))))


def history(t: Tables, first_month, last_month) -> DataFrame:
    """rfm_segments for the month end of every month in [first_month, last_month].

    One pass: each line is assigned to every period whose 730-day window holds
    it, then all periods are measured together.
    """
    first = C.as_date(first_month).replace(day=1)
    last = C.as_date(last_month).replace(day=1)
    periods = []
    m = first
    while m <= last:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        periods.append(nxt - dt.timedelta(days=1))
        m = nxt
    if not periods:
        raise ValueError("first_month must not be after last_month")
    lines = member_lines(t, periods[0] - dt.timedelta(days=WINDOW_DAYS), periods[-1])
    period_arr = F.array(*[F.lit(p) for p in periods])
    d = F.col("transaction_date")
    lines = lines.withColumn("period", F.explode(F.filter(
        period_arr, lambda p: (d <= p) & (d >= F.date_sub(p, WINDOW_DAYS)))))
    out = score_and_label(measures(lines), t)
    return (out.withColumn("monetary", whole_amount("monetary"))
            .select("period", "member_id", "recency_days", "frequency", "monetary",
                    "total_score", "status", "is_partner"))


def status_by_store(scored: DataFrame, signups: DataFrame) -> DataFrame:
    """Members of each status per period and acquiring store.

    A member belongs to the store of its earliest sign-up that names one (ties:
    smallest store id; undated sign-ups come last).  Members without one are left out.
    """
    store = C.trimmed("referral_from")
    first = F.struct(F.col("signup_date").isNull(), "signup_date", store.alias("store_id"))
    acquired = (signups.where(C.non_blank("referral_from"))
                .groupBy(C.trimmed("member_id").alias("member_id")).agg(F.min(first)["store_id"].alias("store_id")))
    return (scored.select("period", C.trimmed("member_id").alias("member_id"), "status").join(acquired, "member_id")
            .groupBy("period", "store_id", "status").agg(F.count(F.lit(1)).alias("members")))


def segments_by_email(t: Tables, end_date=None, start_date=None, as_of=None) -> DataFrame:
    """Legacy scoring grouped by (member, account email as stored)."""
    start, end = period_bounds(end_date, start_date, as_of)
    accounts = t.member_accounts.select("customer_id", "area_id", "email").dropDuplicates(
        ["customer_id", "area_id"])
    lines = member_lines(t, start, end).join(accounts, ["customer_id", "area_id"], "left")
    txn = transaction_totals(lines.withColumn("period", C.lit_date(end)), ["period", "member_id"])
    group_txn = lines.select("member_id", "email", "transaction_id").distinct()
    last = txn.groupBy("member_id").agg(F.max("last_date").alias("last_date"))
    grouped = (group_txn.join(txn, ["member_id", "transaction_id"])
               .groupBy("member_id", "email")
               .agg(F.count(F.lit(1)).alias("frequency"),
                    F.sum("net").cast(MONEY).alias("monetary"),
                    F.sum("qty").cast(MONEY).alias("qty"))
               .where(F.col("monetary") > 0)
               .join(last, "member_id")
               .withColumn("recency_days", F.datediff(C.lit_date(end), F.col("last_date")).cast("int")))
    flags = partner_emails(t).withColumnRenamed("email", "_pe").withColumn("is_partner", F.lit(1))
    grouped = (grouped.withColumn("_pe", C.norm_email("email"))
               .join(flags, "_pe", "left")
               .withColumn("is_partner", F.coalesce("is_partner", F.lit(0)).cast("int")))
    scored = fixed_scores(grouped).withColumn("status", status_of())
    return scored.select("member_id", "email", "recency_days", "frequency",
                         whole_amount("monetary").alias("monetary"), "qty",
                         "total_score", "status", "is_partner")


def thresholds(t: Tables, end_date=None, start_date=None, as_of=None) -> DataFrame:
    """One row of exact tertile cut-offs of recency (ascending), frequency and monetary (descending)."""
    b = base(t, end_date, start_date, as_of).select("recency_days", "frequency", "monetary").cache()
    n = b.count()
    asked = [("recency_days", [LOW_Q, HIGH_Q]), ("frequency", [1 - LOW_Q, 1 - HIGH_Q]),
             ("monetary", [1 - LOW_Q, 1 - HIGH_Q])]

    def cut_offs(column_fractions):
        return exact_percentiles(b, *column_fractions)

    # The three columns are ranked by independent Spark jobs, submitted together.
    with ThreadPoolExecutor(max_workers=len(asked)) as pool:
        r, f, m = pool.map(cut_offs, asked)
    b.unpersist()
    row = (r[LOW_Q], r[HIGH_Q], f[1 - LOW_Q], f[1 - HIGH_Q], m[1 - LOW_Q], m[1 - HIGH_Q], n)
    return t.spark.createDataFrame(
        [row], "r_33 double, r_67 double, f_33 double, f_67 double, m_33 double, m_67 double, members long")


def thresholds_approx(t: Tables, end_date=None, start_date=None, as_of=None,
                      accuracy: int = 10000) -> DataFrame:
    """Tertile cut-offs by one pass of ``percentile_approx`` (rank error <= n / accuracy)."""
    b = base(t, end_date, start_date, as_of)
    pa = F.percentile_approx
    return b.agg(
        pa(F.col("recency_days").cast("double"), LOW_Q, accuracy).alias("r_33"),
        pa(F.col("recency_days").cast("double"), HIGH_Q, accuracy).alias("r_67"),
        pa(F.col("frequency").cast("double"), 1 - LOW_Q, accuracy).alias("f_33"),
        pa(F.col("frequency").cast("double"), 1 - HIGH_Q, accuracy).alias("f_67"),
        pa(F.col("monetary").cast("double"), 1 - LOW_Q, accuracy).alias("m_33"),
        pa(F.col("monetary").cast("double"), 1 - HIGH_Q, accuracy).alias("m_67"),
        F.count(F.lit(1)).alias("members"))


def percentile_scores(t: Tables, end_date=None, start_date=None, as_of=None,
                      cutoffs: DataFrame | None = None) -> DataFrame:
    """Scores 1-3 against the population's own tertiles (one-row cut-offs broadcast)."""
    b = base(t, end_date, start_date, as_of)
    cut = cutoffs if cutoffs is not None else thresholds(t, end_date, start_date, as_of)
    s = b.crossJoin(F.broadcast(cut.select("r_33", "r_67", "f_33", "f_67", "m_33", "m_67")))
    rec, fr, mo = F.col("recency_days"), F.col("frequency"), F.col("monetary")
    s = (s.withColumn("r_score", F.when(rec <= F.col("r_33"), 3).when(rec <= F.col("r_67"), 2).otherwise(1))
         .withColumn("f_score", F.when(fr <= F.col("f_67"), 1).when(fr <= F.col("f_33"), 2).otherwise(3))
         .withColumn("m_score", F.when(mo <= F.col("m_67"), 1).when(mo <= F.col("m_33"), 2).otherwise(3))
         .withColumn("total_score", F.col("r_score") + F.col("f_score") + F.col("m_score")))
    return s.select("member_id", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score", "total_score")


def status_summary(t: Tables, end_date=None, start_date=None, as_of=None) -> DataFrame:
    seg = segments(t, end_date, start_date, as_of)
    counts = seg.groupBy("status", "period").agg(F.count(F.lit(1)).alias("members"))
    total = counts.agg(F.sum("members").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn("share", F.col("members") / F.col("_all"))
            .select("status", "members", "share", "period"))


def report(t: Tables, end_date=None, start_date=None, as_of=None) -> DataFrame:
    """Segments ordered best status first, then score, recency and member id."""
    seg = segments(t, end_date, start_date, as_of).withColumn("_sr", C.status_rank())
    ranked = global_rank(seg, [F.col("_sr").desc(), F.col("total_score").desc(),
                               F.col("recency_days").asc(), F.col("member_id").asc()], "report_rank")
    return ranked.select("report_rank", "member_id", "recency_days", "frequency",
                         whole_amount("monetary").alias("monetary"),
                         "total_score", "status", "is_partner", "period")


def status_migration(t: Tables, end_a, end_b) -> DataFrame:
    a = segments(t, end_date=end_a).select("member_id", F.col("status").alias("status_from"))
    b = segments(t, end_date=end_b).select("member_id", F.col("status").alias("status_to"))
    both = a.join(b, "member_id", "full")
    return (both.select(F.coalesce("status_from", F.lit("Absent")).alias("status_from"),
                        F.coalesce("status_to", F.lit("Absent")).alias("status_to"))
            .groupBy("status_from", "status_to").agg(F.count(F.lit(1)).alias("members")))


# ---- sinks -------------------------------------------------------------------

def write_segments(segs: DataFrame, path: str) -> None:
    """Append a period to the member-status table; rerunning a period replaces it."""
    (segs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(path))


def write_history(t: Tables, first_month, last_month, path: str) -> list[dt.date]:
    """Write each month-end period as its own partition, skipping periods already written.

    A restarted run resumes at the first period not yet present.  Returns the
    periods written by this call.
    """
    written = []
    m = C.as_date(first_month).replace(day=1)
    last = C.as_date(last_month).replace(day=1)
    while m <= last:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        period = nxt - dt.timedelta(days=1)
        folder = f"{path}/period={period.isoformat()}"
        if not path_exists(t.spark, f"{folder}/_SUCCESS"):
            part = segments(t, end_date=period).drop("period")
            part.write.mode("overwrite").parquet(folder)
            written.append(period)
        m = nxt
    return written


def export_report(rep: DataFrame, path: str) -> None:
    """Ordered report as header CSV (UTF-8), rows in report_rank order across files."""
    rep.orderBy("report_rank").write.mode("overwrite").option("header", True).csv(path)


# ---- registered queries: (spark, table folder) -> DataFrame ------------------

def rfm_partner_modes(spark: SparkSession, data_dir: str, end_date=None, start_date=None, as_of=None,
                      modes=PARTNER_MODES) -> DataFrame:
    return partner_modes(Tables(spark, data_dir), end_date, start_date, as_of, modes)


def rfm_base(spark: SparkSession, data_dir: str, end_date=None, start_date=None, as_of=None) -> DataFrame:
    return base(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_segments(spark: SparkSession, data_dir: str, end_date=None, start_date=None, as_of=None) -> DataFrame:
    return segments(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_segments_by_email(spark: SparkSession, data_dir: str, end_date=None, start_date=None,
                          as_of=None) -> DataFrame:
    return segments_by_email(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_thresholds(spark: SparkSession, data_dir: str, end_date=None, start_date=None, as_of=None) -> DataFrame:
    return thresholds(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_thresholds_approx(spark: SparkSession, data_dir: str, end_date=None, start_date=None,
                          as_of=None) -> DataFrame:
    return thresholds_approx(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_percentile(spark: SparkSession, data_dir: str, end_date=None, start_date=None, as_of=None) -> DataFrame:
    return percentile_scores(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_status_summary(spark: SparkSession, data_dir: str, end_date=None, start_date=None,
                       as_of=None) -> DataFrame:
    return status_summary(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_report(spark: SparkSession, data_dir: str, end_date=None, start_date=None, as_of=None) -> DataFrame:
    return report(Tables(spark, data_dir), end_date, start_date, as_of)


def rfm_status_migration(spark: SparkSession, data_dir: str, end_a="2024-11-30",
                         end_b="2025-05-31") -> DataFrame:
    return status_migration(Tables(spark, data_dir), end_a, end_b)


def rfm_monthly_history(spark: SparkSession, data_dir: str, first_month="2024-06-01",
                        last_month="2025-05-01") -> DataFrame:
    return history(Tables(spark, data_dir), first_month, last_month)


def rfm_status_by_store_month(spark: SparkSession, data_dir: str, first_month="2024-06-01",
                              last_month="2025-05-01") -> DataFrame:
    t = Tables(spark, data_dir)
    return status_by_store(history(t, first_month, last_month), t.member_signups)
