"""Exact deduplication that keeps very frequent texts out of the shuffle.

Every text becomes a SHA-256 digest.  Misra-Gries summaries, one per
partition, find the digests that may be frequent; an exact count over those
few gives each one's verified winner.  The winners, at most ``counters`` rows,
are broadcast and settle their rows on the map side.  Only the remaining
digests, whose groups hold at most 2/``counters`` of all rows, are shuffled.

Texts are equal when identical after lower-casing A-Z; a null text counts as
empty.  Of equal texts the row with the largest id stays (a null id comes
last); of rows that also repeat the id, exactly one stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.llm.common import ascii_lower, read
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Counters of each Misra-Gries summary, and so the most rows ever broadcast.
COUNTERS = 1000


def text_digest(text) -> F.Column:
    """SHA-256 of the normalised text, in lowercase hex."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def frequent_values(values: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Column ``value`` -> at most ``counters`` values, among them all that hold 2/``counters`` of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            if len(held) > counters:  # take the next count from all, so that at most ``counters`` stay
                cut = sorted(held.values(), reverse=True)[counters]
                held = Counter({v: n - cut for v, n in held.items() if n > cut})
        yield pa.RecordBatch.from_pydict({"value": list(held), "n": list(held.values())},
                                         schema=pa.schema([("value", pa.string()), ("n", pa.int64())]))

    return (values.select("value").mapInArrow(summarise, "value string, n long")
            .groupBy("value").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "value").limit(counters).select("value"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per document: id, keep_id (id of the row that stays), group_size, kept, text_sha256."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("_row")).checkpoint()
    top = F.max(F.struct("_id", "_row")).alias("_top")
    suspects = frequent_values(rows.select(F.col("text_sha256").alias("value")), counters)
    winners = (rows.join(F.broadcast(suspects), rows["text_sha256"] == suspects["value"]).groupBy("value")
               .agg(top, F.count(F.lit(1)).alias("group_size")).checkpoint())
    settled = rows.join(F.broadcast(winners), rows["text_sha256"] == winners["value"]).drop("value")
    rest = rows.join(F.broadcast(winners), rows["text_sha256"] == winners["value"], "left_anti")
    group = Window.partitionBy("text_sha256")
    rest = (rest.withColumn("_top", F.max(F.struct("_id", "_row")).over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return settled.unionByName(rest).select(
        F.col("_id").alias(id_col), F.col("_top._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_top._row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          counters: int = COUNTERS) -> DataFrame:
    """``docs`` without the rows that repeat another row's text; all columns stay as they are."""
    found = exact_duplicates(docs, id_col, text_col, counters).checkpoint()
    key = [F.col(id_col).alias("_id"), "text_sha256"]
    stays = found.where("kept").select(*key)
    keyed = docs.withColumn("_digest", text_digest(F.col(text_col)))  # tells apart texts that share an id
    kept = keyed.join(stays, keyed[id_col].eqNullSafe(stays["_id"]) & (keyed["_digest"] == stays["text_sha256"]),
                      "left_semi")
    if found.groupBy(*key).count().where("count > 1").take(1):  # some rows repeat both id and text
        one = Window.partitionBy(id_col, "_digest").orderBy(F.lit(0))
        kept = kept.withColumn("_nth", F.row_number().over(one)).where("_nth = 1").drop("_nth")
    return kept.drop("_digest")


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a folder repeat another one's text, and which row of each group stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))
