"""Tables that a stream keeps up to date: the latest row of every key.

Each micro-batch adds its own latest rows under ``batch=<id>`` and never reads
older ones.  After every ``SNAPSHOT_EVERY`` batches the latest row of each key goes
into a snapshot, so a reader needs only the newest snapshot and what came after.

The latest row is the one with the greatest version, whatever the order in which
rows arrive.  A replayed batch overwrites its own folder.  So batch limits, copies
and restarts leave the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rakbuku.sources.workspace import finished_folders

SNAPSHOT_EVERY = 10


def latest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key, that with the greatest version (nulls are lowest)."""
    rest = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*version))
    return rows.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def read(spark: SparkSession, table: str, keys: Sequence[str], version: Sequence[str],
         up_to: int | None = None) -> DataFrame:
    """The table as of its last finished batch, or as of batch ``up_to``."""
    found = [(kind, int(number)) for kind, _, number in (name.partition("=") for name in finished_folders(spark, table))
             if up_to is None or int(number) <= up_to]
    start = max((number for kind, number in found if kind == "snapshot"), default=-1)
    parts = [f"{table}/batch={number}" for kind, number in sorted(found) if kind == "batch" and number > start]
    if start >= 0:
        parts.append(f"{table}/snapshot={start}")
    return latest(spark.read.parquet(*parts), keys, version)


def add(batch: DataFrame, number: int, table: str, keys: Sequence[str], version: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Adds a micro-batch to the table."""
    latest(batch, keys, version).write.mode("overwrite").parquet(f"{table}/batch={number}")
    if number % snapshot_every == snapshot_every - 1:
        # Earlier snapshots only: a replayed batch must not read the one that it writes.
        before = read(batch.sparkSession, table, keys, version, up_to=number - 1) if number else None
        now = batch.sparkSession.read.parquet(f"{table}/batch={number}")
        (latest(now.unionByName(before) if before else now, keys, version)
         .write.mode("overwrite").parquet(f"{table}/snapshot={number}"))


def start(rows: DataFrame, prepare, table: str, checkpoint: str, keys: Sequence[str], version: Sequence[str],
          available_now: bool = True) -> StreamingQuery:
    """Streams ``prepare(batch)`` of every micro-batch of ``rows`` into the table."""
    writer = (rows.writeStream.foreachBatch(lambda batch, number: add(prepare(batch), number, table, keys, version))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()
