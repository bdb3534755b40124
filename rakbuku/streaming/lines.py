"""Arriving tables as streams, and what is new in each micro-batch of them.

Spark's own streaming deduplication tells new keys from known ones.  Its state
is spread by hash over the shuffle partitions and never forgets a key, so a
copy counts once however late it comes and in whatever order files are read.
The state grows with the number of keys; it is kept on disk by RocksDB unless
the session names another state store.

Each micro-batch is folded to a small table under ``<table>/epoch=<id>``.  A
replayed epoch overwrites its own folder, so a restart never counts twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rakbuku.sources.tables import SCHEMAS, table_path
from rakbuku.sources.workspace import is_file

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start_fold(rows: DataFrame, keys: list[str], fold: Callable[[DataFrame], DataFrame], table: str,
               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fold the first row of every key of a stream into ``table``, one folder per micro-batch."""
    if rows.sparkSession.conf.get(STATE_STORE, None) is None:
        rows.sparkSession.conf.set(STATE_STORE, ROCKSDB)

    def write(batch: DataFrame, epoch_id: int) -> None:
        fold(batch).write.mode("overwrite").parquet(os.path.join(table, f"epoch={epoch_id}"))

    writer = rows.dropDuplicates(keys).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
