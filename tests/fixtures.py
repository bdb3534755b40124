"""Small hand-made tables written as parquet with the declared schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from rakbuku.sources.tables import SCHEMAS, Tables


def make_tables(spark: SparkSession, **rows) -> Tables:
    """Write the given rows (lists of dicts) per table; every other table is empty."""
    folder = tempfile.mkdtemp(prefix="rakbuku-fixture-")
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return Tables(spark, folder)
