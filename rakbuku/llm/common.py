"""What several operators share: the word rule, ASCII lower-casing and table reading."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ascii_lower(c: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def id_bucket(c: Column, buckets: int) -> Column:
    """Stable bucket of an id, from the CRC-32 of its decimal text."""
    return F.crc32(c.cast("string").cast("binary")) % buckets
