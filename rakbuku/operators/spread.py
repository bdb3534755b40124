"""Keeps tasks small however large a table grows.

Spark deals a shuffle to a set number of tasks, so each of them holds more rows,
and its grouping more memory, as a table grows.  Here their number grows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

#: Rows that one task groups, about.
TASK_ROWS = 250_000


def tasks_for(rows: int, each: int = TASK_ROWS) -> int:
    """How many tasks to deal so many rows to."""
    return -(-rows // each)


def spread(df: DataFrame, tasks: int, *keys: str | Column) -> DataFrame:
    """``df`` dealt by ``keys`` to ``tasks`` tasks, or to as many as any shuffle has if that is more."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def growing(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that is dealt to tasks, never sent whole through the driver.

    Spark guesses from the size of compressed files how large a table is, and texts
    are often many times that.
    """
    return df.hint("merge")
