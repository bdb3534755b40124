"""Import of CSV exports: surveys, marketplace listings and labelled names, many files in one job.

Every file has its own header, and may order, leave out or add columns.  Lines are
taken apart by built-in expressions, joined to their file's header, and brought
into the column order of the table that the file feeds.  ``publish`` writes the
tables with their declared types, sets malformed lines aside with a reason and
counts both for each file.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.plans import survey
from rakbuku.sources.tables import SCHEMAS, Tables
from rakbuku.sources.workspace import path_exists

#: Kinds of export by their telling column, the first that a header has; and the table that each feeds.
KINDS = {"survey": ("response_id", "survey_answers"), "listing": ("listing_id", "marketplace_listings"),
         "name": ("customer_name", "labelled_names")}
# A field without comma or quote, or one in quotes with inner quotes doubled.
FIELD = r'''(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'''
BYTE_ORDER_MARK = "﻿"


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files at ``path``, a file, folder or pattern, as file_name, line_num (from 1) and line.

    A file is read whole by one task, so it must stay below 2 GB.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"), "value")
    lines = files.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("place", "line"))
    return lines.select("file_name", (F.col("place") + 1).cast("long").alias("line_num"), "line")


def well_formed(line: Column) -> Column:
    return line.rlike(rf"^{FIELD}(?:,{FIELD})*+$")


def fields_of(line: Column) -> Column:
    """The fields of a well-formed line, without their quotes and outer spaces."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), 1)
    return F.transform(quoted, lambda f: F.trim(F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)))


def headers(lines: DataFrame) -> DataFrame:
    """Per file of a known kind: its kind, number of fields, and where it has the columns of its table."""
    line = F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "")
    names = F.transform(fields_of(line), lambda f: F.lower(f))
    files = lines.where((F.col("line_num") == 1) & well_formed(line)).select("file_name", names.alias("names"))
    kind = F.coalesce(*[F.when(F.array_contains("names", key), kind) for kind, (key, _) in KINDS.items()])
    places = reduce(lambda so_far, k: so_far.when(F.col("kind") == k, F.array(*[
        F.array_position("names", c.name) for c in SCHEMAS[KINDS[k][1]]])), KINDS, F.when(F.lit(False), None))
    return (files.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("file_name", "kind", F.size("names").alias("width"), places.alias("places")))


def parsed(lines: DataFrame) -> DataFrame:
    """Every line but headers and blank ones, of files of a known kind: file_name, line_num, line, kind, fields, reason.

    ``fields`` follow the columns of the kind's table; empty ones and columns that the
    file lacks are null.  ``reason`` tells what is wrong with a line, null if nothing is.
    """
    rows = lines.where((F.col("line_num") > 1) & (F.trim("line") != ""))
    rows = (rows.join(headers(lines), "file_name")
            .withColumn("values", F.when(well_formed(F.col("line")), fields_of(F.col("line")))))
    ordered = F.transform("places", lambda at: F.when(at > 0, F.nullif(F.get("values", (at - 1).cast("int")), F.lit(""))))
    rows = rows.withColumn("fields", ordered)
    number = F.element_at("fields", 1)  # the id comes first in the tables that have one
    reason = (F.when(F.col("values").isNull(), "misplaced quote")
              .when(F.size("values") < F.col("width"), "too few fields")
              .when(F.size("values") > F.col("width"), "too many fields")
              .when((F.col("kind") != "name") & ~F.coalesce(number.rlike("^[0-9]+$"), F.lit(False)), "no numeric id"))
    return rows.select("file_name", "line_num", "line", "kind", "fields", reason.alias("reason"))


def typed(rows: DataFrame, kind: str) -> DataFrame:
    """The good rows of one kind as a table, with the file and line that each came from."""
    columns = [F.get("fields", F.lit(i)).try_cast(c.dataType).alias(c.name)
               for i, c in enumerate(SCHEMAS[KINDS[kind][1]])]
    return rows.where((F.col("kind") == kind) & F.col("reason").isNull()).select("file_name", "line_num", *columns)


def publish(lines: DataFrame, root: str) -> DataFrame:
    """Writes the tables, the recoded survey labels and the rejected lines of some files below ``root``.

    Nothing written before is changed.  What counts is each file's latest import, as
    listed in ``imports``, which is written last; ``current`` reads it.  Returns
    file_name, read, published and rejected, the numbers of lines.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    rows = parsed(lines)
    # An id of digits can still be too long for its column.
    too_long = F.element_at("fields", 1).try_cast("long").isNull() & (F.col("kind") != "name")
    rows = rows.withColumn("reason", F.coalesce("reason", F.when(too_long, "id too long")))
    for kind, (_, table) in KINDS.items():
        typed(rows, kind).write.parquet(f"{root}/{table}/run={run}")
    labels = survey.recoded(typed(rows, "survey"), "file_name", "line_num")
    labels.write.partitionBy("file_name").parquet(f"{root}/survey_labels/run={run}")
    rejected = rows.where(F.col("reason").isNotNull())
    rejected.select("file_name", "line_num", "line", "reason").write.parquet(f"{root}/rejected/run={run}")
    before = f"{root}/imports"
    number = spark.read.parquet(before).agg(F.max("number")).first()[0] + 1 if path_exists(spark, before) else 1
    counts = (headers(lines).select("file_name").join(rows, "file_name", "left").groupBy("file_name").agg(
        F.count("line").alias("read"), F.count_if(F.col("line").isNotNull() & F.col("reason").isNull()).alias("published"),
        F.count("reason").alias("rejected")))
    counts.withColumn("number", F.lit(number)).write.parquet(f"{before}/run={run}")
    return spark.read.parquet(f"{before}/run={run}").drop("number")


def current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """What the latest import of every file brought to a table below ``root``."""
    latest = (spark.read.parquet(f"{root}/imports").groupBy("file_name")
              .agg(F.max_by("run", "number").alias("run")))
    return spark.read.parquet(f"{root}/{table}").join(latest, ["file_name", "run"], "left_semi").drop("run")


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good lines of all exports in a folder's ``export_lines``."""
    rows = parsed(Tables(spark, data_dir).export_lines)
    return rows.where(F.col("reason").isNull()).select("file_name", "line_num", "kind", "fields")
