"""Removal of lines that repeat across documents, such as menus, notices and signatures.

A line's key is the line without outer blanks, A-Z in lower case.  Keys of at
least ``min_chars`` characters that stand in ``min_docs`` documents or more lose
their lines everywhere but in the largest document id that holds them; there all
of them stay.

Keys travel as 128-bit hashes, range-partitioned and sorted by key, document
(largest first) and line, so each task streams its rows once and knows a key's
first document when it meets it.  The ranges also cut through a single key:
however common a line is, its rows spread over many tasks.  What a task can't
know about the first and last key of its range comes from a table with two rows
per partition.  The result is one bitmap of kept lines per document, not text.

Null texts count as one empty line; null ids rank below all others, as one
document.  Rows that share an id count as one document, and each gets a bitmap
of its own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm.common import read
from rakbuku.sources.workspace import ensure_checkpoint_dir

MIN_CHARS = 20
MIN_DOCS = 3
BLANKS = b" \t\n\x0b\x0c\r"
#: Stands for a null id.
NO_ID = -(1 << 63)

LINES = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc", pa.int64()), ("copy", pa.int64()),
                   ("line", pa.int32())])
EDGES = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("docs", pa.list_(pa.int64()))])
DROPPED = pa.schema([("doc", pa.int64()), ("copy", pa.int64()), ("line", pa.int32())])


def _key(id_col: str, text_col: str) -> list[Column]:
    """What tells rows apart: the id and, for rows that share one, the text."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("copy")]


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, copies, numbers = [], [], [], []
            for doc, copy, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for number, line in enumerate((text or b"").lower().split(b"\n")):
                    key = line.strip(BLANKS)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        copies.append(copy)
                        numbers.append(number)
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1])),
                 pa.array(docs, pa.int64()), pa.array(copies, pa.int64()), pa.array(numbers, pa.int32())],
                schema=LINES)
    return run


def _edge_docs(min_docs: int):
    """The first and the last key of a partition, each with its largest ``min_docs`` documents there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None  # (key, documents)
        for batch in batches:
            high, low, doc = (batch.column(i).to_numpy() for i in range(3))
            if not len(high):
                continue
            starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            for start, end in zip(starts[[0, -1]][:len(starts)], np.r_[starts[1:], len(high)][[0, -1]]):
                key, docs = (int(high[start]), int(low[start])), np.unique(doc[start:end])[-min_docs:].tolist()
                first = first or (key, docs)
                first, last = ((key, sorted({*edge[1], *docs})[-min_docs:]) if edge and edge[0] == key else edge
                               for edge in (first, last))
                if last is None or last[0] != key:
                    last = (key, docs)
        found = [edge for edge in (first, last) if edge is not None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0] for key, _ in found], pa.int64()), pa.array([key[1] for key, _ in found], pa.int64()),
             pa.array([docs for _, docs in found], pa.list_(pa.int64()))], schema=EDGES)
    return run


def _repeats(edges: dict[tuple[int, int], int | None], min_docs: int):
    """Lines to drop, from rows sorted by key and then by document, largest first.

    ``edges`` maps the keys that may go on in another partition to the document
    that keeps them, or to None if too few documents hold them.
    """
    edge_highs = np.array([high for high, _ in edges], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, docs = None, None, 0  # the key that the last batch ended with, its last document, documents so far
        held: list[tuple] = []  # its lines that go if enough documents follow
        for batch in batches:
            high, low, ids, copies, lines = (batch.column(i).to_numpy() for i in range(5))
            if not len(high):
                continue
            goes_on = key == (high[0], low[0])
            new_key = np.r_[not goes_on, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            new_doc = new_key | np.r_[not goes_on or doc != ids[0], ids[1:] != ids[:-1]]
            group = np.cumsum(new_key) - int(new_key[0])  # 0 for the first key of the batch
            seen = np.cumsum(new_doc)
            before = np.r_[0, seen[np.flatnonzero(new_key[1:]) + 1] - 1]  # documents of earlier keys
            nth = seen - before[group]
            if goes_on:
                nth[group == 0] += docs
            ends = np.r_[np.flatnonzero(new_key[1:]), len(high) - 1]
            common = nth[ends] >= min_docs
            drop = (nth > 1) & common[group]
            if held and (not goes_on or common[0] or len(ends) > 1):
                if goes_on and common[0]:
                    yield from held
                held = []
            at_edge = np.isin(high, edge_highs)
            for place in np.flatnonzero(at_edge & np.r_[True, new_key[1:]]):
                known = (int(high[place]), int(low[place]))
                if known in edges:
                    rows = group == group[place]
                    drop[rows] = edges[known] is not None and ids[rows] != edges[known]
            key, doc, docs = (high[-1], low[-1]), ids[-1], int(nth[-1])
            if not common[-1] and (int(high[-1]), int(low[-1])) not in edges:
                later = (group == group[-1]) & (nth > 1)
                if later.any():
                    held.append(_batch(ids, copies, lines, later))
            yield _batch(ids, copies, lines, drop)
    return run


def _batch(ids, copies, lines, rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(copies[rows]), pa.array(lines[rows])],
                                      schema=DROPPED)


def kept_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
               min_docs: int = MIN_DOCS) -> DataFrame:
    """Bitmaps of the lines that stay, for every document that loses some.

    Columns: doc (the id), copy (hash of the text, for rows that share an id),
    keep and n_dropped.  ``keep`` lists 64-line blocks as (block, bits), bit i of
    block b standing for line 64 * b + i; blocks that it doesn't list stay whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*_key(id_col, text_col), F.col(text_col).cast("binary").alias("text"))
    order = ["high", "low", F.desc("doc"), "copy", "line"]
    rows = (texts.mapInArrow(_hash_lines(min_chars), "high long, low long, doc long, copy long, line int")
            .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint())
    holders: dict[tuple[int, int], set[int]] = {}
    for high, low, found in rows.mapInArrow(_edge_docs(min_docs), "high long, low long, docs array<long>").collect():
        holders.setdefault((high, low), set()).update(found)
    edges = {key: max(found) if len(found) >= min_docs else None for key, found in holders.items()}
    dropped = rows.mapInArrow(_repeats(edges, min_docs), "doc long, copy long, line int")
    blocks = (dropped.groupBy("doc", "copy", F.expr("line div 64").cast("int").alias("block"))
              .agg(F.expr("bit_or(shiftleft(1L, line % 64))").alias("gone")))
    return blocks.groupBy("doc", "copy").agg(
        F.array_sort(F.collect_list(F.struct("block", F.bitwise_not("gone").alias("bits")))).alias("keep"),
        F.sum(F.bit_count("gone")).cast("long").alias("n_dropped"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` lets stay; a null bitmap keeps all."""
    whole = F.lit(-1).cast("long")
    # The listed blocks with the gaps between them filled, so that a line's block is found by its number.
    bits = F.flatten(F.transform(keep, lambda b, i: F.concat(
        F.array_repeat(whole, b["block"] - F.when(i == 0, 0).otherwise(keep[i - 1]["block"] + 1)), F.array(b["bits"]))))
    lines = F.split(text, "\n", -1)
    once = F.array(F.struct(lines.alias("lines"), bits.alias("bits")))  # so that no line computes them again
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.flatten(F.transform(once, lambda p: F.filter(
        p["lines"], lambda _, i: F.coalesce(F.getbit(F.get(p["bits"], F.floor(i / 64).cast("int")), i % 64), F.lit(1))
        == 1))), "\n"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with two columns: ``row``, each document as given, and ``found`` (n_lines, n_dropped, kept).

    Texts only move if the bitmaps are too many for Spark to broadcast.
    """
    keep = kept_lines(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("row"), *_key(id_col, text_col),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.join(keep, ["doc", "copy"], "left").select("row", F.struct(
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        kept_text(F.col("text"), F.col("keep")).alias("kept")).alias("found"))


def documents_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document of a folder has and loses, and the SHA-256 of what stays."""
    done = without_repeated_lines(read(spark, data_dir, "documents"))
    return done.select("row.doc_id", "found.n_lines", "found.n_dropped", F.sha2("found.kept", 256).alias("kept_sha256"))
