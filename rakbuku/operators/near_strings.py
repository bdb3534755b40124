"""All pairs of strings within an edit distance that grows with their length.

Titles are made of few common words, so near ones can't be told by a shared piece
of text: nearly every piece is shared by very many others.  Strings are dealt into
cells of like length instead, and cells whose lengths allow near pairs are compared
in tasks of equal size.  A string is marked by how often it holds each character,
and each two neighbouring ones, in a few machine words.  An edit changes few of
these marks, so counting those that differ rules out almost all pairs in a few
nanoseconds and loses none.  The pairs left are compared in full, but for what both
begin and end with, which never changes their distance.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakbuku.operators.ranking import top_ties
from rakbuku.operators.spread import growing
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Strings of up to 50 characters in one cell; longer ones count as several.
CELL = 5000
#: Pairs of strings whose marks are compared at a time.
BLOCK = 32_000
#: Tasks that pairs of cells are dealt to at most.
MAX_TASKS = 2000
LIKELY = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("x", pa.string()), ("y", pa.string()),
                    ("edits", pa.int64()), ("size", pa.int64())])


def _texts(strings: DataFrame, column: str) -> DataFrame:
    ensure_checkpoint_dir(strings.sparkSession)
    return (strings.select(F.col(column).alias("s")).where("length(s) > 0").distinct()
            .withColumns({"size": F.length("s"), "id": F.monotonically_increasing_id()}).checkpoint())


def _dealt(texts: DataFrame, cell: int) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Texts with the number of their ``cell``, and the least and greatest length in each cell."""
    cells: list[tuple[int, int]] = []
    places, room = [], 0
    for size, n in texts.groupBy("size").count().orderBy("size").collect():
        weight = n * -(-size // 50)
        parts = min(n, -(-weight // cell))
        if weight <= room and size * 4 <= cells[-1][0] * 5:
            cells[-1] = (cells[-1][0], size)
        else:
            cells += [(size, size)] * parts
            room = cell if parts == 1 else 0
        places.append((size, len(cells) - parts, parts))
        room -= min(weight, room)
    known = texts.sparkSession.createDataFrame(places, "size int, first int, parts int")
    number = F.col("first") + F.pmod(F.xxhash64("s"), F.col("parts")).cast("int")
    return texts.join(F.broadcast(known), "size").select("id", "s", number.alias("cell")), cells


def _marks(strings: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of machine words with a bit for the nth time that a string holds a character, or two neighbouring ones."""
    chars = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(strings)), sizes)
    inside = row[:-1] == row[1:]

    def marked(row: np.ndarray, held: np.ndarray, place, bits: int) -> np.ndarray:
        keys = np.sort(row << 42 | held)
        row, held, at = keys >> 42, keys & (1 << 42) - 1, np.arange(len(keys))
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        nth = at - np.maximum.accumulate(np.where(new, at, 0))
        found = np.zeros((len(strings), bits), dtype=bool)
        found[row, place(held, nth)] = True
        return np.packbits(found, axis=1).view(np.uint64)

    return (marked(row, chars, lambda c, nth: c % 32 * 8 + np.minimum(nth, 7), 256),  # no two letters a-z share a bit
            marked(row[:-1][inside], (chars[:-1] << 21 | chars[1:])[inside],
                   lambda c, nth: (c % 1_000_003 * 7919 + nth * 104_729) % 1021, 1024))


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many marks differ; the last axis holds a string's machine words."""
    return sum(np.bitwise_count(a[..., n] ^ b[..., n]).astype(np.uint16) for n in range(a.shape[-1]))


def _letters(strings: list[str], end: str) -> list[np.ndarray]:
    """The characters of each string, one row each, forwards and backwards, filled up with ``end``."""
    width = max(map(len, strings)) + 1
    return [np.array([s.ljust(width, end) for s in side], dtype=f"U{width}").view(np.uint32).reshape(-1, width)
            for side in (strings, [s[::-1] for s in strings])]


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """With how many equal characters two rows of letters begin; their ends differ."""
    width = min(a.shape[1], b.shape[1])
    return (a[:, :width] != b[:, :width]).argmax(axis=1)


def _near(left: DataFrame, right: DataFrame, similarity: float, cell: int) -> DataFrame:
    """(a, b, similarity): near pairs of strings, by their ids in ``left`` and ``right``.

    With the same frame on both sides, a pair comes in one order or both, and each string beside itself.
    """
    change = 1 - Decimal(str(similarity))  # 0.2 * 5 is 1 here, but 0.9999999999999998 as 5 * (1 - 0.8)
    part, whole = change.as_integer_ratio()
    ours, our_cells = _dealt(left, cell)
    theirs, their_cells = (ours, our_cells) if right is left else _dealt(right, cell)
    meet = [(i, j) for i, (low, high) in enumerate(our_cells) for j, (least, most) in enumerate(their_cells)
            if (right is not left or i <= j) and high * whole >= least * (whole - part) and most * whole >= low * (whole - part)]
    tasks = max(1, min(len(meet), MAX_TASKS))

    def sent(rows: DataFrame, side: int):
        at = F.broadcast(left.sparkSession.createDataFrame([(n, pair[side]) for n, pair in enumerate(meet)], "meeting int, cell int"))
        # A given number keeps Spark from merging partitions, which are small but take long.
        return rows.join(at, "cell").select("meeting", F.col("id").alias("text_id"), F.col("s").alias("text")).repartition(tasks, "meeting").groupBy("meeting")

    def compared(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            return LIKELY.empty_table()
        texts = [side.column("text").to_pylist() for side in (a, b)]
        sizes, other_sizes = (np.array([len(s) for s in side], dtype=np.int64) for side in texts)
        (chars, twos), (other_chars, other_twos) = _marks(texts[0], sizes), _marks(texts[1], other_sizes)
        ids, other_ids = (side.column("text_id").to_numpy() for side in (a, b))
        letters, other_letters = _letters(texts[0], "\x01"), _letters(texts[1], "\x02")
        found = [LIKELY.empty_table()]
        for size in np.unique(sizes):
            apart = np.abs(other_sizes - size)
            edits = np.maximum(other_sizes, size) * part // whole
            near = np.flatnonzero(apart <= edits)
            # A changed character changes two marks of characters and four of neighbours; an added one, one and three.
            limit, twos_limit = (2 * edits - apart)[near], 4 * edits - apart
            rows, close = np.flatnonzero(sizes == size), np.asfortranarray(other_chars[near])
            step = max(1, BLOCK // max(1, len(near)))
            for start in range(0, len(rows), step):
                some = rows[start:start + step]
                x, y = np.nonzero(_differ(chars[some][:, None], close) <= np.minimum(limit, 256).astype(np.uint16))
                x, y = some[x], near[y]
                few = _differ(twos[x], other_twos[y]) <= twos_limit[y]
                x, y = x[few], y[few]
                begin, end = (_shared(ours[x], theirs[y]) for ours, theirs in zip(letters, other_letters))
                end = np.minimum(end, np.minimum(size, other_sizes[y]) - begin)
                parts = [[side[i][p:q] for i, p, q in zip(at.tolist(), begin.tolist(), (long[at] - end).tolist())]
                         for side, at, long in ((texts[0], x, sizes), (texts[1], y, other_sizes))]
                found.append(pa.table([ids[x], other_ids[y], *parts, edits[y], np.maximum(size, other_sizes[y])], schema=LIKELY))
        return pa.concat_tables(found)

    pairs = sent(ours, 0).cogroup(sent(theirs, 1)).applyInArrow(
        compared, "a long, b long, x string, y string, edits long, size long")
    return (pairs.withColumn("distance", F.expr("levenshtein(x, y, int(edits))")).where("distance >= 0")
            .select("a", "b", (F.lit(1) - F.col("distance") / F.col("size")).alias("similarity")))


def near_pairs(strings: DataFrame, column: str, similarity: float, cell: int = CELL) -> DataFrame:
    """(a, b): each pair of different strings once or more, with 1 - distance / longer length >= ``similarity``.

    ``similarity`` is above 0.  Empty strings are near to none.
    """
    texts = _texts(strings, column)
    found = _near(texts, texts, similarity, cell).where("a != b").select("a", "b")
    for side in ("a", "b"):
        found = found.join(growing(texts.select(F.col("id").alias(side), F.col("s").alias(f"{side}_text"))), side)
    return found.select(F.col("a_text").alias("a"), F.col("b_text").alias("b"))


def nearest(strings: DataFrame, others: DataFrame, column: str, similarity: float, cell: int = CELL) -> DataFrame:
    """(s, other, similarity): for each string the most similar of the ``others``, all of them where several are.

    Strings without one of at least ``similarity`` are missing.  Only those that
    aren't among the others themselves are searched for.
    """
    texts, known = _texts(strings, column), _texts(others, column)
    same = texts.join(growing(known), ["s"], "left_semi").select("s", F.col("s").alias("other"), F.lit(1.0).alias("similarity"))
    new = texts.join(growing(known), ["s"], "left_anti").select("id", "s", "size")
    best = top_ties(_near(new, known, similarity, cell), ["a"], [F.col("similarity").desc()])
    return same.union(best.join(growing(texts.select(F.col("id").alias("a"), "s")), "a")
                      .join(growing(known.select(F.col("id").alias("b"), F.col("s").alias("other"))), "b")
                      .select("s", "other", "similarity"))
