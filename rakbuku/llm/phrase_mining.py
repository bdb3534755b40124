"""The words that belong together in each language, by how much more often they meet than by chance.

A phrase of two to ``max_words`` words within one stretch of text (no punctuation
inside) scores floor(1000 * a * n / (l * r)) at every place where it can be cut in
two: a, l and r are the counts of the phrase and of its parts, n is the number of
all words of the language.  Its lowest-scoring cut counts.  Phrases rarer than
``min_count`` don't count, nor do those that only ever occur inside one longer phrase.

The search is best-first.  No phrase that begins or ends with a word of count f can
score above 1000 * n / f, so the rarest words promise most, and phrases grow from
them first: pairs, then from frequent pairs everything longer.  Where that yields
``top`` phrases of a language, the last one's score tells how common a word can be
and still matter; a second search adds the words up to that count, or all of them
where there were too few phrases.  Then nothing left out could enter the result.

Counting runs inside tasks, which pass on sums.  To know promising words and
frequent pairs, tasks hold two tables of a fixed size, indexed by hash.  Words that
share a slot cost some needless counting, and change no result.

A null text counts as empty, a null language as ``und``; ids play no part, and
repeated rows count as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.llm.common import read
from rakbuku.sources.workspace import new_run_dir

TOP = 2000
MIN_COUNT = 100
MAX_WORDS = 5
#: Words up to this many times ``min_count`` take part in the first search.
FIRST_REACH = 16
#: Slots of each table that tasks hold.
SLOTS = 1 << 22
#: Different phrases that a task counts before it passes them on.
HELD = 120_000
#: Languages whose lookups a task remembers at a time.
LANGS_HELD = 8
#: Texts that a task takes apart at once, in bytes.
SLICE = 1 << 20

BREAKS = re.compile(rb"[.,;:!?\n\x0b\x0c\r]+")
BREAK = b"."  # can't be a word, as it ends a stretch
COUNTS = "lang string, words int, phrase string, n long"
#: When a word's phrases are counted: in the first search, the second, or never.
FIRST, SECOND, OUTSIDE, RARE = 1, 2, 3, 4


def _stretches(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``SLICE`` bytes, cut only where no phrase can run on."""
    start = 0
    while len(text) - start > SLICE and (cut := BREAKS.search(text, start + SLICE)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def _count(take: Callable[[str, list[bytes]], Iterator[tuple[int, Iterator[bytes]]]]):
    """A task that counts what ``take`` finds in the words of a language's texts, as (words, phrases)."""

    def batch_of(counts: dict[tuple[str, int], Counter]) -> pa.RecordBatch:
        rows = [(lang, words, phrase, n) for (lang, words), held in counts.items() for phrase, n in held.items()]
        lang, words, phrase, n = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(words, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64())], names=["lang", "words", "phrase", "n"])

    def slices(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
        texts: dict[str, list[bytes]] = defaultdict(list)
        sizes: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _stretches(text.as_py()):
                texts[lang].append(part)
                sizes[lang] += len(part)
                if sizes[lang] > SLICE:
                    yield lang, texts.pop(lang)
                    del sizes[lang]
        yield from texts.items()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, texts in slices(batch):
                words = BREAKS.sub(b" . ", b".".join(texts).lower()).split()
                for size, phrases in take(lang, words):
                    counts[lang, size].update(phrases)
                if sum(map(len, counts.values())) > HELD:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)
    return run


def _slot(lang: Column, phrase: Column) -> Column:
    return F.crc32(F.concat_ws("\n", lang, phrase).cast("binary")) % SLOTS


def _table(marks: DataFrame, empty: int) -> np.ndarray:
    """One byte per slot: the smallest ``mark`` of (lang, phrase, mark) rows that fall there, else ``empty``."""
    found = marks.groupBy(_slot(F.col("lang"), F.col("phrase")).cast("int").alias("slot")).agg(
        F.min("mark").cast("byte").alias("mark")).toArrow()
    table = np.full(SLOTS, empty, dtype=np.int8)
    table[found["slot"].to_numpy()] = found["mark"].to_numpy()
    return table


class _Marks(dict):
    """Looks up words or pairs of one language in a table, and remembers the most recent ones."""

    def __init__(self, lang: str, table: np.ndarray):
        super().__init__()
        self.start, self.table = crc32(lang.encode() + b"\n"), table

    def __missing__(self, phrase: bytes) -> int:
        if len(self) > HELD:
            self.clear()
        mark = self[phrase] = int(self.table[crc32(phrase, self.start) % SLOTS])
        return mark

    def of(self, phrases: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, phrases), dtype=np.int8, count=len(phrases))


def _all_words(lang: str, words: list[bytes]) -> Iterator[tuple[int, Iterator[bytes]]]:
    yield 1, (word for word in words if word != BREAK)


def _marks(lang: str, phrases: list[bytes], table: np.ndarray, known: dict[str, _Marks]) -> np.ndarray:
    if lang not in known:
        if len(known) >= LANGS_HELD:
            known.clear()
        known[lang] = _Marks(lang, table)
    known[lang][BREAK] = RARE
    return known[lang].of(phrases)


def _pairs(table: np.ndarray, search: int):
    """Pairs of frequent words whose more promising word belongs to this search."""
    known: dict[str, _Marks] = {}

    def take(lang: str, words: list[bytes]) -> Iterator[tuple[int, Iterator[bytes]]]:
        marks = _marks(lang, words, table, known)
        found = np.flatnonzero((np.minimum(marks[:-1], marks[1:]) == search) & (np.maximum(marks[:-1], marks[1:]) < RARE))
        yield 2, (words[i] + b" " + words[i + 1] for i in found.tolist())
    return take


def _longer(table: np.ndarray, pairs: np.ndarray, search: int, max_words: int):
    """Phrases of three words or more whose pairs are all frequent, as far as they were counted."""
    known: dict[str, _Marks] = {}
    known_pairs: dict[str, _Marks] = {}

    def take(lang: str, words: list[bytes]) -> Iterator[tuple[int, Iterator[bytes]]]:
        marks = _marks(lang, words, table, known)
        joined = np.maximum(marks[:-1], marks[1:]) < RARE
        counted = np.flatnonzero(joined & (np.minimum(marks[:-1], marks[1:]) <= search))
        joined[counted] = _marks(lang, [words[i] + b" " + words[i + 1] for i in counted.tolist()], pairs, known_pairs) == 1
        whole = joined
        for size in range(3, max_words + 1):
            whole = whole[:-1] & joined[size - 2:]
            ends = np.minimum(marks[:len(whole)], marks[size - 1:])
            yield size, (b" ".join(words[i:i + size]) for i in np.flatnonzero(whole & (ends == search)).tolist())
    return take


def _frequent(texts: DataFrame, take, min_count: int) -> DataFrame:
    return (texts.mapInArrow(_count(take), COUNTS).groupBy("lang", "words", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The score, l and r of every phrase's lowest-scoring cut; without phrases inside an equally frequent one.

    ``phrases`` holds words too.  ``totals`` gives n and ``reach`` of each language;
    phrases that begin or end with a more common word than that are left out.
    """
    parts = F.split("phrase", " ")

    def words(first: Column | int, count: Column) -> Column:
        return F.array_join(F.slice(parts, first, count), " ")

    longer = phrases.where("words > 2")
    inside = reduce(DataFrame.union, [longer.select("lang", words(first, F.col("words") - 1).alias("phrase"), "n")
                                      for first in (1, 2)])
    most = inside.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = (phrases.where("words > 1").join(most, ["lang", "phrase"], "left")
            .where(F.col("inside").isNull() | (F.col("inside") < F.col("n"))))
    counts = phrases.select("lang", "phrase", "n")
    cut = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1))
                      .alias("k"), "words")
    cut = cut.select("*", words(1, F.col("k")).alias("left"), words(F.col("k") + 1, F.col("words") - F.col("k"))
                     .alias("right"))
    cut = (cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
           .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
           .join(totals, "lang"))
    score = F.expr("(1000 * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)))"
                   " div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    return (cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n", "words")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"), F.count(F.lit(1)).alias("cuts"),
                 F.max(F.when((F.col("k") == 1) & (F.col("l") > F.col("reach")), True)
                       .when((F.col("k") == F.col("words") - 1) & (F.col("r") > F.col("reach")), True)).alias("beyond"))
            .where("cuts = words - 1 and beyond is null").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def _top(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, chosen in parts first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.crc32(F.col("phrase").cast("binary")) % 64).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP,
            min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, first_reach: int = FIRST_REACH) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    every = stored(_frequent(texts, _all_words, 1), "words")
    totals = stored(every.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    frequent = every.where(F.col("n") >= min_count)
    found = frequent

    def search(number: int, reach: DataFrame, texts: DataFrame) -> DataFrame:
        """Counts the phrases of the words up to each language's ``reach``, less those of an earlier search."""
        mark = (F.when(F.col("n") <= min_count * first_reach, FIRST).when(F.col("n") <= F.col("reach"), number)
                .otherwise(OUTSIDE))
        table = _table(frequent.join(reach, "lang", "left").select("lang", "phrase", mark.alias("mark")), RARE)
        stored(_frequent(texts, _pairs(table, number), min_count), f"pairs{number}")
        pairs = spark.read.parquet(*[f"{folder}/pairs{i}" for i in range(1, number + 1)])
        frequent_pairs = _table(pairs.select("lang", "phrase", F.lit(1).alias("mark")), 0)
        longer = stored(_frequent(texts, _longer(table, frequent_pairs, number, max_words), min_count), f"longer{number}")
        return found.union(spark.read.parquet(f"{folder}/pairs{number}")).union(longer)

    def result(name: str, reach: DataFrame) -> DataFrame:
        first = F.lit(min_count * first_reach)
        limits = totals.join(reach, "lang", "left").withColumn("reach", F.greatest("reach", first))
        return stored(_top(_scored(found, limits), top), name)

    none = totals.select("lang", F.lit(0).cast("long").alias("reach"))
    found = search(FIRST, none, texts)
    best = result("first", none)
    # A word of this count can still match the last score found; all words can while phrases are missing.
    last = best.where(F.col("rank") == top).select("lang", F.expr("1000 * CAST(n AS DECIMAL(20,0)) div greatest(score, 1)")
                                                   .alias("needed"))
    common = frequent.groupBy("lang").agg(F.max("n").alias("most"))
    reach = stored(common.join(last, "lang", "left").select("lang", F.least("most", "needed").alias("reach"))
                   .where(F.col("reach") > min_count * first_reach), "reach")
    if reach.isEmpty():
        return best
    found = search(SECOND, reach, texts.join(reach, "lang", "left_semi"))
    return result("second", reach)


def documents_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of a folder's documents, 2000 for each language."""
    return phrases(read(spark, data_dir, "documents"))
