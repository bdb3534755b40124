"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come) and normalised.  The exponent is found by
repeated section of that interval: the flattest mixture whose most repeated
source still keeps to a repetition limit, or the mixture with a given entropy.

The weights become a reading order for a budget of tokens.  By default the budget
is as large as it takes to read every document at least once, so mixing loses
nothing; smaller sources are read again, each time whole but for the last,
partial pass.  A smaller budget leaves out the end of the larger sources.  Every source
is a stream of documents in a fixed pseudo-random order, cut into equal
numbers of blocks: each block holds every source in proportion to its weight,
to within a document, and is permuted on its own.

A null source counts as the source with the empty name, a null text as empty;
every text counts one token for its end, so that empty ones take part too.
Rows that repeat an id are documents of their own.  All columns stay, whatever
their names, except older ones named as the four that are added.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.llm.common import WORD, read
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: How often any source may be read, and about how many tokens a block of the reading order holds.
MAX_REPEATS, BLOCK_TOKENS = 2.0, 1_000_000
#: Rows of one source that a task puts in order together, on average.
SLICE_ROWS = 20_000
ADDED = ("mix_pass", "mix_block", "mix_order", "mix_weight")


def find_exponent(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None,
                  sections: int = 32, steps: int = 5) -> float:
    """Exponent for ``shares`` (column ``share``, above 0, adding up to 1).

    With ``entropy`` (in nats) the mixture has that entropy, or the nearest
    that an exponent of 0 to 1 gives.  With ``max_repeats`` it is the smallest exponent at which no
    source is read more than so many times as often as another.
    """
    low, high = 0.0, 1.0
    for _ in range(steps):
        tried = shares.select("share", F.explode(F.array([F.lit(low + (high - low) * i / sections)
                                                          for i in range(sections + 1)])).alias("t"))
        power = F.pow("share", F.col("t"))
        repeats = F.pow("share", F.col("t") - 1)
        found = (tried.groupBy("t")
                 .agg(F.sum(power).alias("z"), F.sum(power * F.col("t") * F.log("share")).alias("s"),
                      (F.max(repeats) / F.min(repeats)).alias("repeats"))
                 .select("t", "repeats", (F.log("z") - F.col("s") / F.col("z")).alias("entropy"))
                 .orderBy("t").collect())
        if entropy is not None:  # falls as the exponent grows
            fits = [r["t"] for r in found if r["entropy"] <= entropy + 1e-12]
        else:
            fits = [r["t"] for r in found if r["repeats"] <= max_repeats * (1 + 1e-12)]
        if not fits:
            return high
        width, high = (high - low) / sections, fits[0]
        low = max(low, high - width)
    return high


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        max_repeats: float = MAX_REPEATS, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS,
        slice_rows: int = SLICE_ROWS, seed: int = 17, budget_tokens: int | None = None) -> DataFrame:
    """``docs``, each row as often as it is read, with the columns mix_pass, mix_block, mix_order and mix_weight.

    ``budget_tokens`` is how many tokens to read in all; None reads every document at least once.

    Reading in order of mix_block, mix_order gives the mixture.  mix_pass
    counts the readings of a row from 0; mix_weight is its source's weight.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bits = max(0, math.ceil(math.log2(max(docs.count(), 1) / slice_rows)))
    sized = (docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"),
                         F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
                         (F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)) + F.lit(1)).alias("_tokens"),
                         F.xxhash64(F.col(id_col), F.lit(seed)).alias("_hash"))
             .withColumn("_slice", F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")))
    slices = sized.groupBy("_source", "_slice").agg(F.sum("_tokens").alias("_sum")).checkpoint()
    totals = slices.groupBy("_source").agg(F.sum("_sum").alias("_total"))
    all_tokens = slices.agg(F.sum("_sum")).first()[0]
    if not all_tokens:
        return (docs.drop(*ADDED).withColumn("mix_pass", F.lit(0)).withColumn("mix_block", F.lit(0).cast("long"))
                .withColumn("mix_order", F.lit(0).cast("long")).withColumn("mix_weight", F.lit(0.0)))
    shares = totals.withColumn("share", F.col("_total") / all_tokens).checkpoint()
    exponent = find_exponent(shares, max_repeats, entropy)
    z, least = shares.agg(F.sum(F.pow("share", F.lit(exponent))),
                          F.min(F.pow("share", F.lit(exponent - 1)))).first()
    budget = all_tokens * z / least if budget_tokens is None else budget_tokens
    weights = shares.select("_source", "_total", (F.pow("share", F.lit(exponent)) / z).alias("mix_weight"),
                            (F.pow("share", F.lit(exponent - 1)) / z * budget / all_tokens).alias("_reads"))
    blocks = max(1, round(budget / block_tokens))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .join(weights, "_source").select("_source", "_slice", "_start", "_total", "mix_weight", "_reads"))
    within = (Window.partitionBy("_source", "_slice").orderBy("_hash", "_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("_before", F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
              .join(starts, ["_source", "_slice"])
              .withColumn("_at", (F.col("_start") + F.col("_before")) / F.col("_total")))
    passes = F.greatest(F.ceil(F.col("_reads") - F.col("_at") - 1e-9), F.lit(1 if budget_tokens is None else 0)).cast("int")
    return (placed.withColumn("mix_pass", F.explode(F.when(passes > 0, F.sequence(F.lit(0), passes - 1))))
            .withColumn("mix_block", F.least(F.floor((F.col("mix_pass") + F.col("_at")) / F.col("_reads") * blocks),
                                             F.lit(blocks - 1)).cast("long"))
            .withColumn("mix_order", F.xxhash64("_id", "mix_pass", F.lit(seed + 1)))
            .select(*[F.col("_row").getField(c).alias(c) for c in docs.columns if c not in ADDED], *ADDED))


def in_reading_order(mixed: DataFrame) -> DataFrame:
    """Rows of ``mix`` laid out block by block, each block in its own order."""
    return (mixed.repartitionByRange("mix_block", "mix_order").sortWithinPartitions("mix_block", "mix_order"))


def documents_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of all documents, mixed by source."""
    return mix(read(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text")
