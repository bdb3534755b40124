"""Chat logs to training texts, without the snapshots logged on the way.

A growing conversation is often logged again after every turn.  Each turn gets
a hash of the conversation up to it; a conversation whose last hash stands
inside a longer one is a snapshot of it and goes, by an anti-join on hashes
alone.  Of equal conversations the smallest id stays.  The rest is rendered
turn by turn.

Turns are ordered by number; repeated rows count once.  Turns that share a
number but differ are ordered by role and text hash.  A null role is written
as "unknown", a null text as empty.  Rows without a conversation id belong to
no conversation and are left out.  Markers of the template inside a text are
broken up, so no text can pose as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.llm.common import read
from rakbuku.sources.workspace import ensure_checkpoint_dir


def render_turn(role: Column, text: Column) -> Column:
    """One turn between start and end markers."""
    clean = [F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<| $1 |>")
             for c in (F.coalesce(role, F.lit("unknown")), F.coalesce(text, F.lit("")))]
    return F.concat(F.lit("<|im_start|>"), clean[0], F.lit("\n"), clean[1], F.lit("<|im_end|>\n"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, own, nth, upto, last): each distinct turn, its place and the hash of all up to it."""
    own = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"))
    role = F.coalesce(F.col("role"), F.lit("unknown")).alias("role")
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    distinct = (turns.where("conv_id is not null").select("conv_id", "turn", role, text)
                .select("conv_id", "turn", "role", own.alias("own")).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "own")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (distinct.withColumn("nth", F.row_number().over(order))
            .withColumn("last", F.lead("role").over(order).isNull())
            .withColumn("upto", F.struct(F.bit_xor(F.xxhash64("nth", "own.a")).over(upto).alias("a"),
                                         F.bit_xor(F.xxhash64("nth", "own.b")).over(upto).alias("b"))))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of the conversations that no other one continues."""
    ensure_checkpoint_dir(turns.sparkSession)
    hashes = prefix_hashes(turns).select("conv_id", "nth", "upto", "last").checkpoint()
    whole = (hashes.where("last").groupBy("nth", "upto")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    begun = hashes.where("not last").select("nth", "upto").distinct()
    return whole.join(begun, ["nth", "upto"], "left_anti").select("conv_id", F.col("nth").alias("n_turns"), "copies")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation that stays: conv_id, n_turns, copies, text.  Needs conv_id, turn, role, text."""
    piece = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                     F.xxhash64(F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))).alias("own"),
                     render_turn(F.col("role"), F.col("text")).alias("piece"))
    kept = longest_conversations(turns)
    return (turns.select("conv_id", piece.alias("turn")).join(kept, "conv_id")
            .groupBy("conv_id", "n_turns", "copies").agg(F.array_sort(F.array_distinct(F.collect_list("turn"))).alias("t"))
            .select("conv_id", "n_turns", "copies", F.array_join("t.piece", "").alias("text")))


def conversations_rendered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations of a folder as training texts, snapshots left out."""
    return render(read(spark, data_dir, "conversations"))
