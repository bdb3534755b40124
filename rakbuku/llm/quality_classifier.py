"""Text quality by compression: which labelled texts does a document resemble?

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A document is cut into blocks and compressed with
either; the dictionary of texts like it saves more bytes.  The difference of
the two sizes, divided by the text's own size, becomes a probability of the
good label by a logistic curve, fitted on labelled texts that the dictionaries
haven't seen and weighted to the labels' true shares.

Training uses a bounded sample of labelled rows (``TRAIN_ROWS`` a label), the
only part of the work that ever reaches the driver.  Scoring reads every
document whole.  A null text counts as empty; an empty text has no
compressed difference and gets the curve's value at zero.  Where a label has
fewer than two usable texts, nothing is learnt and nothing speaks against any
document: all score 1.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm.common import id_bucket, read

#: Most labelled rows of each label that training takes, and the longest text among them, in characters.
TRAIN_ROWS, TRAIN_CHARS = 3000, 20_000
#: Bytes of each dictionary, and of the blocks that are compressed with it.  Short blocks leave the
#: compressor little to learn from the text itself, so that the dictionary decides.
DICT_BYTES, BLOCK_BYTES = 32 * 1024, 256
LEVEL = 1
#: Score from which a document is predicted good.
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the slope and offset of the logistic curve."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


class Scorer:
    """The model with its compressors made ready; made once in each task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.learnt = bool(model.good and model.bad)
        self.compressors = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                                     write_content_size=False, write_dict_id=False)
                            for d in (model.good, model.bad) if self.learnt]

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, for each byte of text; 0 without text."""
        blocks = _blocks(text or "")
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        return (bad - good) / max(sum(map(len, blocks)), 1)

    def score(self, text: str | None) -> float:
        if not self.learnt:
            return 1.0
        z = self.model.slope * self.difference(text) + self.model.offset
        return 1 / (1 + math.exp(-min(max(z, -500), 500)))


def _blocks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICT_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on; the text itself can serve
        return b"".join(blocks)[:DICT_BYTES]


def fit_curve(x: np.ndarray, good: np.ndarray, share: float, ridge: float = 1e-5, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of a logistic regression in which the good label weighs ``share``, the bad one the rest."""
    scale = np.abs(x).max() or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    weight = np.where(good, share / good.sum(), (1 - share) / (~good).sum())
    beta = np.zeros(2)
    for _ in range(steps):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (weight * (p - good)) + ridge * beta
        curvature = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(2)
        beta -= np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return float(beta[0] / scale), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on at most ``rows`` texts of each label (1 good, 0 bad), chosen by a hash of the id.

    Half of them make the dictionaries, the other half the curve.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_good")).where(
        "_id is not null and _good in (0, 1)")
    sample = None
    for label in (0, 1):
        one = known.where(F.col("_good") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows)
        sample = one if sample is None else sample.union(one)
    texts = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .where(F.length("_text").between(1, TRAIN_CHARS))
             .join(F.broadcast(sample), "_id").select("_id", "_good", "_text")).toPandas()
    texts = texts.drop_duplicates("_text").sort_values("_id")
    dictionaries, held = {}, []
    for label in (1, 0):
        mine = texts[texts["_good"] == label]["_text"].tolist()
        if len(mine) < 2:
            return QualityModel(b"", b"", 0.0, 0.0)
        dictionaries[label] = _dictionary(mine[::2])
        held += [(t, label == 1) for t in mine[1::2]]
    probe = Scorer(QualityModel(dictionaries[1], dictionaries[0], 1.0, 0.0))
    share = known.agg(F.avg("_good")).first()[0]
    slope, offset = fit_curve(np.array([probe.difference(t) for t, _ in held]), np.array([g for _, g in held]), share)
    return QualityModel(dictionaries[1], dictionaries[0], slope, offset)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of the good label; an older column of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(sent.value)
        for texts in batches:
            yield texts.map(scorer.score).astype("float64")

    return docs.withColumn(score_col, good(F.coalesce(F.col(text_col), F.lit(""))))


def held_out(c: Column) -> Column:
    """A quarter of the ids, kept from training to measure the model."""
    return id_bucket(c, 4) == 2


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of the ids."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
