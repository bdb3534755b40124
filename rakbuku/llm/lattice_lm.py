"""Likelihood of texts under a subword lattice.

An existing vocabulary of word pieces gives every word many segmentations.
Its probability is the sum over all of them, each the product of its pieces'
probabilities; a forward recursion in log space adds them up in one pass over
the word.  A text is its words, lower-cased A-Z, and one end.  Words of the
training texts are pieces as well, whole: a discounted share of their count
goes to that one path, and what the discount frees to all the others.

The piece probabilities start from the vocabulary's own scores and are then
fitted to the training texts by expectation maximisation over the corpus's
word counts.  Single bytes are pieces too, so every text has a probability.

A document draws its words from an urn: each word drawn makes the same word
likelier later in the text (``URN`` is the weight of the corpus against the
text's own words).  So a German text is likelier among English ones than the
product of its words' probabilities, whatever the words' order.

Beside it stands a plain word model with additive smoothing, as a base.
Frequent words, a bounded number, are scored where the texts are read; only
rare words travel to their counts.

A null text counts as empty: it has no words, but an end.  Rows that repeat
an id are added up, so ids should be unique.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm.common import id_bucket, read
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Words that are scored without a shuffle, rounds of fitting, and the base model's added count.
FREQUENT_WORDS, ROUNDS, ADDED = 200_000, 2, 0.1
#: Words that a text must have for its own words to weigh as much as the corpus.
URN = 1000.0
#: Distinct words that a task counts before it passes them on, and words worked on together.
HELD_WORDS, TOGETHER = 400_000, 4_000
#: Bytes from which a word is worked on alone, as text without blanks is one long word; and its places taken at once.
LONG, STRETCH = 512, 1 << 16
PRIME = np.uint64(0x100000001B3)
LN10 = math.log(10)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # of bytes, lower() and split() know ASCII only


@dataclass(frozen=True)
class PieceModel:
    """Pieces as bytes (a blank marks the start of a word) and their natural log probabilities."""

    pieces: list[bytes]
    logs: np.ndarray


def load_pieces(path: str) -> PieceModel:
    """The vocabulary of a model file.

    Scores of a unigram model are log probabilities.  Where the scores only
    rank the pieces, as a merge vocabulary's do, probability falls as 1/rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {bytes([b]): -np.inf for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or b" " in piece[1:]):
            scores[piece] = model.get_score(i)
    pieces, values = list(scores), np.array(list(scores.values()))
    if np.exp(values).sum() < 1.5 and np.exp(values).sum() > 0.5:
        logs = np.maximum(values, values[np.isfinite(values)].min())
    else:
        logs = -np.log(np.argsort(np.argsort(-values, kind="stable"), kind="stable") + 10.0)
    return PieceModel(pieces, logs - np.logaddexp.reduce(logs))


class Lattice:
    """Sums over all segmentations of many words at once."""

    MASK = np.uint64((1 << 20) - 1)

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.pieces))
        hashes, sizes = np.zeros(len(model.pieces), np.uint64), np.array([len(p) for p in model.pieces])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            raw = np.frombuffer(b"".join(model.pieces[i] for i in same), np.uint8)
            hashes[same] = self._hash(raw.reshape(len(same), size))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)  # rules out most substrings before the search
        self.maybe[hashes & self.MASK] = True

    @staticmethod
    def _hash(columns: np.ndarray) -> np.ndarray:
        value = np.zeros(len(columns), np.uint64)
        for column in columns.T:
            value = (value ^ (column.astype(np.uint64) + np.uint64(1))) * PRIME
            value ^= value >> np.uint64(32)
        return value

    def _arcs(self, text: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For each start and end: the words that have a piece there, and which."""
        arcs = {}
        for i in range(text.shape[1]):
            value = np.zeros(len(text), np.uint64)
            for j in range(i, min(i + self.longest, text.shape[1])):
                value = (value ^ (text[:, j].astype(np.uint64) + np.uint64(1))) * PRIME
                value ^= value >> np.uint64(32)
                there = np.flatnonzero(self.maybe[value & self.MASK])
                at = np.minimum(np.searchsorted(self.hashes, value[there]), len(self.hashes) - 1)
                found = self.hashes[at] == value[there]
                if found.any():
                    arcs[i, j + 1] = there[found], self.order[at[found]]
        return arcs

    def _forward(self, text: np.ndarray, arcs: dict) -> np.ndarray:
        total = np.full((text.shape[1] + 1, len(text)), -np.inf)
        total[0] = 0
        for (i, j), (there, piece) in sorted(arcs.items()):
            total[j, there] = np.logaddexp(total[j, there], total[i, there] + self.model.logs[piece])
        return total

    def _long(self, word: bytes) -> float:
        """Natural log probability of one long word, in time and memory that grow with its length alone."""
        text = np.frombuffer(b" " + word, np.uint8)
        ahead, shift = [1.0], 0.0  # probabilities of the places from here on, all divided by exp(shift)
        for first in range(0, len(text), STRETCH):
            count = min(STRETCH, len(text) - first)
            value, arcs = np.zeros(count, np.uint64), []
            for size in range(1, min(self.longest, len(text) - first) + 1):
                value = value[: len(text) - first - size + 1]
                value = (value ^ (text[first + size - 1: first + size - 1 + len(value)].astype(np.uint64) + np.uint64(1))) * PRIME
                value ^= value >> np.uint64(32)
                there = np.flatnonzero(self.maybe[value & self.MASK])
                at = np.minimum(np.searchsorted(self.hashes, value[there]), len(self.hashes) - 1)
                found = self.hashes[at] == value[there]
                arcs.append((there[found], there[found] + size, self.model.logs[self.order[at[found]]]))
            start, end, logs = (np.concatenate(part) for part in zip(*arcs))
            order = np.argsort(start, kind="stable")
            bounds = np.searchsorted(start[order], np.arange(count + 1)).tolist()
            end, weight = end[order].tolist(), np.exp(logs[order]).tolist()
            ahead += [0.0] * (count + self.longest + 1 - len(ahead))
            for i in range(count):
                here = ahead[i]
                if here < 1e-100:  # no place further on is much likelier than this one
                    ahead[i: i + self.longest + 1] = [p / here for p in ahead[i: i + self.longest + 1]]
                    shift, here = shift + math.log(here), 1.0
                for k in range(bounds[i], bounds[i + 1]):
                    ahead[end[k]] += here * weight[k]
            ahead = ahead[count:]
        return math.log(ahead[0]) + shift

    def _by_length(self, found: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Texts of one length together, with their places in ``found``."""
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        order = np.argsort(sizes, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            for part in np.split(same, range(TOGETHER, len(same), TOGETHER)):
                if len(part):
                    raw = np.frombuffer(b"".join(found[k] for k in part), np.uint8)
                    yield part, raw.reshape(len(part), -1)

    def log_probabilities(self, found: list[bytes]) -> np.ndarray:
        """Natural log probability of each word."""
        out = np.array([self._long(word) if len(word) >= LONG else 0.0 for word in found])
        short = np.array([k for k, word in enumerate(found) if len(word) < LONG], np.int64)
        for part, text in self._by_length([b" " + found[k] for k in short]):
            out[short[part]] = self._forward(text, self._arcs(text))[-1]
        return out

    def expected_counts(self, found: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words together; long words are taken in parts."""
        out = np.zeros(len(self.model.pieces))
        parts = [whole[i:i + LONG] for whole in (b" " + word for word in found) for i in range(0, len(whole), LONG)]
        for _, text in self._by_length(parts):
            arcs = self._arcs(text)
            ahead = self._forward(text, arcs)
            back = np.full_like(ahead, -np.inf)
            back[-1] = 0
            for (i, j), (there, piece) in sorted(arcs.items(), reverse=True):
                onward = back[j, there] + self.model.logs[piece]
                share = np.exp(ahead[i, there] + onward - ahead[-1, there])
                out += np.bincount(piece, share, len(out))
                back[i, there] = np.logaddexp(back[i, there], onward)
        return out


def word_counts(docs: DataFrame, text_col: str = "text", learn: Column | None = None) -> DataFrame:
    """(word, n): every distinct word and how often it stands in the texts where ``learn`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.binary()),
                                              "n": pa.array(list(held.values()), pa.int64())})
            held.clear()
            return out

        for batch in batches:
            for text, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = words(text)
                held.update(found if counts else dict.fromkeys(found, 0))
                if len(held) > HELD_WORDS:
                    yield passed_on()
        yield passed_on()

    rows = docs.select(text_col, (F.lit(True) if learn is None else learn).alias("_learn"))
    return rows.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int:
    """A count that at most ``most`` words reach, and nearly as many."""
    step = F.floor(F.log2("n") * 16)  # a few hundred steps, whatever the counts
    steps = counts.where("n > 0").groupBy(step.alias("s")).agg(F.count(F.lit(1)).alias("w"), F.min("n").alias("n"))
    words, least = 0, 1 << 62
    for row in sorted(steps.collect(), reverse=True):
        words += row["w"]
        if words > most:
            break
        least = row["n"]
    return least


def draws(weight: float, times: int) -> float:
    """Log of weight * (weight + 1) * ... over ``times`` draws."""
    return math.lgamma(weight + times) - math.lgamma(weight)


def fit(model: PieceModel, counts: DataFrame, rounds: int = ROUNDS) -> PieceModel:
    """Piece probabilities that make the distinct counted words likelier in every round.

    Each word counts once: what pieces have to spell are new words, and these resemble the many rare
    ones, not the few frequent ones.
    """
    for _ in range(rounds):
        sent = counts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(sent.value), np.zeros(len(sent.value.pieces))
            for batch in batches:
                total += lattice.expected_counts(batch.column(0).to_pylist())
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(some), "n": pa.array(total[some])})

        found = (counts.where("n > 0").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
                 .toPandas())
        expected = np.full(len(model.pieces), 1e-2)
        expected[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy()
        model = PieceModel(model.pieces, np.log(expected) - np.log(expected.sum()))
    return model


def score(docs: DataFrame, pieces: PieceModel, learn: Column, id_col: str = "doc_id", text_col: str = "text",
          frequent: int = FREQUENT_WORDS) -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score, score (both log10).

    Words and ends are counted in the rows where ``learn`` holds; a token is known if it is among them.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(docs, text_col, learn).checkpoint()
    texts = docs.where(learn).count()
    seen, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), *[
        F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    freed = discount * distinct / max(seen, 1) if seen else 1.0  # the share of the words that pieces make up
    total, distinct = seen + texts, distinct + (texts > 0)
    model = fit(pieces, counts)
    sent = spark.sparkContext.broadcast(model)
    log_word, log_end = (float(np.log((n + 1) / (total + 2))) for n in (seen, texts))  # what the next token is

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(sent.value)
        for batch in batches:
            spelled = lattice.log_probabilities(batch.column(0).to_pylist()) + np.log(freed)
            whole = np.maximum(batch.column(1).to_numpy() - discount, 0) / max(seen, 1)
            with np.errstate(divide="ignore"):
                log = np.logaddexp(spelled, np.log(whole))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(log / LN10)], ["word", "n", "log"])

    scored = counts.mapInArrow(likelihood, "word binary, n long, log double").checkpoint()
    head = scored.where(F.col("n") >= least_count(counts, frequent)).toPandas()
    known = spark.sparkContext.broadcast((dict(zip(head["word"].map(bytes), range(len(head)))),
                                          np.log10(head["n"].to_numpy() + ADDED), head["n"].to_numpy() > 0,
                                          head["log"].to_numpy()))

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sum over each text's frequent words, and one for each of its rare words."""
        place, base, is_known, logs = known.value
        for batch in batches:
            rows = {name: [] for name in ("id", "word", "times", "known", "base", "log")}
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = Counter(words(text))
                at = np.fromiter((place.get(w, -1) for w in found), np.int64, len(found))
                times = np.fromiter(found.values(), np.int64, len(found))
                tokens, names, here, again = int(times.sum()), list(found), at >= 0, (at >= 0) & (times > 1)
                rare = [(names[i], int(times[i])) for i in np.flatnonzero(at < 0)]
                drawn = at[here & (times == 1)]
                log = log_word * tokens - draws(URN, tokens) + logs[drawn].sum() * LN10 + len(drawn) * math.log(URN)
                log += sum(draws(URN * 10 ** p, n) for p, n in zip(logs[at[again]].tolist(), times[again].tolist()))
                rows["id"] += [id_] * (1 + len(rare))
                rows["word"] += [None, *[w for w, _ in rare]]
                rows["times"] += [tokens + 1, *[n for _, n in rare]]
                rows["known"] += [int(times[here] @ is_known[at[here]]), *[0] * len(rare)]
                rows["base"] += [float(times[here] @ base[at[here]]), *[0.0] * len(rare)]
                # Of a rare word drawn again, only the text's own share counts; the corpus's is next to nothing.
                rows["log"] += [float(log) / LN10, *[(math.log(URN) + math.lgamma(n)) / LN10 for _, n in rare]]
            yield pa.RecordBatch.from_pydict(
                {k: pa.array(v, kinds[k]) for k, v in rows.items()})

    kinds = {"id": None, "word": pa.binary(), "times": pa.int32(), "known": pa.int32(), "base": pa.float64(),
             "log": pa.float64()}
    kind = docs.schema[id_col].dataType.simpleString()
    kinds["id"] = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    parts = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        read_texts, f"id {kind}, word binary, times int, known int, base double, log double")
    parts = parts.checkpoint()
    rare = (parts.where("word is not null").select("id", "word", "times", F.col("log").alias("own")).join(scored, "word")
            .groupBy("id").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
                               F.sum(F.col("times") * F.log10(F.col("n") + ADDED)).alias("base"),
                               F.sum(F.col("log") + F.col("own")).alias("log")))
    whole = parts.where("word is null").select("id", F.col("times").alias("tokens"), "known", "base", "log")
    sums = whole.unionByName(rare, allowMissingColumns=True).groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base"),
        F.sum("log").alias("log"))
    floor = float(np.log10(total + ADDED * (distinct + 1)))
    return sums.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.lit(float(np.log10(texts + ADDED))) - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
        (F.col("log") + F.lit(log_end / LN10)).alias("score"))


def documents_likelihood(spark: SparkSession, data_dir: str, pieces_path: str | None = None) -> DataFrame:
    """Log10 likelihood of every document, learned from nine tenths of the ids."""
    path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = id_bucket(F.col("doc_id"), 10) == 0
    return score(read(spark, data_dir, "documents"), load_pieces(path), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
