"""Byte-level BPE encoding by replaying the merges over all words at once.

The split pattern cuts texts into pieces; every distinct piece of a batch is
laid out once as a row of byte tokens.  An inverted index leads from a
merge's rank to the positions where that pair of tokens stands.  The merges
are applied in rank order, each to all its positions together, and only the
pairs on either side of a merged one are looked up anew.  Documents then take
their ids from their pieces.  Decoding joins the bytes of the ids.

The ranks come from an existing vocabulary file; nothing is trained.  A null
text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rakbuku.llm.common import read

#: What the vocabulary's texts were split by: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces that a task remembers before it starts afresh, and characters encoded together.
MAX_PIECES, SLICE_CHARS = 300_000, 2_000_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> list[bytes]:
    """Bytes of every id, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


class MergeReplay:
    """Encodes distinct pieces, many at a time."""

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        ids = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        merges = {ids[t[:i]] * self.size + ids[t[i:]]: rank for t, rank in ids.items() for i in range(1, len(t))
                  if t[:i] in ids and t[i:] in ids}
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[k] for k in self.pairs.tolist()], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or the vocabulary's size where they don't merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], self.size)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the number of ids of each."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n, ends = len(token), np.cumsum(lengths)
        # One more place stands for "nothing there", before a piece's first token and after its last.
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        following[ends[lengths > 0] - 1] = n
        previous[(ends - lengths)[lengths > 0]] = n
        following[n] = previous[n] = n
        token = np.append(token, 0)
        rank = np.full(n + 1, self.size)
        at = np.flatnonzero(following[:n] < n)
        rank[at] = self.rank_of(token[at], token[at + 1])

        index: dict[int, list[int]] = defaultdict(list)
        order = np.argsort(rank[:n], kind="stable")
        order = order[: np.searchsorted(rank[order], self.size)]
        starts = np.flatnonzero(np.diff(rank[order], prepend=-1))
        for r, places in zip(rank[order[starts]].tolist(), np.split(order, starts[1:])):
            index[r] = places.tolist()
        waiting = list(index) if n else []
        heapq.heapify(waiting)
        while waiting:
            r = heapq.heappop(waiting)
            at = np.array(index.pop(r))
            at = at[rank[at] == r]
            if len(at) > 1:
                at = np.unique(at)
                touching = np.append(False, following[at[:-1]] == at[1:])
                if touching.any():  # as in "aaaa": from the left, every second one
                    places = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(touching, 0, places))
                    at = at[(places - first) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            token[at], following[at], previous[after] = r, after, at
            rank[gone], token[gone] = self.size, -1
            rank[at] = self.size
            before = previous[at]
            touched = np.concatenate([at[after < n], before[before < n]])
            fresh = self.rank_of(token[touched], token[following[touched]])
            rank[touched] = fresh
            for new, place in zip(fresh.tolist(), touched.tolist()):
                if new < self.size:
                    if new not in index:
                        heapq.heappush(waiting, new)
                    index[new].append(place)
        stays = token[:n] >= 0
        counted = np.append(0, np.cumsum(stays))
        return token[:n][stays].astype(np.int32), counted[ends] - counted[ends - lengths]


class _Pieces(dict):
    """Numbers pieces in the order in which they are first seen."""

    def __missing__(self, piece: str) -> int:
        self[piece] = len(self)
        return self[piece]


class TextEncoder:
    """Encodes texts, remembering the ids of the pieces it has met."""

    def __init__(self, replay: MergeReplay, pattern: str = PATTERN):
        self.replay, self.split = replay, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids, self.starts, self.counts = _Pieces(), np.empty(0, np.int32), *np.empty((2, 0), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each."""
        if len(self.pieces) > MAX_PIECES:
            self.forget()
        known, number = len(self.pieces), self.pieces.__getitem__
        found = [np.array(list(map(number, self.split(t))), np.int32) for t in texts]
        new = [p.encode() for p in list(self.pieces)[known:]]
        if new:
            ids, counts = self.replay.encode(new)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        out, sizes = [], []
        for pieces in found:
            counts = self.counts[pieces]
            shift = self.starts[pieces] - np.cumsum(counts) + counts
            out.append(self.ids[np.repeat(shift, counts) + np.arange(counts.sum())])
            sizes.append(len(out[-1]))
        return np.concatenate([np.empty(0, np.int32), *out]), np.array(sizes, np.int64)


def _slices(batch: pa.RecordBatch, name: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of a batch with their column ``name``, so large that only a little is held as Python objects."""
    column = batch.column(batch.schema.get_field_index(name))
    sizes = pc.fill_null(pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column), 0)
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start), column.slice(start, end - start)


Batches = Iterator[pa.RecordBatch]


def _encoded(batches: Batches, replay: MergeReplay, pattern: str, text_col: str, ids_col: str) -> Batches:
    encoder = TextEncoder(replay, pattern)
    for batch in batches:
        for rows, texts in _slices(batch, text_col):
            ids, sizes = encoder.encode([t or "" for t in texts.to_pylist()])
            column = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, ids_col])


def _decoded(batches: Batches, tokens: list[bytes], ids_col: str, bytes_col: str) -> Batches:
    for batch in batches:
        for rows, lists in _slices(batch, ids_col):
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                     for ids in lists]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())],
                                             [*rows.schema.names, bytes_col])


def _with(docs: DataFrame, **types: T.DataType) -> T.StructType:
    return T.StructType([*docs.schema.fields, *(T.StructField(name, kind) for name, kind in types.items())])


IDS = T.ArrayType(T.IntegerType())


def encode(docs: DataFrame, tokens: list[bytes], text_col: str = "text", ids_col: str = "ids",
           pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the ids of each text; an older column of that name is replaced."""
    docs = docs.drop(ids_col)
    sent = docs.sparkSession.sparkContext.broadcast(MergeReplay(tokens))
    return docs.mapInArrow(lambda batches: _encoded(batches, sent.value, pattern, text_col, ids_col),
                           _with(docs, **{ids_col: IDS}))


def decode(docs: DataFrame, tokens: list[bytes], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for; null ids give no bytes."""
    docs = docs.drop(bytes_col)
    sent = docs.sparkSession.sparkContext.broadcast(tokens)
    return docs.mapInArrow(lambda batches: _decoded(batches, sent.value, ids_col, bytes_col),
                           _with(docs, **{bytes_col: T.BinaryType()}))


def encode_and_decode(docs: DataFrame, tokens: list[bytes], text_col: str = "text", ids_col: str = "ids",
                      bytes_col: str = "decoded", pattern: str = PATTERN) -> DataFrame:
    """``encode``, then ``decode``, in one Python process a task instead of two."""
    docs = docs.drop(ids_col, bytes_col)
    sent = docs.sparkSession.sparkContext.broadcast((MergeReplay(tokens), tokens))

    def run(batches: Batches) -> Batches:
        replay, known = sent.value
        return _decoded(_encoded(batches, replay, pattern, text_col, ids_col), known, ids_col, bytes_col)

    return docs.mapInArrow(run, _with(docs, **{ids_col: IDS, bytes_col: T.BinaryType()}))


def documents_token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    tokens = load_ranks(ranks_path or default_ranks())
    return encode_and_decode(read(spark, data_dir, "documents").select("doc_id", "text"), tokens).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
