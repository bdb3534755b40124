"""Exact Jaccard join of documents on word shingles, by T-occurrence search.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least the threshold.  Linked documents, directly or through others, form
a component.  The result equals that of comparing all pairs, at the cost of a
few shuffles:

1. Documents with the same set are one text from here on.
2. Of a set of n shingles, a partner shares at least T = ceil(threshold * n).
   So only texts of which T shingles occur in other texts too can link at all,
   and any partner shares one of the rarest (shared - T + 1) of these.  Texts
   that meet in such a shingle are put in one candidate cluster by a star of
   edges, never by all pairs.  To count the texts of every shingle, all
   shingles travel once, packed: many to a row, 8 bytes each.  Shingles that a
   sample shows to be common aren't counted but ranked by the sample, which
   any fixed order allows; so their texts need not meet in one task.
3. Each cluster's most connected text, its hub, is compared with all others of
   the cluster.  Those that link with it need no comparison among themselves,
   as they are already connected.
4. Only the rest is searched for, against the whole cluster, in blocks of
   bounded size.  A search merges the short inverted lists with a heap, keeps
   texts that occur often enough, and looks these up in the long lists by
   binary search (DivideSkip).

Words are runs of non-blank characters, lower-cased A-Z.  A text with fewer
words than a shingle has its whole word sequence as its only shingle; one
without words, or null, has none and links with nothing.  A row without an id
links with nothing either and has no component.  Rows that repeat an id count
as one document with all their links.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakbuku.llm.common import read
from rakbuku.operators.components import component_roots
from rakbuku.sources.workspace import ensure_checkpoint_dir

SIMILARITY_PERCENT, WIDTH = 80, 5
#: Shingles of all texts in one block of a search; characters whose shingles are counted by one
#: call; and shingles that are packed together.
BLOCK_SHINGLES, GROUP_CHARS, PACKED = 4_000_000, 8_000_000, 500_000
#: Texts in the sample, about, and the share of them that makes a shingle common.
SAMPLED, COMMON = 5000, 0.01
#: Buckets of ids by which most texts without a candidate are left out before a join; so many are broadcast at most.
ID_BUCKETS = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode().lower().split()  # of bytes, lower() and split() know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * MIX + hashes[k: len(hashes) - width + 1 + k]
    return np.unique(rolled)


def least_overlap(n: int, percent: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any set it links with."""
    return -(-n * percent // 100)


def links(common: np.ndarray, n: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (n + sizes - common)


def _sizes(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, n, digest): size and digest of each set; no digest for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) if len(s) else None for s in sets], pa.binary())], ["id", "n", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(run, f"id {kind}, n long, digest binary")


def _digest(own: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(own.tobytes())


def common_shingles(docs: DataFrame, text_col: str, width: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many of the ``rows`` texts have, sorted, and about how many have each."""
    share = min(1.0, SAMPLED / max(rows, 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch.column(0).to_pylist()]
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    found = (docs.where(F.rand(7) < share).select(text_col).mapInArrow(count, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, COMMON * share * rows)).toArrow())
    values = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], (found["n"].to_numpy()[order] / share).astype(np.int64)


def shared_shingles(docs: DataFrame, text_col: str, width: int, groups: int,
                    common: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.uint64), np.empty(0, np.int64))) -> DataFrame:
    """(digest, shingle, texts): the shingles of each distinct set that other sets have too, and how many have them.

    Those that are ``common`` are told apart by their place there, below 0, and are dealt to groups by set.

    Shingles are dealt to ``groups`` by hash and told apart by 48 more bits.  Should two be taken for
    one, that makes a candidate more, which a later comparison rejects.
    """

    def some_sets(texts: pa.Array) -> Iterator[dict[bytes, np.ndarray]]:
        sets, held = {}, 0
        for text in texts:
            own = shingles(text.as_py(), width)
            if len(own) and (digest := _digest(own)) not in sets:
                sets[digest] = own
                held += len(own)
                if held >= PACKED:
                    yield sets
                    sets, held = {}, 0
        if sets:
            yield sets

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in (part for batch in batches for part in some_sets(batch.column(0))):
            values = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(sets), dtype=np.uint16 if len(sets) < 1 << 16 else np.uint32),
                              [len(s) for s in sets.values()])
            group = (values >> np.uint64(48)) * np.uint64(groups) >> np.uint64(16) if groups < 1 << 16 else (
                values % np.uint64(groups))
            group, digests = group.astype(np.int64), np.frombuffer(b"".join(sets), np.uint8).reshape(-1, 16)
            if len(common[0]):
                place = np.minimum(np.searchsorted(common[0], values), len(common[0]) - 1)
                known = np.flatnonzero(common[0][place] == values)
                values[known] = place[known]
                by_set = digests.copy().view(np.uint64)[:, 0] % np.uint64(groups)
                group[known] = -1 - by_set[owner[known]].astype(np.int64)
            order = np.argsort(group, kind="stable")
            values, owner, group = values[order], owner[order], group[order]
            rows = []
            for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(group)) + 1):
                there, place = np.unique(owner[part], return_inverse=True)
                low = values[part].view(np.uint8).reshape(-1, 8)[:, :6]
                rows.append((int(group[part[0]]), low.tobytes(), place.astype(owner.dtype).tobytes(),
                             digests[there].tobytes()))
            yield pa.RecordBatch.from_pydict(dict(zip(("part", "low", "owner", "digests"), zip(*rows))),
                                             schema=pa.schema([("part", pa.int64()), ("low", pa.binary()),
                                                               ("owner", pa.binary()), ("digests", pa.binary())]))

    def count(table: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        lows, owners = [], []
        for low, owner, digests in zip(*(table.column(c).to_pylist() for c in ("low", "owner", "digests"))):
            known = np.array([number.setdefault(digests[i:i + 16], len(number)) for i in range(0, len(digests), 16)])
            wide = np.zeros((len(low) // 6, 8), np.uint8)
            wide[:, :6] = np.frombuffer(low, np.uint8).reshape(-1, 6)
            lows.append(wide.view(np.int64).ravel())
            owners.append(known[np.frombuffer(owner, np.uint16 if len(owner) == 2 * len(wide) else np.uint32)])
        low, owner = np.concatenate(lows), np.concatenate(owners)
        part, names = table.column("part")[0].as_py(), np.array(list(number), object)
        if part < 0:
            low, owner = np.unique(np.stack([low, owner]), axis=1)  # equal sets of several batches count once
            return pa.table({"digest": pa.array(names[owner], pa.binary()), "shingle": -1 - low, "texts": common[1][low]})
        order = np.argsort(low)
        same = low[order[1:]] == low[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((owner[order], low[order]))]
        low, owner = low[order], owner[order]
        first = np.append(True, (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]))[: len(low)]
        low, owner = low[first], owner[first]  # equal sets of several batches count once
        _, place, texts = np.unique(low, return_inverse=True, return_counts=True)
        texts = texts[place]
        return pa.table({"digest": pa.array(names[owner[texts > 1]], pa.binary()),
                         "shingle": low[texts > 1] * groups + part,
                         "texts": texts[texts > 1]})

    def count_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``count`` for one part after the other, as they come in order."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            parts = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if held and held[-1].column(0)[0].as_py() != parts[start]:
                    yield from count(pa.Table.from_batches(held)).to_batches(max_chunksize=100_000)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from count(pa.Table.from_batches(held)).to_batches(max_chunksize=100_000)

    # A given number keeps Spark from merging partitions, each of which is one large batch for Python.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(text_col).mapInArrow(pack, "part long, low binary, owner binary, digests binary")
            .repartition(tasks, "part").sortWithinPartitions("part")
            .mapInArrow(count_each, "digest binary, shingle long, texts long"))


class Inverted:
    """Inverted lists of one block of texts."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values = np.concatenate([np.empty(0, np.uint64), *sets])
        order = np.argsort(values, kind="stable")
        self.values, starts = np.unique(values[order], return_index=True)
        self.texts = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.bounds = np.append(starts, len(order))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Places of the texts that link with ``query`` (DivideSkip)."""
        least = least_overlap(len(query), percent)
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        at = at[self.values[at] == query]
        lists = sorted((self.texts[self.bounds[i]:self.bounds[i + 1]] for i in at), key=len)
        if len(lists) < least:
            return np.empty(0, np.int64)
        # The longest lists are only looked up; the more there are, the fewer occurrences the others must show.
        n_long = min(least - 1, int(least / (0.01 * math.log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long:]
        merged = heapq.merge(*[x.tolist() for x in short])
        counted = [(text, sum(1 for _ in same)) for text, same in groupby(merged)]
        counted = [(text, n) for text, n in counted if n >= least - n_long]
        if not counted:
            return np.empty(0, np.int64)
        texts, common = (np.array(x, np.int64) for x in zip(*counted))
        for one in long:
            place = np.minimum(np.searchsorted(one, texts), len(one) - 1)
            common += one[place] == texts
        return texts[links(common, len(query), self.sizes[texts], percent)]


def _search_block(percent: int):
    """Links between the rest of a cluster and one block of it, no more than it takes to connect them."""

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        ids, found = block.column("id").to_pylist(), []
        if len(ids) and len(queries):
            index = Inverted([np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()])
            root = list(range(len(ids)))

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for id_, own in zip(queries.column("id").to_pylist(), queries.column("shingles").to_pylist()):
                groups = {}
                for i in index.search(np.frombuffer(own, np.uint64), percent).tolist():
                    groups.setdefault(top(i), i)
                found += [(id_, ids[i]) for i in groups.values()]
                for i in groups:
                    root[i] = min(groups)
        kind = block.schema.field("id").type
        return pa.table({"src": pa.array([a for a, _ in found], kind), "dst": pa.array([b for _, b in found], kind)})

    return run


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       percent: int = SIMILARITY_PERCENT, width: int = WIDTH,
                       block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable by links)."""
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    parts = _sizes(docs, id_col, text_col, width).checkpoint()
    usable = parts.where("id is not null and n > 0")
    texts = usable.groupBy("digest").agg(F.min("id").alias("text"), F.first("n").alias("n"))
    rows, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()
    common = common_shingles(docs, text_col, width, rows)

    # Texts that share one of their rarest shared shingles, as a star around the smallest id.  The first
    # text's own row is there too.
    own, rarest = Window.partitionBy("digest"), Window.partitionBy("digest").orderBy("texts", "shingle")
    needed = F.ceil(F.col("n") * percent / 100)
    rare = (shared_shingles(docs, text_col, width, -(-chars // GROUP_CHARS) or 1, common).join(texts, "digest")
            .withColumn("shared", F.count(F.lit(1)).over(own)).withColumn("nth", F.row_number().over(rarest))
            .where(F.col("nth") <= F.col("shared") - needed + 1))
    rare = rare.select("shingle", "text").checkpoint()
    meetings = rare.groupBy("shingle").agg(F.min("text").alias("first"), F.count(F.lit(1)).alias("met")).where("met > 1")
    stars = rare.join(meetings, "shingle").groupBy("first", "text").agg(F.sum("met").alias("met")).checkpoint()
    roots = component_roots(stars.select(F.col("text").alias("src"), F.col("first").alias("dst")))
    weights = stars.groupBy("text").agg(F.sum("met").alias("met"))
    clusters = (weights.join(roots, weights["text"] == roots["node"], "left")
                .select(F.col("text").alias("_text"), F.coalesce("component", "text").alias("cluster"), "met"))
    clusters = clusters.checkpoint()
    bucket = F.pmod(F.xxhash64(id_col), F.lit(ID_BUCKETS))
    buckets = clusters.select(F.pmod(F.xxhash64("_text"), F.lit(ID_BUCKETS)).alias("_bucket")).distinct()
    some = docs.select(id_col, text_col).join(F.broadcast(buckets), bucket == F.col("_bucket"), "left_semi")
    chosen = some.join(clusters, some[id_col] == clusters["_text"]).select("_text", "cluster", "met", text_col)
    members = _with_sets(chosen, text_col, width, kind).checkpoint()

    hubs = (members.groupBy("cluster").agg(F.max_by("id", F.struct("met", "id")).alias("hub"),
                                           F.sum(F.length("shingles") / 8).alias("size")))
    hub_sets = (members.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
                .join(hubs, "hub").dropDuplicates(["cluster"]))
    near = _linked_with_hub(members.join(hub_sets, "cluster"), percent, kind).checkpoint()
    rest = near.where("not linked").select("cluster", "id", "size")
    blocks = F.ceil(F.col("size") / block_shingles).cast("int")
    wide = rest.groupBy("cluster").agg(F.first(blocks).alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sets = members.select("cluster", "id", "shingles").join(wide, "cluster").withColumn("mine", mine)
    queries = (sets.join(rest.select("cluster", "id").distinct(), ["cluster", "id"], "left_semi")
               .select("cluster", F.col("mine").alias("q"), every.alias("b"), "id", "shingles")
               .toDF("cluster", "q", "b", "id", "shingles"))
    index = sets.select("cluster", every.alias("q"), F.col("mine").alias("b"), "id", "shingles")
    found = (queries.groupBy("cluster", "q", "b").cogroup(index.groupBy("cluster", "q", "b"))
             .applyInArrow(_search_block(percent), f"src {kind}, dst {kind}"))
    edges = near.where("linked").select(F.col("id").alias("src"), F.col("hub").alias("dst")).union(found)

    joined = component_roots(edges)
    names = texts.select("digest", "text")
    # An id that stands on several texts connects what they link with.
    if usable.groupBy("id").agg(F.count_distinct("digest").alias("n")).where("n > 1").take(1):
        both = usable.select("id", "digest").join(names, "digest")
        joined = component_roots(edges.union(both.select(F.col("id").alias("src"), F.col("text").alias("dst"))))
    names = (names.join(joined, names["text"] == joined["node"], "left")
             .select("digest", F.coalesce("component", "text").alias("component_id")))
    return (parts.select("id", "n", "digest").join(names, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _with_sets(chosen: DataFrame, text_col: str, width: int, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, width).tobytes() for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())],
                                             ["id", "cluster", "met", "shingles"])

    return chosen.mapInArrow(run, f"id {kind}, cluster {kind}, met long, shingles binary")


def _linked_with_hub(pairs: DataFrame, percent: int, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for own, hub in zip(*(batch.column(c).to_pylist() for c in (3, 4))):
                a, b = np.frombuffer(own, np.uint64), np.frombuffer(hub, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(bool(links(common, len(a), len(b), percent)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(5), pa.array(linked)],
                                             ["cluster", "id", "hub", "size", "linked"])

    return (pairs.select("cluster", "id", "hub", "shingles", "hub_shingles", "size")
            .mapInArrow(run, f"cluster {kind}, id {kind}, hub {kind}, size double, linked boolean"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = SIMILARITY_PERCENT, width: int = WIDTH) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; rows without an id all stay."""
    found = similar_components(docs, id_col, text_col, percent, width)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def documents_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document of a folder."""
    return similar_components(read(spark, data_dir, "documents"))
