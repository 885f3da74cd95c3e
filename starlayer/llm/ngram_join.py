"""N-gram Jaccard join: near copies by prefix trees over ordered n-gram sets.

A text is the set of its n-word shingles. Under one global order of all shingles a set is a path in
a prefix tree, and the sets that meet in a node share its first shingles. The join runs in two steps:

1. Sets are filed in several shallow trees, each with its own global order. Similar sets meet in a
   node of at least one tree, while sets that share a common passage only do not. A node's sets that
   agree with its smallest id on the first shingle of enough trees form candidate groups with it. For
   a set and a smallest id at the threshold, both steps fail with a chance of at most ``MISS``.
2. Each group's sets go into one tree, frequent shingles first, so that near copies share long
   paths. A set is compared with all others at once: overlaps are counted once per shared path, and a
   subtree is left as soon as its remaining lengths cannot reach the threshold. This step is exact.

Equal sets are compared once. A group too large for one task is cut into blocks that also hold a few
common members; members still outside their group's largest class then meet all others, two blocks
at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed, ensure_workers_import
from starlayer.llm.arrays import Texts, mix, sliced, window_hashes
from starlayer.llm.components import connected_components

WORDS = 5
PERCENT = 80
MISS = 1e-7
BLOCK_SHINGLES = 2_000_000
HUBS = 8

_SMALL, _SHALLOW, _DEEP = 32, 2, 6


def tree_count(percent: int, miss: float = MISS / 2) -> int:
    """Trees needed for two sets at the threshold to share the first shingles in one, but for ``miss``."""
    union = math.ceil(_SMALL * 100 / percent)
    common = math.ceil(union * percent / 100)
    meet = math.prod((common - i) / (union - i) for i in range(_DEEP))
    return math.ceil(math.log(miss) / math.log(1 - meet))


def least_agreement(percent: int, miss: float = MISS / 2) -> int:
    """In how many trees two sets at the threshold share the first shingle at least, but for ``miss``."""
    trees, p = tree_count(percent), percent / 100
    fewer, k = 0.0, -1
    while fewer <= miss:
        k += 1
        fewer += math.comb(trees, k) * p**k * (1 - p) ** (trees - k)
    return k


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case; fewer than ``n`` words are one shingle."""
    words = Texts(column, lower=True).words()
    hashes, first = words.hashes(), words.first
    shingles = window_hashes(hashes, n)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own = shingles[a : b - n + 1] if b - a >= n else window_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0]
        own = np.sort(own)
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets


def _nodes(shingles: np.ndarray, orders: np.ndarray, percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the tree nodes that file a set, and one byte of its first shingle in every order."""
    first, nodes = [], []
    depths = [_SHALLOW] * (len(shingles) <= _SMALL) + [_DEEP] * (len(shingles) * 100 >= _SMALL * percent)
    step = max(1, (1 << 18) // len(shingles))
    for at in range(0, len(orders), step):
        own = orders[at : at + step, None]
        ranks = shingles[None, :] * own
        if ranks.shape[1] > _DEEP:
            ranks = np.partition(ranks, _DEEP, axis=1)[:, :_DEEP]
        ranks.sort(axis=1)
        first.append(mix(ranks[:, 0]).astype(np.uint8))
        for depth in depths:
            nodes.append(mix(mix(ranks[:, :depth] + own).sum(axis=1, dtype=np.uint64) + np.uint64(depth)))
    return nodes, np.concatenate(first)


def _filed(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document the set's size, two hashes that stand for the set, its tree nodes and first shingles."""
    orders = mix(np.arange(1, tree_count(percent) + 1, dtype=np.uint64)) | np.uint64(1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = shingle_sets(batch.column(1), n)
            keys = [[int(mix(s ^ x).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for x in orders[:2]]
            filed = [_nodes(s, orders, percent) if len(s) else ([], np.empty(0, np.uint8)) for s in sets]
            nodes = [np.concatenate(a).astype(np.int64) if a else np.empty(0, np.int64) for a, _ in filed]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, keys),
                    pa.array(nodes, pa.list_(pa.int64())), pa.array([f.tobytes() for _, f in filed], pa.binary()),
                ],
                ["doc", "size", "k1", "k2", "nodes", "firsts"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(file, f"doc {kind}, size long, k1 long, k2 long, nodes array<long>, firsts binary")


def _alike(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that agree on the first shingle in as many trees as sets at the threshold nearly always do."""
    least = least_agreement(percent)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= least))

    return pairs.mapInArrow(agree, pairs.select("a", "b").schema)


class PrefixTree:
    """Sets of shingles as paths from frequent to rare; level ``i`` holds the next ``2**i`` shingles of each path."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(self.sizes)
        starts = ends - self.sizes
        _, codes, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.empty(len(often), np.int64)
        order[np.argsort(-often, kind="stable")] = np.arange(len(often))
        self.codes = order[codes]
        for a, b in zip(starts, ends):
            self.codes[a:b].sort()
        self.starts, self.ends = starts, ends
        self.marks = np.zeros(len(often), bool)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.codes.astype(np.uint64)))])
        self.levels = []
        path, parent, depth = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.int64), 0
        while depth < self.sizes.max():
            to = 2 * depth + 1
            a, b = np.minimum(starts + depth, ends), np.minimum(starts + to, ends)
            path = mix(mix(path) + (sums[b] - sums[a]))
            _, first, node = np.unique(path, return_index=True, return_inverse=True)
            low, high = np.full(len(first), np.iinfo(np.int64).max), np.zeros(len(first), np.int64)
            np.minimum.at(low, node, self.sizes)
            np.maximum.at(high, node, self.sizes)
            self.levels.append((to, parent[first], a[first], b[first], low, high))
            parent, depth = node, to
        self.leaf = parent

    def similar(self, i: int, percent: int) -> np.ndarray:
        """Numbers of the sets whose similarity with set ``i`` reaches ``percent``, itself included."""
        own, size = self.codes[self.starts[i] : self.ends[i]], self.sizes[i]
        self.marks[own] = True
        shared = np.zeros(1, np.int64)  # overlap on the path so far; -1 where the subtree is left
        for depth, parent, a, b, low, high in self.levels:
            count = shared[parent]
            live = np.flatnonzero((count >= 0) & (high * 100 >= size * percent) & (low * percent <= size * 100))
            shared = np.full(len(parent), -1)
            length = (b - a)[live]
            ends = np.cumsum(length)
            hits = self.marks[self.codes[np.arange(length.sum()) + np.repeat(a[live] - (ends - length), length)]]
            sums = np.concatenate([[0], np.cumsum(hits)])
            count = count[live] + sums[ends] - sums[ends - length]
            best = count + np.minimum(size - count, np.maximum(high[live] - depth, 0))
            reach = best * (100 + percent) >= percent * (size + low[live])
            shared[live[reach]] = count[reach]
        self.marks[own] = False
        common = shared[self.leaf]
        return np.flatnonzero((common >= 0) & (common * 100 >= percent * (size + self.sizes - common)))


def linked(sets: list[np.ndarray], probes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the sets into their classes: every pair with a probe in it counts, few are returned."""
    tree = PrefixTree(sets)
    label = np.arange(len(sets))
    for i in np.flatnonzero(probes):
        if (label == label[0]).all():
            return
        found = tree.similar(i, percent)
        others = np.unique(label[found])
        if len(others) > 1:
            yield from ((i, j) for j in others.tolist() if j != i)
            label[np.isin(label, others)] = others[0]


def _links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Join the members (part, doc, probe, text) of every part; a part is worked on at a time."""
    kind = members.schema["doc"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            blobs = pa.array([s.tobytes() for s in shingle_sets(batch.column(3), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], blobs], ["part", "doc", "probe", "shingles"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = None, []

        def close() -> pa.RecordBatch:
            own = [np.frombuffer(r[3], np.uint64) for r in rows]
            pairs = list(linked(own, np.array([r[2] for r in rows]), percent)) if len(rows) > 1 else []
            ends = [pa.array([rows[p[k]][1] for p in pairs], batch.schema.field("doc").type) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != part:
                    if rows:
                        yield close()
                    part, rows = row[0], []
                rows.append(row)
        if rows:
            yield close()

    shingled = members.select("part", "doc", "probe", "text").mapInArrow(sets, f"part string, doc {kind}, probe boolean, shingles binary")
    return shingled.repartition("part").sortWithinPartitions("part").mapInArrow(join, f"a {kind}, b {kind}")


def _group_links(docs: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """Exact links within candidate groups (``doc``, ``size``, ``grp``)."""
    sizes = groups.groupBy("grp").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = groups.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    texts = docs.join(checkpointed(placed), "doc")
    part = F.concat_ws("/", F.col("grp").cast("string"), "block").alias("part")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return _links(texts.select(part, "doc", F.lit(True).alias("probe"), "text"), n, percent)
    hubs = large.groupBy("grp").agg(F.slice(F.sort_array(F.collect_set(F.when(F.pmod(F.xxhash64("doc"), 2 * F.col("blocks")) < 2, F.col("doc")))), 1, HUBS).alias("hubs"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    common = texts.join(hubs, "grp").where(F.array_contains("hubs", F.col("doc"))).withColumn("block", everywhere)
    columns = [part, "doc", F.lit(True).alias("probe"), "text"]
    links = checkpointed(_links(texts.select(*columns).union(common.select(*columns)), n, percent))
    classes = connected_components(links)
    named = large.join(classes, large["doc"] == classes["node"], "left").select("grp", "doc", "size", F.coalesce("component", "doc").alias("class"))
    counts = named.groupBy("grp", "class").count()
    main = counts.groupBy("grp").agg(F.max_by("class", F.struct("count", "class")).alias("main"))
    return links.union(_links(docs.join(_cells(named.join(main, "grp")), "doc").select(part, "doc", "probe", "text"), n, percent))


def _cells(members: DataFrame) -> DataFrame:
    """Where members (``grp``, ``doc``, ``size``, ``class``, ``main``) outside the main class meet all others.

    They are dealt into blocks, the main class into further ones. A cell (``block``) holds two blocks, and
    there is one for each pair of blocks of which the first is outside: its members probe the cell.
    """
    members = members.withColumn("outside", F.col("class") != F.col("main"))
    blocks = lambda rows: F.ceil(F.coalesce(F.sum(F.when(rows, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES).cast("int")
    dealt = members.groupBy("grp").agg(blocks(F.col("outside")).alias("others"), blocks(~F.col("outside")).alias("mains"))
    own = F.when(F.col("outside"), F.pmod(F.xxhash64("doc"), "others")).otherwise(F.col("others") + F.pmod(F.xxhash64("doc"), "mains"))
    placed = members.join(dealt.where("others > 0"), "grp").withColumn("own", own.cast("int"))
    everyone = F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1)
    partners = F.filter(everyone, lambda k: (k != F.col("own")) & (F.least(k, "own") < F.col("others")))
    met = placed.select("grp", "doc", "own", F.explode(partners).alias("k"))
    return met.select("grp", "doc", F.concat_ws("+", F.least("own", "k"), F.greatest("own", "k")).alias("block"), (F.col("own") < F.col("k")).alias("probe"))


def similar_classes(docs: DataFrame, doc: str = "doc_id", text: str = "text", n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row ``doc``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two texts are linked when the shingles in common are at least ``percent`` of all their distinct
    ones. A text without words is linked with nothing. Rows that repeat an id stand for one document
    with several texts. Rows with a null id take no part and have a null ``component_id``.
    """
    ensure_workers_import(docs.sparkSession)
    docs = docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text"))
    filed = checkpointed(_filed(docs, n, percent))
    equal = filed.where("size > 0 and doc is not null").groupBy("k1", "k2")
    sets = checkpointed(equal.agg(F.min("doc").alias("rep"), F.first("size").alias("size"), F.first("nodes").alias("nodes"), F.first("firsts").alias("firsts")))
    nodes = sets.select("rep", F.explode("nodes").alias("node"))
    shared = nodes.groupBy("node").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub != last")
    met = nodes.join(shared, "node").where("rep != hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    marks = sets.select("rep", "firsts")
    pairs = met.join(marks.toDF("a", "fa"), "a").join(marks.toDF("b", "fb"), "b").select("a", "b", "fa", "fb")
    groups = connected_components(_alike(pairs, percent)).join(sets, F.col("node") == F.col("rep"))
    links = _group_links(docs, groups.select(F.col("rep").alias("doc"), "size", F.col("component").alias("grp")), n, percent)
    same = filed.select("doc", "k1", "k2").where("size > 0").join(sets.select("k1", "k2", "rep"), ["k1", "k2"])
    classes = connected_components(links.union(same.select("doc", "rep").where("doc != rep")))
    return filed.join(classes, F.col("doc") == F.col("node"), "left").select(
        "doc", F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def keep_one_of_each_class(docs: DataFrame, doc: str = "doc_id", text: str = "text", n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The input rows without near copies: of each class the row with the smallest id stays, as does any null id.

    Rows that repeat an id are classed by their own texts, so only near copies remove each other; of rows
    equal in id and text one stays.
    """
    key = F.when(F.col(doc).isNotNull(), F.struct(F.col(doc).alias("id"), F.xxhash64(text).alias("version")))
    classes = similar_classes(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text", n, percent)
    first = classes.where("doc = component_id").select("doc").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    kept = rows.join(first, rows["key"] == first["doc"], "left_semi").dropDuplicates(["key"]).union(rows.where("key is null"))
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose four-word shingles are at least 85 % the same."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_classes(docs, n=4, percent=85).withColumnRenamed("doc", "doc_id")
