"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a neighbour graph, which is cut into balanced parts that split
few neighbours. A small classifier learns the parts and files every vector under its most probable
one. A query visits as many probable parts as the sample's own neighbours needed to be found again,
and is compared exactly with all vectors there. Parts are worked on in blocks, so neither a part
full of copies nor a large query set ends up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed, ensure_workers_import

SAMPLE = 8192  # vectors that the parts and the classifier are learned from
RECALL = 0.97  # share of the sample's neighbours that the visited parts must hold
NEIGHBOURS = 20
BLOCK = 4096


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each vector the ``k`` others with the largest inner product."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 512):
        near = vectors[at : at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at : at + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, n_parts: int, sweeps: int = 8) -> np.ndarray:
    """Parts of nearly equal size: halved along main directions, then moved towards their neighbours' parts."""
    part = np.zeros(len(vectors), np.int64)
    pieces = [(np.arange(len(vectors)), 0, n_parts)]
    while pieces:
        rows, first, n = pieces.pop()
        part[rows] = first
        if n > 1:
            own = vectors[rows] - vectors[rows].mean(axis=0)
            direction = np.linalg.eigh(own.T @ own)[1][:, -1]
            order = rows[np.argsort(own @ direction, kind="stable")]
            half = len(rows) * (n // 2) // n
            pieces += [(order[:half], first, n // 2), (order[half:], first + n // 2, n - n // 2)]
    limit = 1.1 * len(vectors) / n_parts + 1
    load = np.bincount(part, minlength=n_parts)
    for _ in range(sweeps):
        votes = np.zeros((len(vectors), n_parts), np.int64)
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(votes)), part]
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if load[best[i]] < limit:
                load[part[i]] -= 1
                load[best[i]] += 1
                part[i] = best[i]
    return part


class Router:
    """Softmax classifier from vectors to parts, with the number of parts that a query visits."""

    def __init__(self, sample: np.ndarray, n_parts: int, k: int = NEIGHBOURS, recall: float = RECALL, steps: int = 400):
        self.n_parts = n_parts
        self.scale = np.sqrt((sample**2).sum(axis=1).mean()) if len(sample) else 1.0
        self.weights = np.zeros((sample.shape[1] + 1, n_parts))
        self.visits = n_parts
        if n_parts == 1 or len(sample) <= 2 * k:
            self.visits = self.n_parts = 1
            self.weights = self.weights[:, :1]
            return
        graph = neighbour_graph(sample, k)
        part = balanced_parts(sample, graph, n_parts)
        x, y = self.inputs(sample), np.eye(n_parts)[part]
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            speed = 0.9 * speed + x.T @ (y - self._probabilities(x)) / len(x)
            self.weights += 2.0 * speed
        ranked = self.order(sample)
        place = np.empty_like(ranked)
        np.put_along_axis(place, ranked, np.arange(n_parts)[None, :], axis=1)
        found = np.take_along_axis(place, ranked[:, 0][graph], axis=1)
        self.visits = int(np.quantile(found, recall, method="higher")) + 1

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors * (np.sqrt(vectors.shape[1]) / self.scale), np.ones(len(vectors))])

    def _probabilities(self, x: np.ndarray) -> np.ndarray:
        raw = x @ self.weights
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(self.inputs(vectors) @ self.weights), axis=1, kind="stable")


def nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Exact ``k`` nearest of each query: query number, row number and inner product; ties to smaller ids.

    Candidates come from one matrix product; the scores of those within its rounding are summed again
    in a fixed order, so equal vectors have equal scores.
    """
    near = queries @ vectors.T
    near[own[:, None] == ids[None, :]] = -np.inf
    keep = min(k, near.shape[1])
    edge = -np.partition(-near, keep - 1, axis=1)[:, keep - 1]
    slack = 1e-12 * (np.abs(queries).sum(axis=1) * np.abs(vectors).max() + 1e-300)
    q, r = np.nonzero((near >= (edge - slack)[:, None]) & (near > -np.inf))
    score = np.zeros(len(q))
    for d in range(queries.shape[1]):
        score += queries[q, d] * vectors[r, d]
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], r[rank < k], score[rank < k]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def search(
    vectors: DataFrame, is_query: str, vec: str = "vec_id", embedding: str = "embedding", k: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """The ``k`` largest inner products found for each row that meets ``is_query``, a condition on ``id``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. A query's own id is no candidate.
    Vectors that are null, empty, zero, or hold a null or non-finite number take no part, nor do those
    whose length is not the most frequent one or whose id is null. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ensure_workers_import(spark)
    e = F.col("v")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, count = lengths[0]
    rows = rows.where(F.size("v") == length)
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / count)).select("v").toArrow()
    sample = np.unique(_matrix(picked["v"].combine_chunks()), axis=0)
    router = Router(sample, max(1, round(count**0.5 / 8)), k, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = (router.inputs(_matrix(batch.column(1))) @ router.weights).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], ["id", "v", "part"])

    filed = checkpointed(rows.mapInArrow(file, "id long, v array<double>, part int"))
    sizes = {r[0]: r[1] for r in filed.groupBy("part").count().collect()}  # one row per part
    held = np.array([sizes.get(p, 0) for p in range(router.n_parts)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = router.order(_matrix(batch.column(1)))
            # A query goes on to further parts until those it visits hold enough candidates.
            before = np.cumsum(held[order], axis=1) - held[order]
            query, place = np.nonzero((np.arange(router.n_parts) < router.visits) | (before <= 2 * k))
            both = [c.take(pa.array(query)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*both, pa.array(order[query, place].astype(np.int32))], ["id", "v", "part"])

    routed = checkpointed(filed.where(is_query).select("id", "v").mapInArrow(route, "id long, v array<double>, part int"))
    askers = {r[0]: r[1] for r in routed.groupBy("part").count().collect()}
    grid = spark.createDataFrame(
        [(p, -(-sizes.get(p, 0) // BLOCK), -(-askers.get(p, 0) // BLOCK)) for p in range(router.n_parts)], "part int, blocks int, q_blocks int"
    )
    grid = F.broadcast(grid.where("blocks > 0 and q_blocks > 0"))

    def spread(df: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        mine, every = F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        cells = df.join(grid, "part").select("part", mine.alias(own), every.alias(other), "id", "v", F.lit(query).alias("query"))
        return cells.select("part", "blocks", "q_blocks", "id", "v", "query")

    stored = spread(filed, "blocks", "q_blocks", False)
    cells = stored.unionByName(spread(routed, "q_blocks", "blocks", True))

    def compare(cell: pa.Table) -> pa.Table:
        query = cell["query"].to_numpy()
        ids, values = cell["id"].to_numpy(), _matrix(cell["v"].combine_chunks())
        names = ["query_id", "vec_id", "score"]
        if query.all() or not query.any():
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        found = [[], [], []]
        asked, stored = np.flatnonzero(query), np.flatnonzero(~query)
        for at in range(0, len(asked), 512):
            some = asked[at : at + 512]
            q, r, score = nearest(values[some], ids[some], values[stored], ids[stored], k)
            for out, x in zip(found, (ids[some][q], ids[stored][r], score)):
                out.append(x)
        return pa.table([np.concatenate(x) for x in found], names)

    found = cells.groupBy("part", "blocks", "q_blocks").applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 20 = 0")
