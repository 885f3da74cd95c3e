"""Weighted PageRank on an undirected graph, solved with Chebyshev iteration on Spark.

For undirected weights w (symmetric) with node strengths D(u) = sum_v w(u, v), PageRank
r = (1 - d)/N + d * W D^-1 r becomes, with z = D^-1/2 r, the symmetric system

    (I - d * D^-1/2 W D^-1/2) z = ((1 - d)/N) * D^-1/2 * 1,

whose eigenvalues lie in [1 - d, 1 + d]. Chebyshev iteration needs exactly those bounds and no
inner products, so every round is one sparse matrix-vector product -- the arcs joined with the
current vector and totalled per target -- and the number of rounds for a given accuracy is known
in advance (about a third of plain power iteration's). The vector, one row per node, is broadcast
only when its measured row count is within the session's bound, and it is checkpointed every few
rounds so the plan never grows without bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import ensure_checkpoint_dir
from starlayer.operators.joins import broadcast_if_small


def chebyshev_rounds(damping: float, tolerance: float) -> int:
    """Rounds after which the Chebyshev error bound drops below ``tolerance``."""
    kappa = (1 + damping) / (1 - damping)
    sigma = (math.sqrt(kappa) - 1) / (math.sqrt(kappa) + 1)
    return max(1, math.ceil(math.log(tolerance / 2) / math.log(sigma)))


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, rounds_per_checkpoint: int = 10
) -> DataFrame:
    """``node, rank`` for ``edges(src, dst, w)`` read as undirected edges with weight w > 0.

    Nodes are the edge endpoints (any comparable type, e.g. a struct of kind and name); ranks
    are positive and sum to one.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    arcs = edges.select("src", "dst", "w").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    )
    strength = arcs.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("s")).checkpoint()
    n = strength.count()
    sq = strength.select("node", F.sqrt("s").alias("sq"))
    q = (
        arcs.join(sq.withColumnRenamed("node", "src").withColumnRenamed("sq", "sq_u"), "src")
        .join(sq.withColumnRenamed("node", "dst").withColumnRenamed("sq", "sq_v"), "dst")
        .select("src", "dst", (F.col("w") / (F.col("sq_u") * F.col("sq_v"))).alias("q"), F.lit(False).alias("own"))
    )
    # A self-arc per node carries the node's own state into the same aggregation, so each round
    # reads the previous vector exactly once.
    q = q.unionByName(sq.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("q"),
                                F.lit(True).alias("own"))).checkpoint()
    lo, hi = 1.0 - damping, 1.0 + damping
    centre, half = (hi + lo) / 2, (hi - lo) / 2
    # State per node: solution x, residual r, direction p. Start from x = 0, so r = right-hand side.
    state = sq.select("node", F.lit(0.0).alias("x"), (F.lit((1 - damping) / n) / F.col("sq")).alias("r"),
                      F.lit(0.0).alias("p"), "sq")
    alpha = beta = 0.0
    for i in range(1, chebyshev_rounds(damping, tolerance) + 1):
        if i == 1:
            alpha = 1.0 / centre
        elif i == 2:
            beta = 0.5 * (half * alpha) ** 2
            alpha = 1.0 / (centre - beta / alpha)
        else:
            beta = (half * alpha / 2) ** 2
            alpha = 1.0 / (centre - beta / alpha)
        vec = state.select(
            F.col("node").alias("src"), "x", "r", (F.col("r") + F.lit(beta) * F.col("p")).alias("p"), "sq"
        )
        own = F.col("own")
        g = q.join(broadcast_if_small(vec, n), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.when(~own, F.col("q") * F.col("p"))).alias("np"),
            F.max(F.when(own, F.col("x"))).alias("x"),
            F.max(F.when(own, F.col("r"))).alias("r"),
            F.max(F.when(own, F.col("p"))).alias("p"),
            F.max(F.when(own, F.col("sq"))).alias("sq"),
        )
        ap = F.col("p") - F.lit(damping) * F.coalesce("np", F.lit(0.0))
        state = g.select(
            "node", (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"), (F.col("r") - F.lit(alpha) * ap).alias("r"),
            "p", "sq",
        )
        if i % rounds_per_checkpoint == 0:
            state = state.checkpoint()
    return state.select("node", (F.col("x") * F.col("sq")).alias("rank"))
