"""Cosine similarity of every pair of sparse vectors, computed block by block.

Items (e.g. countries) are hashed into blocks of bounded size; each pair of blocks meets in one
task, where the two blocks' vectors become dense matrices and one matrix product yields all their
pair similarities. Each vector is replicated once per block, never once per partner, and no group
ever holds more than two blocks, so the work per task is bounded whatever the item count.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "item_a string, item_b string, cosine double, n_shared bigint"


def _block_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
    wide = pdf.pivot_table(index="item", columns="dim", values="v", aggfunc="sum", fill_value=0.0)
    blocks = pdf.drop_duplicates("item").set_index("item")["_block"]
    left = wide.loc[blocks[blocks == lo].index]
    right = wide.loc[blocks[blocks == hi].index]
    a, b = left.to_numpy(dtype=float), right.to_numpy(dtype=float)
    dots = a @ b.T
    shared = (a > 0).astype(np.int64) @ (b > 0).astype(np.int64).T
    norms = np.sqrt((a * a).sum(axis=1))[:, None] * np.sqrt((b * b).sum(axis=1))[None, :]
    met = norms > 0
    if lo == hi:
        met = np.triu(met, 1)
    i, j = np.nonzero(met)
    x, y = left.index.to_numpy(dtype=object)[i], right.index.to_numpy(dtype=object)[j]
    ordered = (x < y).astype(bool)  # code-point order is UTF-8 byte order
    return pd.DataFrame({
        "item_a": np.where(ordered, x, y), "item_b": np.where(ordered, y, x),
        "cosine": np.minimum(1.0, dots[i, j] / norms[i, j]), "n_shared": shared[i, j],
    })


def block_count(n_items: int, block_size: int, tasks: int) -> int:
    """Blocks of at most about ``block_size`` items, and enough of them for a pair of blocks per task."""
    for_tasks = math.ceil((math.sqrt(8 * tasks + 1) - 1) / 2)
    return max(1, math.ceil(n_items / block_size), min(n_items, for_tasks))


def all_pairs_cosine(vectors: DataFrame, block_size: int = 256) -> DataFrame:
    """``vectors(item, dim, v)`` -> one row per unordered pair of items with non-zero vectors.

    ``item_a`` precedes ``item_b`` in UTF-8 byte order; ``n_shared`` counts dimensions where
    both values are positive.
    """
    nonzero = vectors.groupBy("item").agg(F.sum(F.col("v") * F.col("v")).alias("_ss")).filter(F.col("_ss") > 0)
    kept = vectors.join(nonzero.select("item"), "item", "left_semi")
    n_blocks = block_count(nonzero.count(), block_size, vectors.sparkSession.sparkContext.defaultParallelism)
    blocked = kept.withColumn("_block", F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_other")
    spread = blocked.select("*", partner).select(
        "item", "dim", "v", "_block",
        F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"),
    )
    return spread.groupBy("_lo", "_hi").applyInPandas(_block_pairs, PAIR_SCHEMA)
