"""Exact-size stratified samples without ranking every row.

Each row gets a seeded hash; a stratum of n rows keeps the k = ceil(fraction * n) rows with the
smallest hashes -- a uniformly random k-subset for a good hash. Ranking all rows would sort and
checkpoint the whole table, so rows are first cut per stratum at a hash threshold set a few
standard deviations above k/n: the k smallest hashes lie below the cut whenever at least k rows
do, which is checked per stratum, and the rare stratum that falls short is taken whole. Only the
candidates (about ``fraction`` of the data) are ranked, with range-partitioned dense keys, so even
a stratum holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.operators.joins import broadcast_if_small, join_on
from starlayer.operators.keys import dense_keys

_TWO_63 = 9.223372036854775808e18


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, fraction: float, seed: int, size_col: str = "stratum_size"
) -> DataFrame:
    """Rows of ``df`` drawn ceil(fraction * n) per stratum, plus ``size_col`` (the stratum's n)."""
    strata = list(strata)
    hashed = df.withColumn("_r", F.xxhash64(F.lit(seed), F.col(id_col)))
    sizes = hashed.groupBy(*strata).agg(F.count(F.lit(1)).alias(size_col))
    k = F.ceil(F.lit(fraction) * F.col(size_col))
    # Threshold on the hash scaled to [0, 1): expected candidates k plus a wide safety margin.
    cut = F.least(F.lit(1.0), (k + F.lit(6.0) * F.sqrt(k) + F.lit(10.0)) / F.col(size_col))
    plan = checkpointed(sizes.select(*strata, size_col, k.alias("_k"), cut.alias("_cut")))
    sizes_k = plan.select(*strata, "_k")
    plan = broadcast_if_small(plan)
    unit = (F.col("_r").cast("double") + F.lit(_TWO_63)) / F.lit(2 * _TWO_63)
    joined = join_on(hashed, plan, strata)
    candidates = joined.filter(unit < F.col("_cut"))
    found = candidates.groupBy(*strata).agg(F.count(F.lit(1)).alias("_c"))
    # A stratum without any candidate has no row in `found`.
    short = join_on(sizes_k, found, strata, "left").filter(F.coalesce("_c", F.lit(0)) < F.col("_k")).select(*strata)
    # Strata whose cut kept fewer than k rows (very unlikely) are taken whole. The short list is
    # at most one row per stratum and usually empty; AQE broadcasts it from its measured size.
    redo = join_on(joined, short, strata, "left_semi").filter(unit >= F.col("_cut"))
    pool = candidates.unionByName(redo)
    ranked = dense_keys(pool, [F.col("_r").asc(), F.col(id_col).asc()], "_rank", strata)
    return ranked.filter(F.col("_rank") <= F.col("_k")).drop("_r", "_k", "_cut", "_rank")
