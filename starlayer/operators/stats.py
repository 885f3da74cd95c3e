"""Exact order statistics and least-squares fits that hold up when one group is huge.

Exact quantiles need each value's rank inside its group. Instead of gathering a group into one
task (``percentile`` keeps a group's values in one buffer; a window sorts a group in one task),
equal values are counted first, and the counted values are range-partitioned on ``(group, value)``.
The totals of the partitions tell which of them hold the wanted ranks, and only those are sorted.
A group holding a third of all rows is spread over many tasks, and so is a value repeated that often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.operators.joins import broadcast_if_small, join_on


def counted_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-null values ``_v`` of each group with their count ``_c``, range-partitioned in order."""
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = values.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return checkpointed(counted.repartitionByRange(*group_cols, "_v"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Per group: ``n`` and, for each p, the linear interpolation at position p*(n-1) of the
    sorted values (columns named ``q0_5`` etc.). NULL values are ignored."""
    group_cols = list(group_cols)
    counted = counted_values(df, group_cols, value_col).withColumn("_part", F.spark_partition_id())
    parts = counted.groupBy(*group_cols, "_part").agg(F.sum("_c").alias("_m"))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("n", F.sum("_m").over(group)).withColumn("_before", F.coalesce(F.sum("_m").over(earlier), F.lit(0)))

    def position(p: float, n: Column) -> Column:
        return F.lit(p) * (n - 1)

    ranks = F.array(*[
        F.struct(F.lit(i).alias("q"), F.lit(upper).alias("upper"), (edge(position(p, F.col("n"))) + 1 - F.col("_before")).alias("rank"))
        for i, p in enumerate(probs)
        for upper, edge in ((False, F.floor), (True, F.ceil))
    ])
    here = F.filter(ranks, lambda r: (r["rank"] >= 1) & (r["rank"] <= F.col("_m")))
    wanted = checkpointed(placed.select(*group_cols, "_part", "n", here.alias("_ranks")).filter(F.size("_ranks") > 0))

    rows = join_on(counted, broadcast_if_small(wanted), [*group_cols, "_part"])
    rows = rows.withColumn("_upto", F.sum("_c").over(Window.partitionBy(*group_cols, "_part").orderBy("_v")))
    held = F.filter("_ranks", lambda r: (r["rank"] > F.col("_upto") - F.col("_c")) & (r["rank"] <= F.col("_upto")))
    hits = rows.select(*group_cols, "n", "_v", F.explode(held).alias("_r"))

    def quantile(i: int, p: float) -> Column:
        lower, upper = (F.max(F.when((F.col("_r.q") == i) & (F.col("_r.upper") == u), F.col("_v"))) for u in (False, True))
        at = position(p, F.max("n"))
        return (lower + (at - F.floor(at)) * (upper - lower)).alias(quantile_column(p))

    return hits.groupBy(*group_cols).agg(F.max("n").alias("n"), *[quantile(i, p) for i, p in enumerate(probs)])


def quantile_column(p: float) -> str:
    return f"q{p}".replace(".", "_")


def line_fit(df: DataFrame, group_cols: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group, with r2 and n.

    Uses Spark's streaming (mergeable, numerically stable) co-moments rather than raw power sums.
    slope and intercept are NULL when x takes fewer than two distinct values; r2 is NULL when y
    is constant.
    """
    g = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(
        (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.least(F.lit(1.0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))),
    )
    return g.select(
        *group_cols,
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
        "n",
    )
