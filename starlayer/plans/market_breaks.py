"""What a lasting break in a destination's exports cost or brought, against what would have come without it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import broadcast_max_rows, checkpointed, ensure_workers_import
from starlayer.functions.text import normal_form_col
from starlayer.operators.ingest import spread
from starlayer.plans.history import level_breaks, month_by_month, monthly_exports

EFFECT_SCHEMA = (
    "country string, break_year int, break_month int, weights array<struct<donor: string, weight: double>>, "
    "fit_error double, actual_fob bigint, expected_fob double, effect_fob double"
)
EXCESS = 5e-5  # how far a fit's mean squared error may lie above the smallest possible


def _nearest_shares(x: np.ndarray) -> np.ndarray:
    """The point nearest to ``x`` whose parts are at least 0 and sum to 1."""
    falling = np.sort(x)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(x) + 1)
    return np.maximum(x - excess[np.flatnonzero(falling > excess)[-1]], 0)


def share_weights(parts: np.ndarray, target: np.ndarray, excess: float = EXCESS) -> np.ndarray:
    """Shares of the columns of ``parts`` whose weighted sum comes closest to ``target`` by mean squared difference.

    Accelerated gradient steps go on until the error is proven to lie within ``excess`` of the smallest possible.
    """
    square, cross = parts.T @ parts / len(target), parts.T @ target / len(target)
    step = 1 / max(np.linalg.eigvalsh(square)[-1], 1e-300)
    weights = ahead = np.full(parts.shape[1], 1 / parts.shape[1])
    pace = 1.0
    while True:
        slope = square @ weights - cross
        # The error is convex: no shares lie lower than its tangent at the best single column.
        if 2 * (slope @ weights - slope.min()) <= excess:
            return weights
        new = _nearest_shares(ahead - step * (square @ ahead - cross))
        if (ahead - new) @ (new - weights) > 0:
            pace = 1.0  # the momentum points uphill: start it again
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - weights)
        weights, pace = new, faster


def break_effects(series: DataFrame) -> DataFrame:
    """Effects of the breaks in ``series``: value ``y`` of each ``country`` in every month ``_m`` of the period."""
    spark = series.sparkSession
    ensure_workers_import(spark)
    breaks = level_breaks(series, "country").where("s1 > 0").select("country", "_m", "n1")
    in_order = F.array_sort(F.collect_list(F.struct("_m", "y")))
    rows = checkpointed(series.groupBy("country").agg(F.transform(in_order, lambda s: s["y"]).alias("y")))
    # One short row per country, which every task holds: measured first.
    if (n := rows.count()) > broadcast_max_rows(spark):
        raise ValueError(f"{n} destinations are too many to compare each with all others")
    held = rows.toPandas()
    shared = spark.sparkContext.broadcast((held["country"].to_numpy(), np.array(held["y"].tolist(), float)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, values = shared.value
        for batch in batches:
            out = []
            for country, month, n_before in batch.itertuples(index=False):
                means = values[:, :n_before].mean(axis=1)
                own = names == country
                donors = np.flatnonzero((means > 0) & ~own)
                if not len(donors):
                    continue
                mean, value = means[own][0], values[own][0]
                mixed = (values[donors] / means[donors, None]).T
                weights = share_weights(mixed[:n_before], value[:n_before] / mean)
                error = np.mean((mixed[:n_before] @ weights - value[:n_before] / mean) ** 2)
                actual, expected = value[n_before:].sum(), mean * (mixed[n_before:] @ weights).sum()
                used = [{"donor": names[d], "weight": w} for d, w in zip(donors, weights.tolist()) if w > 0]
                out.append((country, month // 12, month % 12 + 1, used, error, int(actual), expected, actual - expected))
            yield pd.DataFrame(out, columns=columns)

    columns = spark.createDataFrame([], EFFECT_SCHEMA).columns
    return spread(breaks).mapInPandas(compare, EFFECT_SCHEMA)


def market_break_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination with a lasting break: exports since then, and what a mix of other destinations lets expect.

    The mix follows the destination's months before the break as closely as shares of others can, each
    taken relative to its own mean. Spellings that differ in case, white space or accent encoding are one country.
    """
    ensure_workers_import(spark)
    monthly, lo, hi = monthly_exports(spark, data_dir)
    named = monthly.groupBy(normal_form_col("noPaispt").alias("country"), "_m").agg(F.sum("y").alias("y"))
    return break_effects(checkpointed(month_by_month(checkpointed(named), "country", lo, hi)))
