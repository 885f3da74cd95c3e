"""Models checked against brute-force computations and their defining properties."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starlayer.operators.graph import chebyshev_rounds, weighted_pagerank
from starlayer.plans import models as M


def _export_lines(data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "trade_lines.parquet"))
    return pdf[pdf["flow"] == 1].drop_duplicates("line_id")


def test_network_rank_matches_power_iteration(spark, sf0001):
    lines = _export_lines(sf0001).dropna(subset=["noUf", "noPaispt"])
    w = lines.groupby(["noUf", "noPaispt"])["vlFob"].sum()
    w = w[w > 0]
    nodes = [("state", s) for s in sorted(set(w.index.get_level_values(0)))] + [
        ("country", c) for c in sorted(set(w.index.get_level_values(1)))
    ]
    idx = {n: i for i, n in enumerate(nodes)}
    mat = np.zeros((len(nodes), len(nodes)))
    for (s, c), v in w.items():
        mat[idx[("state", s)], idx[("country", c)]] += v
        mat[idx[("country", c)], idx[("state", s)]] += v
    trans = mat / mat.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * trans.T @ r
    got = {(row["node_type"], row["node"]): row["rank"] for row in M.route_network_rank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    for n, i in idx.items():
        assert got[n] == pytest.approx(r[i], rel=1e-9, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_chebyshev_round_count_is_modest():
    assert chebyshev_rounds(0.85, 1e-13) < 60


def test_pagerank_on_a_star_graph(spark):
    # Made-up graph: one hub linked to three leaves with equal weights.
    edges = spark.createDataFrame([("hub", "a", 1.0), ("hub", "b", 1.0), ("hub", "c", 1.0)], "src string, dst string, w double")
    ranks = {r["node"]: r["rank"] for r in weighted_pagerank(edges).collect()}
    # Closed form: hub = (0.15/4 + 0.85 * 3 * leaf), leaf = 0.15/4 + 0.85 * hub / 3.
    leaf = (0.15 / 4 + 0.85 * (0.15 / 4) / 3) / (1 - 0.85 * 0.85)
    assert ranks["a"] == pytest.approx(leaf, rel=1e-10)
    assert ranks["hub"] == pytest.approx(1 - 3 * leaf, rel=1e-10)


def test_clusters_cover_every_destination(spark, sf001):
    got = M.destination_profile_clusters(spark, sf001, k=4).collect()
    names = {r["noPaispt"] for r in got}
    expected = set(_export_lines(sf001)["noPaispt"].dropna())
    assert names == expected and len(got) == len(expected)
    assert {r["cluster"] for r in got} <= set(range(4))


def test_forecast_matches_a_direct_computation(spark, sf0001):
    got = M.monthly_export_forecast(spark, sf0001).toPandas()
    lines = _export_lines(sf0001)
    lines["m"] = lines["coAno"] * 12 + lines["coMes"] - 1
    lo, hi = lines["m"].min(), lines["m"].max()
    lines["heading"] = lines["coNcm"].str[:4]
    series = lines.dropna(subset=["noPaispt"]).groupby(["heading", "noPaispt"])
    checked = 0
    for (h, c), grp in list(series)[:25]:
        y = grp.groupby("m")["vlFob"].sum().reindex(range(lo, hi + 1), fill_value=0).astype(float)
        cal = (y.index % 12) + 1
        overall = y.mean()
        prof = y.groupby(cal).transform("mean") / overall if overall > 0 else pd.Series(1.0, index=y.index)
        d = np.where(prof > 0, y / prof, y)
        t = np.asarray(y.index, dtype=float)
        slope = ((t - t.mean()) * (d - d.mean())).sum() / ((t - t.mean()) ** 2).sum()
        level = d[-12:].mean()
        by_cal = dict(zip(cal, prof))
        for hz in range(1, 13):
            m = hi + hz
            want = max(0.0, level + slope * (hz + 5.5)) * by_cal.get(m % 12 + 1, 1.0)
            row = got[(got.heading == h) & (got.noPaispt == c) & (got.horizon == hz)]
            assert len(row) == 1
            assert row["forecast_fob"].iloc[0] == pytest.approx(want, rel=1e-6, abs=1e-6)
            assert (row["year"].iloc[0], row["month"].iloc[0]) == (m // 12, m % 12 + 1)
        checked += 1
    assert checked > 0


def test_anomaly_scores_every_line_and_is_calibrated(spark, sf001):
    scored = M.unit_value_anomaly_model(spark, sf001)
    lines = _export_lines(sf001)
    assert scored.count() == len(lines)
    priced = scored.filter(F.col("z_score").isNotNull())
    stats = priced.agg(F.avg("z_score").alias("m"), F.stddev_pop("z_score").alias("s")).first()
    assert abs(stats["m"]) < 1e-6 and stats["s"] == pytest.approx(1.0, rel=1e-6)
    unpriced = scored.filter(F.col("unit_value").isNull())
    assert unpriced.filter(F.col("z_score").isNotNull()).count() == 0
    # The fitted model explains price better than the overall mean does.
    test = priced
    err = test.select(F.avg(F.pow(F.log("unit_value") - F.log("expected_unit_value"), 2))).first()[0]
    base = test.select(F.log("unit_value").alias("l")).agg(F.var_pop("l")).first()[0]
    assert err < base
