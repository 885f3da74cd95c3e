"""Approximate queries against exact brute force, within the error each one promises."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from starlayer.plans import lines as L


def _exports(data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "trade_lines.parquet"))
    return pdf[pdf["flow"] == 1].drop_duplicates("line_id")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_destinations_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ex = _exports(data_dir)
    exact = ex.groupby(["coNcm", "coAno"], dropna=False)["noPaispt"].nunique()
    got = {(r["coNcm"], r["coAno"]): r["n_countries_est"] for r in L.approx_distinct_destinations(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n), key


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unit_value_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ex = _exports(data_dir)
    ex = ex[ex["kgLiquido"] > 0].copy()
    ex["uv"] = ex["vlFob"].astype(float) / ex["kgLiquido"].astype(float)
    ex["heading"] = ex["coNcm"].str[:4]
    groups = {k: np.sort(g["uv"].to_numpy()) for k, g in ex.groupby(["heading", "coAno"])}
    got = L.approx_unit_value_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["heading"], r["coAno"])]
        n = len(vals)
        assert r["n_lines"] == n
        for p, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            assert hi > lo, "reported value must be a unit value of the group"
            # Some rank of the value lies within 0.01 * n of p * n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (r["heading"], r["coAno"], p)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_routes_meet_the_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ex = _exports(data_dir)
    n = len(ex)
    exact = ex.groupby(["noUf", "noUrf", "noPaispt"], dropna=False).size()
    got = {(r["noUf"], r["noUrf"], r["noPaispt"]): r["n_lines_est"] for r in L.approx_heavy_routes(spark, data_dir).collect()}

    def norm(k):
        return tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in k)

    exact = {norm(k): v for k, v in exact.items()}
    for k, v in exact.items():
        if v >= 0.002 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.0018 * n
        assert abs(est - exact[k]) <= 0.0002 * n
