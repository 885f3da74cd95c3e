"""Exact quantiles and least squares against numpy on rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from starlayer.operators.stats import counted_values, exact_quantiles, line_fit, quantile_column

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _rows(seed):
    rng = np.random.default_rng(seed)
    rows = []
    # A hot group with many ties, a few mid-size groups, single-value groups and a NULL key.
    rows += [("hot", float(v)) for v in rng.integers(0, 50, 3000)]
    for g in range(5):
        rows += [(f"g{g}", float(v)) for v in rng.normal(100, 30, 200)]
    rows += [("one", 7.5), (None, 3.0), (None, 1.0), ("with_null", None), ("with_null", 2.0)]
    return rows


def _expected(rows):
    out = {}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals = np.sort(np.array(vals))
        out[g] = (len(vals), [float(np.quantile(vals, p, method="linear")) for p in PROBS])
    return out


@pytest.mark.parametrize("seed", [10, 1000, 10000])
def test_quantiles_are_exact(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = exact_quantiles(df, ["g"], "v", PROBS).collect()
    want = _expected(rows)
    assert len(got) == len(want)
    for r in got:
        n, qs = want[r["g"]]
        assert r["n"] == n
        for p, q in zip(PROBS, qs):
            assert r[quantile_column(p)] == pytest.approx(q, rel=1e-12, abs=1e-12), (r["g"], p)


def test_a_price_shared_by_most_rows_is_ranked_as_one(spark):
    rows = [("hot", 5.0)] * 8000 + [("hot", float(v)) for v in range(10, 2010)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    assert counted_values(df, ["g"], "v").count() == 2001
    got = exact_quantiles(df, ["g"], "v", PROBS).first()
    assert [got[quantile_column(p)] for p in PROBS] == pytest.approx(_expected(rows)["hot"][1], rel=1e-12)


def test_line_fit_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1e6, 500)
    y = 3.5 * x + 1000 + rng.normal(0, 1e4, 500)
    rows = [("a", float(a), float(b)) for a, b in zip(x, y)] + [("flat", 2.0, 1.0), ("flat", 2.0, 3.0)]
    got = {r["g"]: r for r in line_fit(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()}
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - np.sum((y - (slope * x + intercept)) ** 2) / np.sum((y - y.mean()) ** 2)
    assert got["a"]["slope"] == pytest.approx(slope, rel=1e-9)
    assert got["a"]["intercept"] == pytest.approx(intercept, rel=1e-6)
    assert got["a"]["r2"] == pytest.approx(r2, rel=1e-9)
    assert got["flat"]["slope"] is None and got["flat"]["intercept"] is None and got["flat"]["r2"] is None
