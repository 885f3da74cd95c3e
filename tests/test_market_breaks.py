"""Break effects: a planted ban, and fits that no other shares improve."""

import numpy as np
import pytest

from starlayer.plans import market_breaks


def test_share_weights_are_the_best(spark):
    rng = np.random.default_rng(5)
    for months, donors in ((6, 1), (12, 3), (40, 60)):
        parts = rng.gamma(0.3, 1, (months, donors))
        parts /= parts.mean(axis=0)
        target = rng.gamma(2, 0.5, months)
        weights = market_breaks.share_weights(parts, target)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        best = np.mean((parts @ weights - target) ** 2)
        for other in rng.dirichlet(np.full(donors, 0.1), 3000):
            mixed = weights + np.outer((0.01, 0.1, 1), other - weights)
            assert best <= ((mixed @ parts.T - target) ** 2).mean(axis=1).min() + market_breaks.EXCESS


def test_planted_ban_is_measured(spark):
    months = np.arange(36)
    steady, seasonal = 1000 + 10 * months, 2000 + (800 * np.sin(months)).astype(int)
    banned = 3 * steady + seasonal
    series = {"steady": steady, "seasonal": seasonal, "banned": np.where(months < 24, banned, 0), "new": np.where(months < 30, 0, 500)}
    rows = [(c, 24000 + int(m), int(v)) for c, values in series.items() for m, v in zip(months, values)]
    found = market_breaks.break_effects(spark.createDataFrame(rows, "country string, _m long, y long")).collect()
    ban = next(r for r in found if r["country"] == "banned")
    assert (ban["break_year"], ban["break_month"], ban["actual_fob"]) == (2002, 1, 0)
    assert {w["donor"] for w in ban["weights"]} == {"steady", "seasonal"}
    assert ban["effect_fob"] == pytest.approx(-banned[24:].sum(), rel=0.02)
    assert "new" not in {r["country"] for r in found}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shares_of_every_destination(spark, request, folder):
    rows = market_breaks.market_break_effect(spark, request.getfixturevalue(folder)).collect()
    assert len({r["country"] for r in rows}) == len(rows) > 0
    for r in rows:
        assert sum(w["weight"] for w in r["weights"]) == pytest.approx(1) and min(w["weight"] for w in r["weights"]) > 0
        assert r["country"] not in {w["donor"] for w in r["weights"]}
        assert r["effect_fob"] == pytest.approx(r["actual_fob"] - r["expected_fob"])
