"""Forecasts that add up, against a dense least-squares solution, and silver at chosen moments."""

import datetime as dt

import numpy as np
import pytest
from starlayer.plans import outlook


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reconciled_forecast_is_the_least_change(spark, request, folder):
    rows = outlook.coherent_export_forecast(spark, request.getfixturevalue(folder)).collect()
    months = {(r["coAno"], r["coMes"]) for r in rows}
    assert len(months) == 12
    length = {"total": 0, "chapter": 2, "heading": 4, "code": 99}
    for month in months:
        own = [r for r in rows if (r["coAno"], r["coMes"]) == month]
        codes = [r["node"] for r in own if r["level"] == "code"]
        sums = np.array([[c[: length[r["level"]]] == r["node"] for c in codes] for r in own], float)
        base = np.array([r["base_fob"] for r in own])
        assert np.isfinite(base).all()
        want = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
        assert np.allclose([r["forecast_fob"] for r in own], want, rtol=1e-6, atol=1e-6 * abs(base).max())


def test_forecasts_that_add_up_stay(spark):
    nodes = [(0, "", "", 6.0), (1, "a", "", 5.0), (1, "b", "", 1.0), (2, "a1", "a", 2.0), (2, "a2", "a", 3.0), (2, "b1", "b", 1.0)]
    base = spark.createDataFrame([(*n, 1) for n in nodes], "level int, node string, parent string, y double, t int")
    assert all(r["reconciled"] == pytest.approx(r["y"], abs=1e-12) for r in outlook.reconcile(base, "t", "y").collect())
