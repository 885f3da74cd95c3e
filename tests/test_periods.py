"""Periods answered from monthly summaries, against the lines themselves."""

import bisect
import collections

import pytest

from starlayer.plans import periods
from starlayer.plans.lines import exports_of


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_period_matches_its_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = exports_of(spark, data_dir, "coAno", "coMes", "coNcm", "vlFob", "kgLiquido", *periods.ROUTE).collect()
    by_month = collections.defaultdict(list)
    for r in lines:
        by_month[r["coNcm"][:4], r["coAno"] * 12 + r["coMes"] - 1].append(r)
    months = [m for _, m in by_month]
    want = {}
    for heading in {h for h, _ in by_month}:
        for since in range(min(months), max(months) + 1):
            n, routes, prices = 0, set(), []
            for to in range(since, max(months) + 1):
                for r in by_month.get((heading, to), []):
                    n += 1
                    routes.add(tuple(r[c] for c in periods.ROUTE))
                    if r["kgLiquido"] and r["kgLiquido"] > 0:
                        bisect.insort(prices, r["vlFob"] / r["kgLiquido"])
                if n:
                    want[heading, since, to] = n, len(routes), list(prices)
    got = periods.period_summary_store(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        key = r["heading"], r["from_year"] * 12 + r["from_month"] - 1, r["to_year"] * 12 + r["to_month"] - 1
        n, routes, prices = want[key]
        assert r["n_lines"] == n and abs(r["n_routes_est"] - routes) <= max(1, 0.05 * routes)
        if not prices:
            assert r["p50_unit_value"] is None
            continue
        first, last = bisect.bisect_left(prices, r["p50_unit_value"]) + 1, bisect.bisect_right(prices, r["p50_unit_value"])
        slack = max(1, 0.02 * len(prices))
        assert first <= last and first - slack <= 0.5 * len(prices) <= last + slack


def test_new_month_leaves_other_summaries_alone(spark, tmp_path):
    schema = "coAno int, coMes int, coNcm string, noUf string, noUrf string, noPaispt string, vlFob long, kgLiquido long"
    old = [(2024, 1, "02011000", None, "a", "x", 10, 5), (2024, 2, "02011000", "a", None, "x", 10, None)]
    path = periods.store_months(spark.createDataFrame(old, schema), f"{tmp_path}/store")
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    periods.store_months(spark.createDataFrame([(2024, 4, "02011000", "a", None, "x", 12, 4)], schema), path)
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    rows = periods.every_period(spark.read.parquet(path)).collect()
    told = {(r["from_month"], r["to_month"]): (r["n_lines"], r["n_routes_est"], r["p50_unit_value"]) for r in rows}
    assert told[1, 1] == (1, 1, 2.0) and told[2, 3] == (1, 1, None) and told[1, 3] == (2, 2, 2.0)
    assert told[3, 4] == (1, 1, 3.0) and told[1, 4][:2] == (3, 2) and (3, 3) not in told
