"""Every query that has an independent SQL statement beside its code must return the same rows.

The SQL runs in DuckDB over the same Parquet tables; the query runs on Spark through the library.
"""

from __future__ import annotations

import importlib
import importlib.resources as res
import pkgutil

import pytest

import starlayer.plans
import starlayer.streaming
from tests.compare import assert_matches_sql


def _sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in res.files("starlayer.plans").iterdir() if p.name.endswith(".sql"))


def _find(name: str):
    for package in (starlayer.plans, starlayer.streaming):
        for mod in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{mod.name}")
            fn = getattr(module, name, None)
            if callable(fn):
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", _sql_names())
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = res.files("starlayer.plans").joinpath(f"{name}.sql").read_text()
    df = _find(name)(spark, data_dir)
    assert_matches_sql(df, data_dir, sql, rel=1e-6, context=f"{name}@{which}")
