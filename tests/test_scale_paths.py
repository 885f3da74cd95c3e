"""The paths taken on large data give the same rows as the small-data paths.

Lookup sides above ``spark.starlayer.broadcastMaxRows`` are joined with a shuffle instead of a
broadcast; forcing the bound to zero runs those paths on the test tables.
"""

from __future__ import annotations

from starlayer.plans import lines as L
from starlayer.plans import quality as Q
from starlayer.plans import warehouse as W
from tests.compare import assert_rows_equal

QUERIES = [
    W.gold_star_build, W.gold_fact_null_safe, W.flagship_country_month, Q.star_roundtrip_check,
    L.outlier_unit_values, L.stratified_sample_lines, Q.unknown_product_codes, Q.product_description_asof,
]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_shuffle_joins_match_broadcast_joins(spark, odd):
    small = {fn.__name__: _rows(fn(spark, odd)) for fn in QUERIES}
    # No broadcast at all: neither the library's measured hints nor Spark's own size threshold.
    settings = {
        "spark.starlayer.broadcastMaxRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for fn in QUERIES:
            assert_rows_equal(_rows(fn(spark, odd)), small[fn.__name__], context=fn.__name__)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
