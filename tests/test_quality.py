"""Quality reports whose rules are easier to state in Python than in SQL."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest

from starlayer.functions.text import normal_form
from starlayer.plans import quality as Q
from tests.compare import assert_rows_equal

ATTRS = ["noNcmpt", "noUf", "noPaispt", "noBlocopt", "noVia", "noUrf"]


def test_normal_form_rules():
    decomposed = unicodedata.normalize("NFD", "Quevária")
    assert normal_form(decomposed) == normal_form("Quevária") == "quevária"
    assert normal_form("  Straße   do  Sul ") == "strasse do sul"
    assert normal_form("Quevaria") != normal_form("Quevária")
    assert normal_form(None) is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_member_spelling_variants(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pdf = pd.read_parquet(os.path.join(data_dir, "export_records.parquet"))
    expected = []
    for a in ATTRS:
        counts = pdf[a].dropna().value_counts()
        forms = {}
        for raw in counts.index:
            forms.setdefault(normal_form(raw), []).append(raw)
        for form, raws in forms.items():
            if len(raws) >= 2:
                expected += [(a, r, form, int(counts[r]), len(raws)) for r in raws]
    got = Q.member_spelling_variants(spark, data_dir).collect()
    assert_rows_equal([tuple(r) for r in got], expected, context=which)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_star_roundtrip_restores_silver(spark, request, which):
    assert Q.star_roundtrip_check(spark, request.getfixturevalue(which)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stratified_sample_is_the_k_smallest_hashes(spark, request, which):
    from pyspark.sql import functions as F

    from starlayer.plans import lines as L

    data_dir = request.getfixturevalue(which)
    got = L.stratified_sample_lines(spark, data_dir)
    # Brute force: rank every export line of its stratum by the same seeded hash.
    full = (
        spark.read.parquet(os.path.join(data_dir, "trade_lines.parquet")).filter("flow = 1")
        .select("line_id", "coAno", "noPaispt", "vlFob").distinct()
        .withColumn("_r", F.xxhash64(F.lit(17), "line_id"))
        .toPandas()
    )
    full["n"] = full.groupby(["coAno", "noPaispt"], dropna=False)["line_id"].transform("size")
    full = full.sort_values(["_r", "line_id"])
    full["rank"] = full.groupby(["coAno", "noPaispt"], dropna=False).cumcount() + 1
    import math

    want = full[full["rank"] <= (0.01 * full["n"]).map(math.ceil)]
    expected = [(r.line_id, r.coAno, r.noPaispt, r.vlFob, r.n) for r in want.itertuples()]
    assert_rows_equal([tuple(r) for r in got.collect()], expected, context=which)


def test_rounding_is_reported_beyond_the_whole_numbers_of_a_double(spark, scratch):
    import uuid

    from starlayer.plans.quality import float_rounding_report

    folder = f"{scratch}/rounding-{uuid.uuid4().hex}"
    texts = ["9007199254740993", "9007199254740992", "1152921504606846976", "16777217", "5"]
    rows = spark.createDataFrame([(t, "1") for t in texts], "vlFob string, kgLiquido string")
    rows.write.parquet(f"{folder}/export_records.parquet")
    got = {r["raw_text"]: r["abs_error"] for r in float_rounding_report(spark, folder).collect()}
    assert got == {"9007199254740993": 1.0, "16777217": 1.0}
