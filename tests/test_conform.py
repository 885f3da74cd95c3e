"""Lenient casts, column checks and dense keys on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlayer.functions.casts import lenient_float, lenient_int
from starlayer.operators.conform import MissingColumnsError, to_silver
from starlayer.operators.keys import dense_keys
from starlayer.plans import exports as X

INT_CASES = [
    ("2023", 2023), (" 7 ", 7), ("07", 7), ("+5", 5), ("-3", -3), ("12.7", 12), ("-0.9", 0), ("5.", 5),
    ("", None), ("n/d", None), ("1,5", None), ("1e3", None), ("99999999999", None), (None, None), ("12 3", None),
]
FLOAT_CASES = [
    ("123", 123.0), (" 123 ", 123.0), ("123.0", 123.0), ("1e0", 1.0), ("1.5E2", 150.0), ("-2.5", -2.5),
    (".5", 0.5), ("123456789", 123456792.0), ("", None), ("n/d", None), ("1,5", None), ("NaN", None),
    ("12d", None), ("0x10", None), (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [v for _, v in INT_CASES]


def test_lenient_float_rounds_to_32_bits(spark):
    df = spark.createDataFrame([(t,) for t, _ in FLOAT_CASES], "t string")
    got = [r[0] for r in df.select(lenient_float("t")).collect()]
    assert got == [v for _, v in FLOAT_CASES]


def test_casts_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([("n/d",), ("1,5",), ("7",)], "t string")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r[0] for r in df.select(lenient_int("t")).collect()] == [None, None, 7]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_silver_keeps_every_row_and_extra_columns(spark):
    # Made-up extract rows: a clean one, a malformed one, and a repeat of the first.
    rows = [
        ("2023", "01", "02013000", "Carne", "UF A", "País", "Bloco", "MARÍTIMA", "URF 1", "10", "2", "x"),
        ("n/d", "1", None, None, None, None, None, None, None, "", None, "y"),
        ("2023", "01", "02013000", "Carne", "UF A", "País", "Bloco", "MARÍTIMA", "URF 1", "10", "2", "x"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*X.BRONZE_FIELDS, "extra"]))
    silver = to_silver(df, X.SILVER_RENAMES, X.SILVER_TYPES, X.BRONZE_FIELDS)
    assert silver.columns[:2] == ["ano", "mes"] and silver.columns[-1] == "extra"
    got = silver.collect()
    assert len(got) == 3
    assert got[1]["ano"] is None and got[1]["mes"] == 1 and got[1]["valor_fob_us"] is None


def test_missing_columns_are_refused_before_anything_runs(spark):
    df = spark.createDataFrame([("2023",)], "coAno string")
    with pytest.raises(MissingColumnsError):
        to_silver(df, X.SILVER_RENAMES, X.SILVER_TYPES, X.BRONZE_FIELDS)


members = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB éÉ́", max_size=4)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values=members, parts=st.integers(min_value=1, max_value=7))
def test_dense_keys_are_one_to_n_in_byte_order(spark, values, parts):
    distinct = list(dict.fromkeys(values))
    df = spark.createDataFrame([(v,) for v in distinct], "v string").repartition(parts)
    got = dense_keys(df, [F.col("v").asc_nulls_first()], "k", num_partitions=parts).collect()
    expected = sorted(distinct, key=lambda v: (v is not None, (v or "").encode("utf-8")))
    assert sorted(r["k"] for r in got) == list(range(1, len(distinct) + 1))
    by_key = {r["k"]: r["v"] for r in got}
    assert [by_key[k] for k in range(1, len(distinct) + 1)] == expected


def test_dense_keys_per_group(spark):
    rows = [("a", "z"), ("a", None), ("a", "b"), ("b", "q"), ("b", "Q")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {(r["g"], r["v"]): r["k"] for r in dense_keys(df, [F.col("v").asc_nulls_first()], "k", ["g"], 3).collect()}
    assert got == {("a", None): 1, ("a", "b"): 2, ("a", "z"): 3, ("b", "Q"): 1, ("b", "q"): 2}


def test_single_lookup_plain_and_null_safe(spark):
    from starlayer.operators.star import build_dimension, lookup_key, project_fact

    df = spark.createDataFrame([("x", 1.0), (None, 2.0), ("y", 3.0), ("x", 4.0)], "pais string, v double")
    dim = build_dimension(df, "pais")
    assert sorted(tuple(r) for r in dim.collect()) == [(1, None), (2, "x"), (3, "y")]
    plain = lookup_key(df, dim, "pais")
    assert sorted((r["v"], r["id_pais"]) for r in plain.collect()) == [(1.0, 2), (3.0, 3), (4.0, 2)]
    safe = project_fact(lookup_key(df, dim, "pais", null_safe=True), ["v"], ["pais"])
    assert safe.columns == ["v", "id_pais"]
    assert sorted(tuple(r) for r in safe.collect()) == [(1.0, 2), (2.0, 1), (3.0, 3), (4.0, 2)]


def test_shape(spark):
    from starlayer.operators.ingest import shape

    row = shape(spark.range(5).withColumn("a", F.lit(1))).first()
    assert (row["n_rows"], row["n_cols"]) == (5, 2)
