"""Response validation, fetch choice, flattening and bronze landing against a plain-Python model."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from starlayer.plans import responses as R
from tests.compare import assert_rows_equal

FIELDS = ["coAno", "coMes", "coNcm", "noNcmpt", "noUf", "noPaispt", "noBlocopt", "noVia", "noUrf", "vlFob", "kgLiquido"]


class Lit:
    """A JSON number remembered by its text."""

    def __init__(self, text):
        self.text = text


def _text(v):
    if v is None:
        return None
    if isinstance(v, Lit):
        return v.text
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, default=lambda o: o.text, separators=(",", ":"), ensure_ascii=False)


def _model(data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "api_responses.parquet")).to_dict("records")
    out = []
    for r in rows:
        status = r["http_status"]
        items = None
        try:
            doc = json.loads(r["body"], parse_int=Lit, parse_float=Lit) if r["body"] is not None else None
            parsed = r["body"] is not None
        except ValueError:
            parsed = False
        if parsed and isinstance(doc, dict) and isinstance(doc.get("data"), dict) and isinstance(doc["data"].get("list"), list):
            items = doc["data"]["list"]
        if pd.isna(status):
            reason = "no_response"
        elif not 200 <= status <= 299:
            reason = "http_status"
        elif not parsed:
            reason = "not_json"
        elif items is None:
            reason = "no_data_list"
        elif not items:
            reason = "empty_list"
        else:
            reason = "ok"
        out.append(dict(r, reason=reason, items=items, accepted=reason in ("ok", "empty_list")))
    latest = {}
    for r in out:
        if r["accepted"]:
            key = (r["fetched_at"], r["response_id"])
            if r["request_id"] not in latest or key > latest[r["request_id"]][0]:
                latest[r["request_id"]] = (key, r["response_id"])
    chosen = {v[1] for v in latest.values()}
    for r in out:
        r["is_latest"] = r["response_id"] in chosen
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    model = _model(data_dir)
    expected = [
        (r["response_id"], r["request_id"], r["accepted"], r["reason"],
         None if r["items"] is None else len(r["items"]), r["is_latest"])
        for r in model
    ]
    got = R.response_validation(spark, data_dir).collect()
    assert_rows_equal([tuple(x) for x in got], expected, context=which)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_and_bronze(spark, request, which):
    data_dir = request.getfixturevalue(which)
    model = _model(data_dir)
    flat, bronze = [], []
    for r in model:
        for i, e in enumerate(r["items"] or []):
            if isinstance(e, dict):
                vals = [_text(e.get(f)) for f in FIELDS]
                n_extra = len([k for k in e if k not in FIELDS])
            else:
                vals, n_extra = [None] * len(FIELDS), 0
            flat.append((r["response_id"], i, *vals, n_extra))
            if r["is_latest"]:
                bronze.append((r["response_id"], i, *vals))
    got = R.flatten_response_records(spark, data_dir).collect()
    assert_rows_equal([tuple(x) for x in got], flat, context=f"flatten@{which}")
    got = R.responses_to_bronze(spark, data_dir).collect()
    assert_rows_equal([tuple(x) for x in got], bronze, context=f"bronze@{which}")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_fetch(spark, request, which):
    data_dir = request.getfixturevalue(which)
    model = _model(data_dir)
    by_req = {}
    for r in model:
        by_req.setdefault(r["request_id"], []).append(r)
    expected = []
    for req, rs in by_req.items():
        valid = [r for r in rs if r["accepted"]]
        best = max(valid, key=lambda r: (r["fetched_at"], r["response_id"])) if valid else None
        expected.append((req, rs[0]["requested_year"], rs[0]["requested_month"], len(rs), len(valid),
                         best and best["response_id"], best and best["fetched_at"],
                         best and len(best["items"])))
    got = R.latest_fetch_per_request(spark, data_dir).collect()
    assert_rows_equal([tuple(x) for x in got], expected, context=which)


def test_literal_number_text_is_kept(spark):
    # Made-up response bodies exercising number spellings, escapes, extra fields and bad JSON.
    bodies = [
        (1, 10, 200, '{"data":{"list":[{"coAno":"2023","vlFob":1.50,"kgLiquido":1e3,"noUf":"S\\u00e3o","x":{"y":[1, 2]}}, 7]}}'),
        (2, 10, 200, '{"data":{"list":[{"vlFob":1}]}} trailing'),
        (3, 11, 200, '{"data":{"list":[]}}'),
        (4, 12, 503, '<html></html>'),
    ]
    df = spark.createDataFrame(bodies, "response_id bigint, request_id bigint, http_status int, body string")
    from starlayer.operators import ingest as I

    recs = {r["response_id"]: r for r in I.parsed_records(df).filter("record_index = 0").collect()}
    assert recs[1]["vlFob"] == "1.50" and recs[1]["kgLiquido"] == "1e3" and recs[1]["noUf"] == "São"
    assert recs[1]["n_extra_fields"] == 1 and 2 not in recs
    second = I.parsed_records(df).filter("record_index = 1").collect()[0]
    assert second["is_object"] is False and second["coAno"] is None
    reasons = {r["response_id"]: r["reason"] for r in I.classify_responses(df).collect()}
    assert reasons == {1: "ok", 2: "not_json", 3: "empty_list", 4: "http_status"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_schema_drift(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = {}
    for r in _model(data_dir):
        for e in r["items"] or []:
            if not isinstance(e, dict):
                continue
            for k in e:
                if k not in FIELDS:
                    expected[(r["response_id"], k, "extra")] = expected.get((r["response_id"], k, "extra"), 0) + 1
            for f in FIELDS:
                if f not in e:
                    expected[(r["response_id"], f, "missing")] = expected.get((r["response_id"], f, "missing"), 0) + 1
    got = R.response_schema_drift(spark, data_dir).collect()
    assert_rows_equal([tuple(x) for x in got], [(*k, v) for k, v in expected.items()], context=which)


def _parsed_once(df):
    """Whether the plan runs the body parse, the only Python step there, a single time."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_drift_reads_each_body_once(spark, sf0001):
    assert _parsed_once(R.response_schema_drift(spark, sf0001))


def test_flattening_reads_each_body_once(spark, sf0001):
    assert _parsed_once(R.flatten_response_records(spark, sf0001))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_requested_month_coverage(spark, request, which):
    data_dir = request.getfixturevalue(which)
    model = _model(data_dir)
    months = [r["requested_year"] * 12 + r["requested_month"] - 1 for r in model]
    expected = []
    for m in range(min(months), max(months) + 1):
        rs = [r for r in model if r["requested_year"] * 12 + r["requested_month"] - 1 == m]
        valid = [r for r in rs if r["accepted"]]
        expected.append((m // 12, m % 12 + 1, len({r["request_id"] for r in rs}), len(rs), len(valid),
                         bool(valid), max((r["fetched_at"] for r in valid), default=None)))
    got = R.requested_month_coverage(spark, data_dir).collect()
    assert_rows_equal([tuple(x) for x in got], expected, context=which)


def test_record_path_is_a_parameter(spark):
    from starlayer.functions import json_body as J

    # Made-up bodies: records under another key, and a body whose path holds an object.
    df = spark.createDataFrame([('{"result":{"rows":[{"vlFob":7}]}}',), ('{"result":{"rows":{}}}',)], "body string")
    got = df.select(J.parse_body("body", ("result", "rows")).alias("p")).collect()
    assert got[0]["p"]["reason"] == "ok" and got[0]["p"]["records"][0]["vlFob"] == "7"
    assert got[1]["p"]["reason"] == "no_data_list" and got[1]["p"]["records"] is None


def test_bronze_keeps_extra_fields_as_dotted_columns(spark, scratch):
    import uuid

    from pyspark.sql import functions as F

    # Made-up response with extra fields: a string, a nested object and a list.
    body = ('{"data":{"list":[{"coAno":"2023","vlFob":5,"fonte":"x","meta":{"lote":{"id":7},"ok":true},'
            '"tags":[1,"a"]},{"coAno":"2023","vlFob":6}]}}')
    df = spark.createDataFrame(
        [(1, 10, 2023, 1, 200, "application/json", body, "{}")],
        "response_id bigint, request_id bigint, requested_year int, requested_month int, http_status int, "
        "content_type string, body string, request_filter string",
    ).withColumn("fetched_at", F.current_timestamp())
    shape = R.land_bronze(spark, df, f"{scratch}/bronze-{uuid.uuid4().hex}")
    bronze = spark.read.parquet(shape["path"])
    assert {"fonte", "meta.lote.id", "meta.ok", "tags"} <= set(bronze.columns)
    assert shape["n_rows"] == 2 and shape["n_cols"] == len(bronze.columns)
    first = bronze.filter("record_index = 0").first().asDict()
    assert (first["fonte"], first["meta.lote.id"], first["meta.ok"], first["tags"]) == ("x", "7", "true", '[1,"a"]')
    second = bronze.filter("record_index = 1").first().asDict()
    assert second["fonte"] is None and second["vlFob"] == "6"


def test_extra_fields_that_differ_only_in_case_get_numbered_columns(spark, scratch):
    import json
    import uuid

    # Made-up record: extra fields that clash with bronze columns or each other, half a surrogate pair, deep nesting.
    deep = {"end": 1}
    for _ in range(800):
        deep = {"d": deep}
    record = {"coAno": "2023", "VLFOB": 1, "response_id": 2, "Nota": "a", "nota": "b", "": "c", "x\ud83d": 3}
    good = {"coAno": "2022", "vlFob": 7}
    bodies = [json.dumps({"data": {"list": [r]}}) for r in (record, good, {"coAno": "2021", "deep": deep})]
    df = spark.createDataFrame(
        [(i, i, 2023, 1, 200, b) for i, b in enumerate(bodies)],
        "response_id bigint, request_id bigint, requested_year int, requested_month int, http_status int, body string",
    ).selectExpr("*", "current_timestamp() AS fetched_at")
    bronze = spark.read.parquet(R.land_bronze(spark, df, f"{scratch}/bronze-{uuid.uuid4().hex}")["path"])
    rows = {r["response_id"]: r.asDict() for r in bronze.collect()}
    assert len(rows) == 3
    names = ["VLFOB#2", "response_id#2", "Nota", "nota#2", "#2", "x\ufffd"]
    assert [rows[0][n] for n in names] == ["1", "2", "a", "b", "c", "3"]
    assert (rows[1]["coAno"], rows[1]["vlFob"]) == ("2022", "7")
    assert rows[2]["deep." + "d." * 800 + "end"] == "1"
