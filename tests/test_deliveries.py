"""Deliveries held against the request, and members brought to one spelling: compared with plain Python."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter

import pytest

from starlayer.functions.json_body import RECORD_FIELDS, read_body
from starlayer.plans.deliveries import conform_member_spellings, records_outside_request
from starlayer.plans.exports import DIMENSION_TABLES
from starlayer.plans.fetch import service_to_bronze_run
from starlayer.plans.models import export_forecast_backtest
from starlayer.plans.warehouse import bronze_to_silver


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _text(value):
    return value if value is None or isinstance(value, str) else str(value)


def _failures(record, wanted):
    for name, field, low, high in (("year", "coAno", "yearStart", "yearEnd"), ("month", "coMes", "monthStart", "monthEnd")):
        if low in wanted:
            value = _number(record.get(field))
            if value is None or not float(wanted[low]) <= value <= float(wanted[high]):
                yield name, _text(record.get(field))
    for entry in wanted.get("filterArray", []):
        value = _text(record.get("coNcm" if entry["idInput"] == "noNcmpt" else entry["idInput"]))
        if entry["item"] and value not in entry["item"]:
            yield entry["idInput"], value


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_records_outside_request(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = Counter()
    for r in spark.read.parquet(f"{data_dir}/api_responses.parquet").collect():
        try:
            wanted = json.loads(r["request_filter"])
        except ValueError:
            wanted = {}
        for i, record in enumerate(read_body(r["body"])[1] or []):
            if isinstance(record, dict):
                want.update((r["response_id"], i, *f) for f in _failures(record, wanted))
    assert Counter(tuple(r) for r in records_outside_request(spark, data_dir).collect()) == want


def test_conditions_that_are_absent_or_unreadable_allow_everything(spark, scratch):
    # Made-up responses for this test.
    body = json.dumps({"data": {"list": [{"coAno": "2023", "coMes": "3", "coNcm": "02013000", "noUf": None}, 7]}})
    filters = [
        "{", "{}", '{"yearStart": 2023, "yearEnd": 2023, "monthStart": "03", "monthEnd": "03"}',
        '{"filterArray": [{"idInput": "noUf", "item": []}, {"idInput": "noNcmpt", "item": ["02013000"]}]}',
        '{"yearStart": "2024", "yearEnd": "2024", "filterArray": [{"idInput": "noUf", "item": ["Acre"]}]}',
    ]
    path = f"{scratch}/outside"
    rows = [(i, 200, body, f) for i, f in enumerate(filters)]
    spark.createDataFrame(rows, "response_id long, http_status int, body string, request_filter string").write.parquet(f"{path}/api_responses.parquet")
    got = {tuple(r) for r in records_outside_request(spark, path).collect()}
    assert got == {(4, 0, "year", "2023"), (4, 0, "noUf", None)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_members_get_one_spelling(spark, request, which):
    data_dir = request.getfixturevalue(which)
    silver = [r.asDict() for r in bronze_to_silver(spark, data_dir).collect()]

    def clean(text):
        return " ".join(unicodedata.normalize("NFC", text).split())

    for a in DIMENSION_TABLES:
        counts = Counter(clean(r[a]) for r in silver if r[a] is not None)
        best = {}
        for text in sorted(counts, key=lambda t: (-counts[t], t.encode())):
            best.setdefault(text.casefold(), text)
        for r in silver:
            r[a] = None if r[a] is None else best[clean(r[a]).casefold()]
    got = conform_member_spellings(spark, data_dir)
    assert Counter(map(repr, (r.asDict() for r in got.collect()))) == Counter(map(repr, silver))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_each_month_lands_its_latest_valid_answer(spark, request, which):
    data_dir = request.getfixturevalue(which)
    answers = {}
    for r in spark.read.parquet(f"{data_dir}/api_responses.parquet").collect():
        records = read_body(r["body"])[1]
        if records is not None and r["http_status"] is not None and 200 <= r["http_status"] < 300:
            month = (r["requested_year"], r["requested_month"])
            answers[month] = max(answers.get(month, (r["fetched_at"], -1, None)), (r["fetched_at"], r["response_id"], records), key=lambda a: a[:2])
    got = service_to_bronze_run(spark, data_dir)
    assert got.columns == ["requested_year", "requested_month", "record_index", *RECORD_FIELDS]
    want = Counter((*m, i) for m, a in answers.items() for i in range(len(a[2])))
    assert Counter(tuple(r)[:3] for r in got.collect()) == want


def test_the_backtest_forecast_ignores_the_tested_months(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/trade_lines.parquet")
    last = lines.filter("flow = 1").selectExpr("max(coAno * 12 + coMes) as m").first()["m"]
    path = f"{scratch}/backtest"
    tested = f"coAno * 12 + coMes > {last - 12}"
    lines.selectExpr("* except (vlFob)", f"if({tested}, vlFob * 3, vlFob) as vlFob").write.parquet(f"{path}/trade_lines.parquet")
    key = ["heading", "noPaispt", "coAno", "coMes"]
    before = {tuple(r[k] for k in key): r for r in export_forecast_backtest(spark, sf0001).collect()}
    after = {tuple(r[k] for k in key): r for r in export_forecast_backtest(spark, path).collect()}
    assert before and before.keys() == after.keys()
    for k, r in before.items():
        assert after[k]["forecast_fob"] == pytest.approx(r["forecast_fob"])
        assert (after[k]["actual_fob"], after[k]["naive_fob"]) == (3 * r["actual_fob"], r["naive_fob"])
