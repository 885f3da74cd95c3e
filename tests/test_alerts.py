"""Alerts for overdue months: a made-up feed in one go and piece by piece, and the landed responses."""

import datetime as dt

import pytest

from starlayer.operators.ingest import classify_responses
from starlayer.streaming import alerts

START = dt.datetime(2024, 5, 1, 12)
OK, BAD = '{"data": {"list": []}}', '{"data": '
# Made-up responses: hours since the start, month asked for, status and body.
FEED = [
    (0, 1, 500, None), (0, 2, 200, BAD), (1, 3, 200, OK), (2, 4, 404, OK), (23, 2, 200, OK), (24, 1, 503, None),
    (25, 1, 200, OK), (26, 4, 200, OK), (27, 5, 500, None), (49, 1, 500, None), (51, 6, 500, None),
]
SCHEMA = "requested_year int, requested_month int, fetched_at timestamp, http_status int, body string"


def _land(spark, folder, number, feed):
    rows = [(2024, month, START + dt.timedelta(hours=h), status, body) for h, month, status, body in feed]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in-{number}")


@pytest.mark.parametrize("cuts", [[11], [1, 6, 7, 11], [4, 5, 9, 10, 11]])
def test_one_alert_per_overdue_month(spark, tmp_path, cuts):
    first = 0
    for number, cut in enumerate(cuts):
        _land(spark, tmp_path / "feed", number, FEED[first:cut])
        found = alerts.raise_alerts(spark, f"{tmp_path}/feed/*", "*.parquet", f"{tmp_path}/state").collect()
        first = cut
    # Month 4's deadline is its second answer, month 5's is the latest fetch, month 6 is not due.
    assert sorted((r["requested_month"], r["n_fetches"]) for r in found) == [(1, 2)]
    assert found[0]["deadline"] == START + dt.timedelta(hours=24)
    again = alerts.raise_alerts(spark, f"{tmp_path}/feed/*", "*.parquet", f"{tmp_path}/state")
    assert again.collect() == found


def test_responses_stored_as_a_folder_of_parts(spark, tmp_path):
    _land(spark, tmp_path, 0, FEED)
    spark.read.parquet(f"{tmp_path}/in-0").repartition(3).write.parquet(f"{tmp_path}/landed/api_responses.parquet")
    found = alerts.overdue_month_alerts(spark, f"{tmp_path}/landed").collect()
    assert [(r["requested_month"], r["n_fetches"]) for r in found] == [(1, 2)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_responses(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    seen = {}
    rows = classify_responses(spark.read.parquet(f"{data_dir}/api_responses.parquet")).collect()
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        seen.setdefault((r["requested_year"], r["requested_month"]), []).append((r["fetched_at"], r["accepted"]))
    want = set()
    for month, fetches in seen.items():
        due = fetches[0][0] + dt.timedelta(hours=24)
        in_time = [ok for at, ok in fetches if at <= due]
        if not any(in_time) and due < max(r["fetched_at"] for r in rows):
            want.add((*month, fetches[0][0], due, len(in_time)))
    got = alerts.overdue_month_alerts(spark, data_dir).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
