"""The month-by-month fetch: retries against a stand-in for the service, and replays that end in bronze."""

from __future__ import annotations

import datetime as dt
import email.message
import http.client
import io
import json
import os
import urllib.error
import urllib.request
import uuid

import pytest

from starlayer.plans.exports import export_request
from starlayer.plans.fetch import fetch_months, request_to_bronze, with_ids
from starlayer.plans.responses import land_bronze, responses_to_bronze
from starlayer.sources import service
from tests.compare import assert_rows_equal


class Reply(io.BytesIO):
    status = 200
    headers = {"Content-Type": "application/json"}


class BrokenReply(Reply):
    def read(self, *_):
        raise http.client.IncompleteRead(b"{")


def _attempts(monkeypatch, replies):
    """Read one month while the service gives the made-up ``replies`` in turn."""
    asked = []

    def urlopen(request, timeout):
        asked.append(request.full_url)
        reply = replies[len(asked) - 1]
        if isinstance(reply, Exception):
            raise reply
        return reply

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(service.time, "sleep", lambda _: None)
    options = {"url": "http://service.invalid", "months": "[[2023, 4]]", "request": json.dumps(export_request())}
    reader = service.StatisticsServiceReader(options)
    return [r for p in reader.partitions() for r in reader.read(p)], asked


def _error(status):
    return urllib.error.HTTPError("http://service.invalid", status, "", email.message.Message(), io.BytesIO(b"no"))


def test_a_good_reply_ends_the_fetch(monkeypatch):
    rows, asked = _attempts(monkeypatch, [Reply(b"{}")])
    assert [(r[2], r[4], r[6]) for r in rows] == [(1, 200, "{}")]
    sent = json.loads(rows[0][7])
    assert (sent["yearStart"], sent["yearEnd"], sent["monthStart"], sent["monthEnd"]) == ("2023", "2023", "04", "04")
    assert len(asked) == 1


def test_broken_and_refused_replies_are_retried(monkeypatch):
    rows, _ = _attempts(monkeypatch, [BrokenReply(), _error(503), Reply(b"{}")])
    assert [(r[4], r[6]) for r in rows] == [(None, None), (503, "no"), (200, "{}")]
    assert rows[0][8]


def test_the_last_failure_is_kept(monkeypatch):
    rows, _ = _attempts(monkeypatch, [urllib.error.URLError("down"), TimeoutError("slow"), _error(500)])
    assert [r[4] for r in rows] == [None, None, 500]


def test_a_client_error_is_not_retried(monkeypatch):
    rows, _ = _attempts(monkeypatch, [_error(404)])
    assert [r[4] for r in rows] == [404]


def test_a_replay_ends_in_the_same_bronze(spark, odd, scratch):
    saved = os.path.join(odd, "api_responses.parquet")
    months = [tuple(r) for r in spark.read.parquet(saved).select("requested_year", "requested_month").distinct().collect()]
    root = f"{scratch}/fetch-{uuid.uuid4().hex}"
    fetched = fetch_months(spark, months, f"{root}/landing", replay=saved)
    shape = land_bronze(spark, fetched, root)
    want = responses_to_bronze(spark, odd)
    got = spark.read.parquet(shape["path"]).select(*want.columns)
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], context="bronze")
    with pytest.raises(FileNotFoundError, match="1999-01"):
        fetch_months(spark, [*months, (1999, 1)], f"{root}/other", replay=saved)


def test_a_failed_month_is_asked_for_once_more(spark, scratch):
    """The made-up service breaks off for two months at first; one of them answers the second time."""
    good = json.dumps({"data": {"list": [{"coAno": "2023", "vlFob": 5}]}})
    answers = {(2023, 1): [(200, good)], (2023, 2): [(500, "no"), (200, good)], (2023, 3): [(200, good[:20]), (200, "{}")]}
    asked = []

    def fetch(session, months, landing, requests):
        asked.append(sorted(months))
        rows = []
        for y, m in months:
            status, body = answers[y, m][len(asked) - 1]
            at = dt.datetime(2024, 1, len(asked), tzinfo=dt.timezone.utc)
            rows.append((y, m, 1, at, status, "application/json", body, requests[f"{y}-{m:02d}"], None))
        replies = with_ids(session.createDataFrame(rows, service.RESPONSE_SCHEMA))
        replies.write.mode("append").partitionBy("requested_year", "requested_month").parquet(landing)
        return session.read.parquet(landing)

    root = f"{scratch}/again-{uuid.uuid4().hex}"
    records = request_to_bronze(spark, list(answers), root, fetch=fetch).collect()
    assert asked == [[(2023, 1), (2023, 2), (2023, 3)], [(2023, 2), (2023, 3)]]
    assert sorted((r["requested_month"], r["vlFob"]) for r in records) == [(1, "5"), (2, "5")]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/failed_months").collect()] == [(2023, 3)]
