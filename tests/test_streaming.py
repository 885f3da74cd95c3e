"""Streams reach the batch result, also when input lands in pieces and the stream restarts."""

from __future__ import annotations

import glob
import shutil
import uuid

from pyspark.sql import functions as F
from starlayer.plans import responses as R
from starlayer.streaming import responses as SR
from starlayer.streaming import silver as SS
from starlayer.streaming import totals as ST
from tests.compare import assert_rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = glob.glob(f"{folder}/_tmp_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_response_stream_matches_batch_bronze(spark, odd, scratch):
    got = SR.streaming_response_ingest(spark, odd)
    assert_rows_equal(_rows(got), _rows(R.responses_to_bronze(spark, odd)), context="stream")


def test_response_stream_resumes_across_landings(spark, odd, scratch):
    responses = spark.read.parquet(f"{odd}/api_responses.parquet")
    cut = responses.approxQuantile("response_id", [0.5], 0.0)[0]
    landing = f"{scratch}/landing-{uuid.uuid4().hex}"
    root = f"{scratch}/stream-{uuid.uuid4().hex}"
    _land(responses.filter(F.col("response_id") > cut), landing, "responses_late")
    SR.ingest_responses(spark, landing, "responses_*.parquet", root)
    _land(responses.filter(F.col("response_id") <= cut), landing, "responses_early")
    got = SR.ingest_responses(spark, landing, "responses_*.parquet", root)
    again = SR.ingest_responses(spark, landing, "responses_*.parquet", root)
    expected = _rows(R.responses_to_bronze(spark, odd))
    assert_rows_equal(_rows(got), expected, context="resumed")
    assert_rows_equal(_rows(again), expected, context="restarted")


def test_totals_stream_in_pieces(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/trade_lines.parquet")
    landing = f"{scratch}/landing-{uuid.uuid4().hex}"
    root = f"{scratch}/totals-{uuid.uuid4().hex}"
    _land(lines.filter(F.col("coAno") <= 2021), landing, "lines_a")
    ST.maintain_monthly_totals(spark, landing, "lines_*.parquet", root)
    _land(lines.filter(F.col("coAno") > 2021), landing, "lines_b")
    got = ST.maintain_monthly_totals(spark, landing, "lines_*.parquet", root)
    assert_rows_equal(_rows(got), _rows(ST.streaming_monthly_totals(spark, odd)), context="totals")


def test_totals_lose_no_line_to_arrival_order_or_restarts(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/trade_lines.parquet")
    expected = _rows(ST.monthly_totals(lines.filter((F.col("flow") == 1) & ST.on_time()).select("line_id", "coAno", "coMes", "noPaispt", "vlFob", "kgLiquido")))
    landing, root = f"{scratch}/landing-{uuid.uuid4().hex}", f"{scratch}/totals-{uuid.uuid4().hex}"
    _land(lines.filter("coAno >= 2022"), landing, "lines_newer")
    ST.maintain_monthly_totals(spark, landing, "lines_*.parquet", root)
    _land(lines.filter("coAno < 2022").union(lines.filter("coAno >= 2022").limit(50)), landing, "lines_older")
    for _ in range(2):
        assert_rows_equal(_rows(ST.maintain_monthly_totals(spark, landing, "lines_*.parquet", root)), expected, context="totals")


def test_lateness_bound_does_not_depend_on_the_session_zone(spark):
    line = spark.sql("select 2024 coAno, 1 coMes, timestamp_micros(unix_micros(timestamp'2024-02-01 00:00:00Z') + 90 * 86400000000L) registered_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
        assert line.filter(ST.on_time()).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_totals_of_lines_stored_as_a_folder_of_parts(spark, tmp_path):
    lines = spark.sql(
        "select id % 5 line_id, 1 flow, 2024 coAno, 1 coMes, 'Peru' noPaispt, 10L vlFob, 2L kgLiquido, timestamp'2024-02-01 00:00:00Z' registered_at"
        " from range(8)"
    )
    lines.repartition(3).write.parquet(f"{tmp_path}/trade_lines.parquet")
    assert _rows(ST.streaming_monthly_totals(spark, str(tmp_path))) == [(2024, 1, "Peru", 50, 10, 5)]


def test_bronze_of_responses_stored_as_a_folder_of_parts(spark, tmp_path):
    # Made-up answers: two fetches of each of three requests, with the response's number as value.
    responses = spark.sql(
        "select id response_id, id % 3 request_id, timestamp_seconds(id) fetched_at, 200 http_status,"
        """ concat('{"data": {"list": [{"vlFob": ', id, '}]}}') body from range(6)"""
    )
    responses.repartition(3).write.parquet(f"{tmp_path}/api_responses.parquet")
    got = SR.streaming_response_ingest(spark, str(tmp_path)).select("response_id", "record_index", "vlFob")
    assert sorted(_rows(got)) == [(3, 0, "3"), (4, 0, "4"), (5, 0, "5")]


def test_silver_of_extracts_stored_as_a_folder_of_parts(spark, tmp_path):
    texts = ", ".join(f"'x' {c}" for c in ("coNcm", "noNcmpt", "noUf", "noPaispt", "noBlocopt", "noVia", "noUrf"))
    runs = spark.sql(
        f"select id extract_id, timestamp_seconds(id) loaded_at, '2024' coAno, '01' coMes, {texts}, string(id) vlFob, '1' kgLiquido from range(1, 5)"
    )
    runs.repartition(3).write.parquet(f"{tmp_path}/export_records.parquet")
    got = SS.streaming_silver_upsert(spark, str(tmp_path)).select("ano", "mes", "pais", "valor_fob_us", "extract_id")
    assert _rows(got) == [(2024, 1, "x", 4.0, 4)]
