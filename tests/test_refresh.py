"""End-to-end refresh: published tables, restart after a stop, refusal of an empty extract."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starlayer.operators.sinks import write_layer
from starlayer.plans import refresh as RF
from starlayer.plans import responses as R
from starlayer.plans import warehouse as W
from tests.compare import assert_rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_publishes_the_star_of_the_chosen_responses(spark, odd, scratch):
    responses = spark.read.parquet(f"{odd}/api_responses.parquet")
    root = f"{scratch}/refresh-{uuid.uuid4().hex}"
    fact = RF.refresh(spark, responses, root, database="refresh_test")
    bronze = R.responses_to_bronze(spark, odd)
    expected = W.star_from_silver(W.silver_from_extracts(bronze)).fact
    assert_rows_equal(_rows(fact), _rows(expected), context="fact")
    assert spark.table("refresh_test.fato").count() == fact.count()
    assert spark.table("refresh_test.dim_pais").count() == bronze.select("noPaispt").distinct().count()


def test_restart_after_a_stop_gives_the_same_tables(spark, odd, scratch):
    responses = spark.read.parquet(f"{odd}/api_responses.parquet")
    root = f"{scratch}/refresh-{uuid.uuid4().hex}"
    # A stopped run: bronze and silver committed, one gold table half written (no commit marker).
    run_dir = f"{root}/runs/{RF.run_name(responses)}"
    R.land_bronze(spark, responses, run_dir)
    write_layer(W.silver_from_extracts(spark.read.parquet(f"{run_dir}/bronze")), f"{run_dir}/silver")
    spark.range(3).write.mode("overwrite").parquet(f"{run_dir}/gold/dim_pais")
    # Removing the commit marker makes this table look like an interrupted write.
    os.remove(f"{run_dir}/gold/dim_pais/_SUCCESS")
    resumed = RF.refresh(spark, responses, root, database="refresh_restart")
    fresh = RF.refresh(spark, responses, f"{scratch}/refresh-{uuid.uuid4().hex}", database="refresh_fresh")
    assert_rows_equal(_rows(resumed), _rows(fresh), context="fact")
    assert_rows_equal(_rows(spark.table("refresh_restart.dim_pais")), _rows(spark.table("refresh_fresh.dim_pais")), context="dim")


def test_empty_extract_is_refused_without_touching_bronze(spark, scratch):
    root = f"{scratch}/empty-{uuid.uuid4().hex}"
    # Made-up responses: one good body, then a run whose only fetch failed.
    good = spark.createDataFrame(
        [(1, 10, 2023, 1, "2023-02-01 00:00:00", 200, "application/json", '{"data":{"list":[{"coAno":"2023","vlFob":5}]}}', "{}")],
        "response_id bigint, request_id bigint, requested_year int, requested_month int, fetched_at string, "
        "http_status int, content_type string, body string, request_filter string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    R.land_bronze(spark, good, root)
    before = _rows(spark.read.parquet(f"{root}/bronze"))
    bad = good.withColumn("http_status", F.lit(500)).withColumn("response_id", F.lit(2).cast("bigint"))
    with pytest.raises(R.EmptyExtractError):
        R.land_bronze(spark, bad, root)
    assert _rows(spark.read.parquet(f"{root}/bronze")) == before
