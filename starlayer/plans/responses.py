"""Jobs and reports over the statistics-service responses: validation, choice, bronze landing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import job_root, new_run_id
from starlayer.functions import json_body as J
from starlayer.functions.calendar import index_month, index_year, month_index
from starlayer.operators import ingest as I
from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.sinks import remove_own_folder, write_layer
from starlayer.sources.tables import read_layer, read_table

log = logging.getLogger(__name__)


class EmptyExtractError(RuntimeError):
    """The chosen responses hold no records at all; existing tables are left untouched."""


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def write_outcomes(spark: SparkSession, responses: DataFrame, outcomes: DataFrame, root: str) -> DataFrame:
    """Write the outcomes (small rows) and a quarantine of the rejected responses, kept whole."""
    opath = write_layer(outcomes, f"{root}/validation")
    outcomes = read_layer(spark, opath)
    n_rejected = outcomes.filter(~F.col("accepted")).count()
    rejected = outcomes.filter(~F.col("accepted")).select("response_id", "reason")
    # One small row per rejected fetch, measured before it is broadcast: bodies are not shuffled.
    write_layer(responses.join(broadcast_if_small(rejected, n_rejected), "response_id"), f"{root}/quarantine")
    return outcomes


def validate_responses(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Classify every fetch, write the outcomes and a quarantine of the rejected responses."""
    return write_outcomes(spark, responses, I.latest_flag(I.classify_responses(responses)), root)


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected, with one reason, per fetch; rejected fetches are quarantined."""
    outcomes = validate_responses(spark, _responses(spark, data_dir), job_root(spark, "response_validation"))
    return outcomes.select("response_id", "request_id", "accepted", "reason", "record_count", "is_latest")


def latest_fetch_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: attempts, valid attempts, and the latest valid fetch with its record count."""
    classified = I.classify_responses(_responses(spark, data_dir))
    order = F.when(F.col("accepted"), F.struct("fetched_at", "response_id"))
    latest = F.max_by(F.struct("response_id", "fetched_at", "record_count"), order)
    return (
        classified.groupBy("request_id")
        .agg(
            F.min("requested_year").alias("requested_year"),
            F.min("requested_month").alias("requested_month"),
            F.count(F.lit(1)).alias("n_attempts"),
            F.count(F.when(F.col("accepted"), 1)).alias("n_valid"),
            latest.alias("_l"),
        )
        .select(
            "request_id", "requested_year", "requested_month", "n_attempts", "n_valid",
            F.col("_l.response_id").alias("latest_response_id"),
            F.col("_l.fetched_at").alias("latest_fetched_at"),
            F.col("_l.record_count").alias("record_count"),
        )
    )


def flatten_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every parsable body as one flat row, whatever the fetch status."""
    records = I.parsed_records(_responses(spark, data_dir))
    return records.select("response_id", "record_index", *J.RECORD_FIELDS, "n_extra_fields")


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response, the fields records carry beyond the eleven and the ones they lack."""
    return I.schema_drift(I.parsed_records(_responses(spark, data_dir)))


def land_bronze(
    spark: SparkSession, responses: DataFrame, root: str, run_id: str | None = None, per: tuple[str, ...] = ("request_id",)
) -> dict:
    """Validate, choose and flatten responses, then replace bronze at ``<root>/bronze``.

    Each body is parsed once, into a staging table of outcomes and records; the outcomes and the
    quarantine are written from it, and the records of each request's chosen fetch are counted
    there: an extract without any record is refused before the previous bronze is touched.
    Extra record fields are kept in bronze as one text column per dotted path. ``per`` names what one
    fetch is chosen for. Returns the bronze path and the extract's shape.
    """
    run_id = run_id or new_run_id()
    staging = f"{root}/_staging/parsed-{run_id}"
    write_layer(I.parse_responses(responses), staging)
    parsed = read_layer(spark, staging)
    outcomes = write_outcomes(spark, responses, I.latest_flag(parsed.drop("records"), per), root)
    chosen = outcomes.filter(F.col("is_latest")).select("response_id")
    records = parsed.join(broadcast_if_small(chosen), "response_id", "left_semi").select("response_id", F.inline("records"))
    n_rows, paths = I.records_summary(records)
    if n_rows == 0:
        remove_own_folder(spark, staging)
        raise EmptyExtractError("no records in any chosen response; bronze left as it was")
    bronze = write_layer(I.with_extra_columns(records, paths), f"{root}/bronze")
    remove_own_folder(spark, staging)
    shape = {"path": bronze, "n_rows": n_rows, "n_cols": 2 + len(J.RECORD_FIELDS) + len(paths)}
    log.info("bronze extract landed: %s", shape)
    return shape


def responses_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each request's latest valid response as flat bronze records and return them."""
    shape = land_bronze(spark, _responses(spark, data_dir), job_root(spark, "responses_to_bronze"))
    return read_layer(spark, shape["path"]).select("response_id", "record_index", *J.RECORD_FIELDS)


def requested_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the requested period: requests, fetches, valid fetches and the last valid one."""
    classified = I.classify_responses(_responses(spark, data_dir)).withColumn(
        "_m", month_index(F.col("requested_year"), F.col("requested_month"))
    )
    per_month = classified.groupBy("_m").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("accepted"), 1)).alias("n_valid"),
        F.max(F.when(F.col("accepted"), F.col("fetched_at"))).alias("last_valid_fetch"),
    )
    # The grid spans the calendar between the first and last requested month: a few hundred rows.
    grid = per_month.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("_m")
    )
    return grid.join(per_month, "_m", "left").select(
        index_year(F.col("_m")).alias("year"),
        index_month(F.col("_m")).alias("month"),
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        (F.coalesce("n_valid", F.lit(0)) > 0).alias("covered"),
        "last_valid_fetch",
    )


def extract_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns each extract run delivered, and when it landed."""
    extracts = read_table(spark, data_dir, "export_records")
    return extracts.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(extracts.columns)).cast("int").alias("n_cols"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
