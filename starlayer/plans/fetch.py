"""Fetching the export request month by month and saving every raw response.

What is saved has the columns that bronze landing reads, so
``land_bronze(spark, fetch_months(...), root)`` takes a request all the way to bronze;
``request_to_bronze`` does so with a second try for months whose answer was unusable.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import job_root, new_run_id
from starlayer.functions.json_body import RECORD_FIELDS
from starlayer.operators.ingest import classify_responses
from starlayer.operators.sinks import write_layer
from starlayer.plans.exports import export_request
from starlayer.plans.responses import land_bronze
from starlayer.sources.service import RESPONSE_SCHEMA, month_request, register
from starlayer.sources.tables import read_layer

log = logging.getLogger(__name__)

MONTH = ["requested_year", "requested_month"]


def with_ids(fetched: DataFrame) -> DataFrame:
    """Name each request by its month and filter, and each response by its request, time and attempt."""
    return fetched.withColumn("request_id", F.xxhash64(*MONTH, "request_filter")).withColumn(
        "response_id", F.xxhash64("request_id", "fetched_at", "attempt")
    )


def saved_responses(spark: SparkSession, months: list[tuple[int, int]], folder: str) -> DataFrame:
    """The responses saved in ``folder`` for the given months, with their ids; a month without any is an error."""
    wanted = spark.createDataFrame(sorted({(int(y), int(m)) for y, m in months}), "requested_year int, requested_month int")
    saved = spark.read.parquet(folder)
    missing = wanted.join(saved.select(*MONTH).distinct(), MONTH, "left_anti").collect()
    if missing:
        names = ", ".join(sorted(f"{y}-{m:02d}" for y, m in missing))
        raise FileNotFoundError(f"no saved responses for {names} in {folder}")
    columns = spark.createDataFrame([], f"response_id bigint, request_id bigint, {RESPONSE_SCHEMA}")
    # One row per requested month: small whatever the responses hold.
    return columns.unionByName(saved.join(F.broadcast(wanted), MONTH, "left_semi"), allowMissingColumns=True)


def fetch_months(
    spark: SparkSession,
    months: list[tuple[int, int]],
    landing: str,
    request: dict | None = None,
    requests: dict[str, str] | None = None,
    url: str | None = None,
    replay: str | None = None,
    timeout: float = 60,
) -> DataFrame:
    """Fetch one request per month in parallel and append every response to ``landing``.

    The default ``request`` is the preset's; ``requests`` gives single months their own. ``landing``
    is partitioned by requested month; the saved responses are returned. Pass ``replay`` (a folder of
    saved responses on any file system Spark reads) to run without the service.
    """
    if replay is not None:
        fetched = saved_responses(spark, months, replay)
    else:
        register(spark)
        options = {
            "months": json.dumps([list(m) for m in months]),
            "request": json.dumps(request or export_request()),
            "requests": json.dumps(requests or {}),
            "url": url,
            "timeout": str(timeout),
        }
        fetched = with_ids(spark.read.format("statistics_service").options(**options).load())
    write_layer(fetched, landing, partition_by=MONTH, mode="append")
    return read_layer(spark, landing)


def _unanswered(outcomes: DataFrame) -> DataFrame:
    """Requested months without any accepted response."""
    return outcomes.groupBy(*MONTH).agg(F.bool_or("accepted").alias("answered")).filter("not answered").select(*MONTH)


def request_to_bronze(
    spark: SparkSession,
    months: list[tuple[int, int]],
    root: str,
    request: dict | None = None,
    fetch: Callable[..., DataFrame] = fetch_months,
    **service,
) -> DataFrame:
    """Ask for every month, then replace bronze with the records of each month's latest valid response.

    A month whose responses are all unusable is asked for once more; if that fails too it is listed in
    ``<root>/failed_months`` and the others go on. Every response is kept in a folder of the run. A run
    without any record leaves the previous bronze as it was. ``service`` goes to ``fetch``, which takes the
    arguments of :func:`fetch_months`, appends all responses to its landing folder and returns what is there.
    """
    landing = f"{root}/responses/{new_run_id()}"
    requests = {f"{y:04d}-{m:02d}": json.dumps(month_request(request or export_request(), y, m)) for y, m in months}
    responses = fetch(spark, months, landing, requests=requests, **service)
    again = [tuple(r) for r in _unanswered(classify_responses(responses)).collect()]  # months of a calendar
    if again:
        responses = fetch(spark, again, landing, requests=requests, **service)
    shape = land_bronze(spark, responses, root, per=tuple(MONTH))
    outcomes = read_layer(spark, f"{root}/validation")
    failed = read_layer(spark, write_layer(_unanswered(outcomes), f"{root}/failed_months"))
    log.info("months without a valid response: %s", [tuple(r) for r in failed.orderBy(*MONTH).collect()])
    # One row per requested month.
    answers = F.broadcast(outcomes.filter("is_latest").select("response_id", *MONTH))
    return read_layer(spark, shape["path"]).join(answers, "response_id").select(*MONTH, "record_index", *RECORD_FIELDS)


def service_to_bronze_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export request for every month that ``api_responses`` has saved, replayed from there into bronze."""
    saved = f"{data_dir}/api_responses.parquet"
    months = [tuple(r) for r in spark.read.parquet(saved).select(*MONTH).distinct().collect()]
    return request_to_bronze(spark, months, job_root(spark, "service_to_bronze_run"), replay=saved)
