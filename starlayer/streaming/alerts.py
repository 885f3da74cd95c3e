"""Alerts for requested months that stay without a usable answer, raised while responses keep arriving.

A month has a day from its first fetch. Each micro-batch adds its responses to a small table of months and
then compares every open month with the stream's time, the latest fetch seen, so a month needs no further
response to be reported. The table is versioned by batch: a stopped run resumes with the batch that it
had not finished, and that batch replaces whatever it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed, state_root
from starlayer.operators.ingest import classify_responses
from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.sinks import current_version, holds_data, set_current, write_layer
from starlayer.sources.tables import read_layer
from starlayer.streaming.common import landed_files, run_until_caught_up, table_files

MONTH = ["requested_year", "requested_month"]
PATIENCE = dt.timedelta(hours=24)
ALERT_SCHEMA = "requested_year int, requested_month int, first_fetched_at timestamp, deadline timestamp, n_fetches long"


def follow_months(known: DataFrame | None, responses: DataFrame) -> DataFrame:
    """The table of months after ``responses`` (with ``accepted``), which do not come before those already in it.

    Responses after a month's deadline move the stream's time but change nothing else about the month.
    """
    firsts = responses.groupBy(*MONTH).agg(F.min("fetched_at").alias("first_fetched_at"))
    if known is not None:
        firsts = firsts.unionByName(known.select(*firsts.columns)).groupBy(*MONTH).agg(F.min("first_fetched_at").alias("first_fetched_at"))
    # One row per requested month, so a month with very many responses is not joined in one task.
    timed = responses.join(broadcast_if_small(firsts), MONTH)
    in_time = F.col("fetched_at") <= F.col("first_fetched_at") + PATIENCE
    months = timed.groupBy(*MONTH).agg(
        F.min("first_fetched_at").alias("first_fetched_at"), F.count(F.when(in_time, 1)).alias("n_fetches"),
        F.max(in_time & F.col("accepted")).alias("answered"), F.max("fetched_at").alias("last_fetched_at"),
        F.lit(False).alias("alerted"),
    )
    if known is not None:
        months = months.unionByName(known.select(*months.columns)).groupBy(*MONTH).agg(
            F.min("first_fetched_at").alias("first_fetched_at"), F.sum("n_fetches").alias("n_fetches"),
            F.max("answered").alias("answered"), F.max("last_fetched_at").alias("last_fetched_at"), F.max("alerted").alias("alerted"),
        )
    months = checkpointed(months)
    overdue = ~F.col("answered") & (F.col("first_fetched_at") + PATIENCE < months.agg(F.max("last_fetched_at")).scalar())
    return months.withColumn("new_alert", overdue & ~F.col("alerted")).withColumn("alerted", F.col("alerted") | overdue)


def _apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark, version = batch.sparkSession, f"v-{batch_id:012d}"
    current = current_version(spark, f"{root}/months")
    if current and current.endswith(f"/{version}"):
        return  # the batch was finished before the stream stopped
    responses = checkpointed(classify_responses(batch).select(*MONTH, "fetched_at", "accepted"))
    path = write_layer(follow_months(read_layer(spark, current) if current else None, responses), f"{root}/months/{version}")
    alerts = read_layer(spark, path).where("new_alert")
    columns = [*MONTH, "first_fetched_at", (F.col("first_fetched_at") + PATIENCE).alias("deadline"), "n_fetches"]
    write_layer(alerts.select(*columns), f"{root}/alerts/batch={batch_id}")
    set_current(spark, f"{root}/months", version)


def raise_alerts(spark: SparkSession, source_dir: str, pattern: str, root: str) -> DataFrame:
    """Follow every response landed in ``source_dir`` since the last call; returns all alerts raised so far."""
    stream = landed_files(spark, source_dir, pattern)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, n: _apply_batch(df, n, root)), f"{root}/_checkpoint")
    if not holds_data(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts").select(*MONTH, "first_fetched_at", "deadline", "n_fetches")


def overdue_month_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each requested month without a valid response a day after it was first asked for."""
    root = state_root(spark, "overdue_month_alerts", f"{data_dir}/api_responses.parquet")
    return raise_alerts(spark, *table_files(spark, data_dir, "api_responses"), root)
