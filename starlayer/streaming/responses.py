"""Continuous ingest of service responses into bronze.

Each micro-batch classifies its responses (rejected ones go to a quarantine), merges the accepted
ones into the table of chosen fetches -- per request, the latest valid fetch wins, whatever order
fetches arrive in -- and stores the records of the fetches that became chosen. Bronze is the
stored records of the currently chosen fetches, so a later valid fetch replaces the records of an
earlier one. Every write of a batch is keyed by the batch id, so a replayed batch overwrites its
own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed, state_root
from starlayer.functions import json_body as J
from starlayer.operators import ingest as I
from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.sinks import current_version, holds_data, set_current, write_layer
from starlayer.sources.tables import read_layer
from starlayer.streaming.common import landed_files, run_until_caught_up, table_files

CHOSEN_COLUMNS = ["request_id", "response_id", "fetched_at"]


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    version = f"v-{batch_id:012d}"
    current_path = current_version(spark, f"{root}/chosen")
    if current_path is not None and current_path.endswith(f"/{version}"):
        return  # this batch committed before the stream stopped; its replay has nothing to do
    outcomes = checkpointed(I.classify_responses(batch))  # small rows without bodies; each body is read once
    rejected = outcomes.filter(~F.col("accepted")).select("response_id", "reason")
    write_layer(batch.join(broadcast_if_small(rejected), "response_id"), f"{root}/quarantine/batch={batch_id}")
    current = read_layer(spark, current_path).select(*CHOSEN_COLUMNS) if current_path else None
    candidates = outcomes.filter(F.col("accepted")).select(*CHOSEN_COLUMNS)
    pool = candidates if current is None else current.unionByName(candidates)
    chosen = pool.groupBy("request_id").agg(
        F.max_by(F.struct("response_id", "fetched_at"), F.struct("fetched_at", "response_id")).alias("_c")
    ).select("request_id", "_c.response_id", "_c.fetched_at")
    new_path = f"{root}/chosen/{version}"
    write_layer(chosen, new_path)
    # Records of fetches chosen in this batch; bodies of other fetches are never exploded.
    won = read_layer(spark, new_path).join(candidates.select("response_id"), "response_id", "left_semi")
    write_layer(I.record_fields(I.chosen_records(batch, won)), f"{root}/records/batch={batch_id}")
    set_current(spark, f"{root}/chosen", version)


def bronze_of(spark: SparkSession, root: str) -> DataFrame:
    """Records of the currently chosen fetch of every request."""
    chosen_path = current_version(spark, f"{root}/chosen")
    records_path = f"{root}/records"
    if chosen_path is None or not holds_data(spark, records_path):
        schema = "response_id bigint, record_index int, " + ", ".join(f"{f} string" for f in J.RECORD_FIELDS)
        return spark.createDataFrame([], schema)
    records = spark.read.option("basePath", records_path).parquet(records_path).drop("batch")
    chosen = read_layer(spark, chosen_path).select("response_id")
    return records.join(chosen, "response_id", "left_semi").select("response_id", "record_index", *J.RECORD_FIELDS)


def ingest_responses(spark: SparkSession, source_dir: str, pattern: str, root: str) -> DataFrame:
    """Bring bronze at ``root`` up to date with every response landed in ``source_dir``."""
    stream = landed_files(spark, source_dir, pattern)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(spark, df, bid, root))
    run_until_caught_up(writer, f"{root}/_checkpoint")
    return bronze_of(spark, root)


def streaming_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously land each request's latest valid records in bronze; resumable."""
    root = state_root(spark, "streaming_response_ingest", f"{data_dir}/api_responses.parquet")
    return ingest_responses(spark, *table_files(spark, data_dir, "api_responses"), root)
