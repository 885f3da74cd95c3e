"""Continuous upsert of extract runs into silver.

Each micro-batch lands its raw rows (one folder per batch id, partitioned by run), recomputes the
candidates -- one row per natural key and run, exact repeats once, other rows summed -- of the
runs it touched from every row of those runs landed so far, and merges them into the months they
deliver: a key keeps the values of its latest run, so runs arriving out of order never overwrite
newer values, and a run spread over several batches is counted whole. Only the landed folders of
those runs and the silver months they touch are read. A replayed batch lands and merges the same
rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import state_root
from starlayer.operators.sinks import write_layer
from starlayer.plans.incremental import merge_into_months, read_months, upsert_candidates
from starlayer.streaming.common import landed_files, run_until_caught_up, table_files


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    if batch.isEmpty():
        return
    landed = f"{root}/landed"
    write_layer(batch, f"{landed}/batch={batch_id}", partition_by=["extract_id"])
    runs = [r[0] for r in batch.select("extract_id").distinct().collect()]  # the few runs of one batch
    rows = spark.read.option("basePath", landed).parquet(landed).filter(F.col("extract_id").isin(runs))
    rows = rows.withColumn("extract_id", F.col("extract_id").cast("bigint")).select(*batch.columns)
    merge_into_months(spark, upsert_candidates(rows), f"{root}/months")


def upsert_stream(spark: SparkSession, source_dir: str, pattern: str, root: str) -> DataFrame:
    stream = landed_files(spark, source_dir, pattern)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _apply_batch(spark, df, bid, root))
    run_until_caught_up(writer, f"{root}/_checkpoint")
    return read_months(spark, f"{root}/months")


def streaming_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by applying extract runs as they land; resumable."""
    root = state_root(spark, "streaming_silver_upsert", f"{data_dir}/export_records.parquet")
    return upsert_stream(spark, *table_files(spark, data_dir, "export_records"), root)
