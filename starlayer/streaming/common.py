"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.config import ensure_workers_import
from starlayer.operators.sinks import is_folder
from starlayer.sources.tables import table_path


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern by which a stream finds a landed table, a file or a folder of parts."""
    path = table_path(data_dir, name)
    return (path, "*") if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def landed_files(spark: SparkSession, source_dir: str, pattern: str) -> DataFrame:
    """A stream over the Parquet files of ``source_dir`` matching ``pattern``, schema from the files."""
    ensure_workers_import(spark)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(source_dir)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop; a later call resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
