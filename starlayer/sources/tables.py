"""Parquet scans of the landed tables.

Every scan takes its schema from the files and leaves column pruning and predicate pushdown to
Catalyst: callers select and filter, the scan reads only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.config import ensure_workers_import


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    ensure_workers_import(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer written by a sink (bronze, silver, a gold table) with its stored schema."""
    return spark.read.parquet(path)
