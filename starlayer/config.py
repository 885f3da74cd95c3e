"""Session-level settings the jobs read: where to checkpoint, where to write, what may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session keys a deployment can set to steer the library.
OUTPUT_ROOT_KEY = "spark.starlayer.outputRoot"
BROADCAST_ROWS_KEY = "spark.starlayer.broadcastMaxRows"

# A dimension (or any lookup side) is broadcast only when its exact row count is at or below
# this bound; above it the join falls back to a shuffle join with AQE skew handling.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# A member of a dimension with longer text counts as several rows.
BROADCAST_ROW_BYTES = 128


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, choosing one under the warehouse only when unset.

    A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``; that setting is
    always honoured. Only a session without any (a test, a laptop) gets a folder below the
    warehouse directory, which is shared storage wherever tables are.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved to the reliable checkpoint folder now, so that later steps reread it instead of recomputing it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Root folder for layers written by the ready-made jobs."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    return (root or f"{warehouse_dir(spark)}/starlayer").rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def source_key(path: str) -> str:
    """Short stable name for an input location, so state kept for one source never mixes with another's."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for tables a job keeps between runs over one source (key tables, merged silver, streams)."""
    return f"{job_root(spark, job)}/{source_key(source)}"


def ensure_workers_import(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver loaded it.

    Deployments normally ship the package (``--py-files`` or an installed wheel); for a session
    started from a source checkout this adds the checkout to the workers' ``PYTHONPATH``.
    """
    import os

    import starlayer

    root = os.path.dirname(os.path.dirname(os.path.abspath(starlayer.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
