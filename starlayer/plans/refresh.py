"""The end-to-end export job and the publication of its gold tables by name.

A run goes responses -> bronze -> silver -> star, each layer written inside the run's own folder,
and only a finished run is published: the seven catalog names are pointed at its tables and the
run is recorded as current. A run stopped anywhere and started again resumes in the same folder
(the run is named after its input), redoing only the layers that had not committed, so no name ever
shows a partly written table. The names are switched one after another: a reader that needs all
seven from one run follows the recorded run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import job_root, new_run_id, state_root
from starlayer.operators.sinks import completed, publish, write_layer, write_tables
from starlayer.plans import exports as X
from starlayer.plans.responses import land_bronze
from starlayer.plans.warehouse import build_and_write_star, silver_from_extracts, star_from_silver
from starlayer.sources.tables import read_layer, read_table, table_path


def publish_star(spark: SparkSession, gold_root: str, database: str = X.GOLD_DATABASE) -> DataFrame:
    """Register the fact and six dimensions under ``gold_root`` in ``database``; report row counts."""
    names = [X.FACT_TABLE, *X.DIMENSION_TABLES.values()]
    publish(spark, database, {n: f"{gold_root}/{n}" for n in names})
    counts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from the raw extracts and make its seven tables queryable by name."""
    root = f"{job_root(spark, 'publish_gold_catalog')}/runs/{new_run_id()}"
    build_and_write_star(spark, read_table(spark, data_dir, "export_records"), root)
    return publish_star(spark, f"{root}/gold", X.EXTRACTS_DATABASE)


def run_name(responses: DataFrame) -> str:
    """A name derived from the input, so a restarted run finds the folder of the stopped one.

    Only ids and fetch times are read (two small columns), never the bodies.
    """
    s = responses.agg(
        F.count(F.lit(1)).alias("n"), F.max("response_id").alias("r"), F.max("fetched_at").alias("t"),
        F.sum(F.xxhash64("response_id", "fetched_at") % 1000000007).alias("h"),
    ).first()
    stamp = s["t"].strftime("%Y%m%dT%H%M%S") if s["t"] else "none"
    return f"run-{s['n']}-{s['r']}-{stamp}-{s['h']}"


def refresh(spark: SparkSession, responses: DataFrame, root: str, database: str = X.GOLD_DATABASE) -> DataFrame:
    """Responses to a published star, resumable; returns the published fact."""
    run_dir = f"{root}/runs/{run_name(responses)}"
    if not completed(spark, f"{run_dir}/bronze"):
        land_bronze(spark, responses, run_dir)
    if not completed(spark, f"{run_dir}/silver"):
        write_layer(silver_from_extracts(read_layer(spark, f"{run_dir}/bronze")), f"{run_dir}/silver")
    gold = f"{run_dir}/gold"
    tables = [X.FACT_TABLE, *X.DIMENSION_TABLES.values()]
    pending = [t for t in tables if not completed(spark, f"{gold}/{t}")]
    if pending:
        # Keys are a function of the silver snapshot alone, so tables redone after a stop agree
        # with the ones that had already committed.
        star = star_from_silver(read_layer(spark, f"{run_dir}/silver"))
        write_tables({name: df for name, df in star.tables(X.FACT_TABLE).items() if name in pending}, gold)
    publish_star(spark, gold, database)
    write_layer(spark.createDataFrame([(run_dir,)], "run string"), f"{root}/current")
    return read_layer(spark, f"{gold}/{X.FACT_TABLE}")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from service responses to the published star; safe to restart after a stop."""
    source = table_path(data_dir, "api_responses")
    root = state_root(spark, "full_refresh_run", source)
    return refresh(spark, read_table(spark, data_dir, "api_responses"), root)


__all__ = ["publish_gold_catalog", "full_refresh_run", "refresh", "publish_star", "build_and_write_star"]
