"""Silver as it was known at any past date.

Runs restate months that were published before. The history keeps every silver key's values with the
time in which they held, so that a figure once published can be given again, whatever landed later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import job_root, new_run_id
from starlayer.functions.calendar import MICROS_PER_DAY, index_month, index_year, month_index
from starlayer.operators.sinks import write_layer
from starlayer.plans.incremental import MEASURES, SILVER_KEY, upsert_candidates
from starlayer.sources.tables import read_layer, read_table

GROUP = ["ano", "mes", "bloco_economico"]


def value_history(extracts: DataFrame) -> DataFrame:
    """Each silver key's values with ``known_from`` and ``known_to``, when a later run replaced them (null: never).

    Of runs that landed at the same time the highest id counts alone.
    """
    runs = Window.partitionBy(*SILVER_KEY).orderBy("loaded_at", "extract_id")
    spans = upsert_candidates(extracts).withColumn("known_to", F.lead("loaded_at").over(runs))
    held = spans.where("known_to is null or known_to > loaded_at")
    return held.select(*SILVER_KEY, *MEASURES, "extract_id", F.col("loaded_at").alias("known_from"), "known_to")


def silver_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Silver made from all runs that had landed before ``moment``."""
    known = (F.col("known_from") < moment) & (F.col("known_to").isNull() | (F.col("known_to") >= moment))
    return history.where(known).select(*SILVER_KEY, *MEASURES, "extract_id", F.col("known_from").alias("loaded_at"))


def _next_month(moment: Column) -> Column:
    """Number of the month that starts next after ``moment``, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int"))
    return month_index(F.year(day), F.month(day)) + 1


def totals_by_month_known(history: DataFrame) -> DataFrame:
    """Keys and totals of silver per month and bloc, as known on the first day of every month since the first run.

    A value adds to its group on the first such day that knows it and is taken off on the first one that
    knows its successor, so the work follows the revisions and not the dates.
    """
    since, until = _next_month(F.col("known_from")), _next_month(F.col("known_to"))
    seen = history.where(until.isNull() | (until > since))
    last = history.agg(F.max(_next_month(F.col("known_from")))).scalar()
    steps = F.explode(F.array(F.struct(since.alias("m"), F.lit(1).alias("sign")), F.struct(until.alias("m"), F.lit(-1).alias("sign"))))
    moves = seen.select(*GROUP, *MEASURES, steps.alias("s")).where("s.m is not null")
    sums = [F.sum("s.sign").alias("n_keys")]
    for m in MEASURES:
        # Exact decimals, so that what was added comes off without a trace.
        sums += [F.sum(F.col(m).cast("decimal(28,6)") * F.col("s.sign")).alias(m), F.sum(F.when(F.col(m).isNotNull(), F.col("s.sign"))).alias(f"n_{m}")]
    changes = moves.groupBy(*GROUP, F.col("s.m").alias("m")).agg(*sums)
    order = Window.partitionBy(*GROUP).orderBy("m")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    held = changes.select(
        *GROUP, "m", F.lead("m").over(order).alias("next"), F.sum("n_keys").over(so_far).alias("n_keys"),
        *[F.when(F.sum(f"n_{m}").over(so_far) > 0, F.sum(m).over(so_far)).cast("double").alias(m) for m in MEASURES],
    )
    months = F.explode(F.sequence("m", F.coalesce(F.col("next") - 1, last))).alias("m")
    dated = held.where("n_keys > 0").select(*GROUP, "n_keys", *MEASURES, months)
    return dated.select(
        F.make_date(index_year(F.col("m")), index_month(F.col("m")), F.lit(1)).alias("as_of"), *GROUP, "n_keys",
        F.col("valor_fob_us").alias("total_fob"), F.col("kgLiquido").alias("total_kg"),
    )


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's keys and totals per month and bloc as known at each month's start, answered from the stored history."""
    history = value_history(read_table(spark, data_dir, "export_records"))
    path = f"{job_root(spark, 'silver_history')}/{new_run_id()}"
    return totals_by_month_known(read_layer(spark, write_layer(history, path)))
