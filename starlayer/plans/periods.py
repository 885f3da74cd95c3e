"""Small monthly summaries that answer for any period without the lines.

A summary holds a count, a sketch of the distinct routes and one of the prices. Sketches of several months
merge into one as exact as if it had read all their lines, so a year needs twelve summaries and no line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import job_root, new_run_id
from starlayer.functions.calendar import index_month, index_year, month_index
from starlayer.operators.sinks import overwrite_partitions
from starlayer.plans.lines import exports_of, heading, unit_value
from starlayer.sources.tables import read_layer

ROUTE = ["noUf", "noUrf", "noPaispt"]
# Standard errors of 0.8 % of the routes and about 0.2 % of the ranks; 16 and 25 KB at most.
ROUTE_BITS, PRICE_ITEMS = 14, 1000


def store_months(lines: DataFrame, path: str) -> str:
    """Summarise the months of ``lines`` per heading and replace just these months at ``path``."""
    # A null leaves a hash unchanged, so each attribute says whether it is one.
    route = F.xxhash64(*[part for c in ROUTE for part in (F.col(c), F.col(c).isNull())])
    summaries = lines.groupBy("coAno", "coMes", heading().alias("heading")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"),
        F.count(unit_value()).alias("n_prices"), F.kll_sketch_agg_double(unit_value(), PRICE_ITEMS).alias("prices"),
    )
    return overwrite_partitions(summaries, path, ["coAno", "coMes"])


def every_period(summaries: DataFrame) -> DataFrame:
    """Lines, distinct routes and median price per heading of every run of months in which it has lines."""
    month = month_index(F.col("coAno"), F.col("coMes"))
    lo, hi = summaries.agg(F.min(month)).scalar(), summaries.agg(F.max(month)).scalar()
    own = Window.partitionBy("heading").orderBy("m")
    # A month without lines changes nothing, so a summary answers until the next one.
    held = summaries.withColumn("m", month).withColumn("until", F.coalesce(F.lead("m").over(own) - 1, hi))
    since = held.withColumn("since", F.explode(F.sequence(lo, F.col("m"))))
    so_far = Window.partitionBy("heading", "since").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    n_prices = F.sum("n_prices").over(so_far)
    merged = since.select(
        "heading", "since", "m", "until", F.sum("n_lines").over(so_far).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(so_far)).alias("n_routes_est"), n_prices.alias("n_prices"),
        F.kll_merge_agg_double("prices").over(so_far).alias("prices"),
    )
    median = F.when(F.col("n_prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    told = merged.select("heading", "since", "m", "until", "n_lines", "n_routes_est", median.alias("p50_unit_value"))
    to = told.withColumn("to", F.explode(F.sequence("m", "until")))

    def named(month: str) -> list[Column]:
        return [index_year(F.col(month)), index_month(F.col(month))]

    (from_year, from_month), (to_year, to_month) = named("since"), named("to")
    return to.select(
        "heading", from_year.alias("from_year"), from_month.alias("from_month"), to_year.alias("to_year"),
        to_month.alias("to_month"), "n_lines", "n_routes_est", "p50_unit_value",
    )


def period_summary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, routes and median price per heading and period, told from stored monthly summaries alone."""
    lines = exports_of(spark, data_dir, "coAno", "coMes", "coNcm", "vlFob", "kgLiquido", *ROUTE)
    path = f"{job_root(spark, 'period_summary_store')}/{new_run_id()}"
    return every_period(read_layer(spark, store_months(lines, path)))
