"""How products, prices and destinations changed over the years of the export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import job_root
from starlayer.functions.calendar import index_month, index_year, month_index
from starlayer.operators.joins import join_on
from starlayer.operators.keys import dense_keys
from starlayer.operators.sinks import write_layer
from starlayer.plans.lines import export_span, exports_of, heading
from starlayer.sources.tables import read_layer

MIN_SIDE_MONTHS = 6


def product_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by code, one row per description with the years it was in force.

    A code's description in a year is the one on most of its lines. The dimension replaces the
    previous one; a fact row finds its product by code and year.
    """
    lines = exports_of(spark, data_dir, "coNcm", "coAno", "noNcmpt").filter(F.col("noNcmpt").isNotNull())
    counts = lines.groupBy("coNcm", "coAno", "noNcmpt").agg(F.count(F.lit(1)).alias("n"))
    # The smallest (-n, text) is the most frequent description, the first in byte order on ties.
    yearly = counts.groupBy("coNcm", "coAno").agg(F.min(F.struct(-F.col("n"), "noNcmpt"))["noNcmpt"].alias("desc_item"))
    by_year = Window.partitionBy("coNcm").orderBy("coAno")
    starts = yearly.withColumn("_before", F.lag("desc_item").over(by_year)).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("desc_item"))
    )
    versions = starts.select(
        F.col("coNcm").alias("cod_ncm"), "desc_item", F.col("coAno").alias("valid_from"),
        (F.lead("coAno").over(by_year) - 1).alias("valid_to"),
    )
    keyed = dense_keys(versions, [F.col("cod_ncm").asc(), F.col("valid_from").asc()], "id_produto")
    table = keyed.select(F.col("id_produto").cast("int").alias("id_produto"), *versions.columns)
    return read_layer(spark, write_layer(table, f"{job_root(spark, 'product_dimension_history')}/dim_produto"))


def export_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price indices per heading over the codes traded in both years, chained from 100.

    Laspeyres weighs prices by last year's quantities, Paasche by this year's, Fisher is their
    geometric mean; a change in the product mix alone moves none of them.
    """
    lines = exports_of(spark, data_dir, "coNcm", "coAno", "vlFob", "kgLiquido").filter(F.col("kgLiquido") > 0)
    codes = lines.groupBy("coNcm", "coAno").agg(
        F.sum("vlFob").cast("double").alias("fob"), F.sum("kgLiquido").cast("double").alias("q")
    )
    last_year = Window.partitionBy("coNcm").orderBy("coAno").rangeBetween(-1, -1)
    pairs = codes.withColumn("fob0", F.sum("fob").over(last_year)).withColumn("q0", F.sum("q").over(last_year))
    matched = (F.col("fob") > 0) & (F.col("fob0") > 0)

    def total(value: F.Column) -> F.Column:
        return F.sum(F.when(matched, value))

    indices = pairs.groupBy(heading().alias("heading"), "coAno").agg(
        F.count(F.when(matched, 1)).alias("n_matched"),
        (total(F.col("fob") / F.col("q") * F.col("q0")) / total(F.col("fob0"))).alias("laspeyres"),
        (total(F.col("fob")) / total(F.col("fob0") / F.col("q0") * F.col("q"))).alias("paasche"),
    ).withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    so_far = Window.partitionBy("heading").orderBy("coAno").rowsBetween(Window.unboundedPreceding, 0)
    # The first year has no index of its own; any later year without one breaks the chain.
    unbroken = F.count("fisher").over(so_far) == F.count(F.lit(1)).over(so_far) - 1
    chained = 100 * F.coalesce(F.product("fisher").over(so_far), F.lit(1.0))
    return indices.withColumn("price_index", F.when(unbroken, chained))


def month_by_month(monthly: DataFrame, country: str, lo: Column, hi: Column) -> DataFrame:
    """Sums ``y`` of months ``_m`` from ``lo`` to ``hi`` for each country, 0 where it has none."""
    # One row per destination and month of the period: bounded by the calendar, not by the lines.
    grid = monthly.select(country).distinct().select(country, F.explode(F.sequence(lo, hi)).alias("_m"))
    return join_on(grid, monthly, [country, "_m"], "left").fillna(0, ["y"])


def monthly_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column, Column]:
    """Export value ``y`` per destination and month ``_m``, and the first and last month of all exports."""
    month = month_index(F.col("coAno"), F.col("coMes"))
    lines = exports_of(spark, data_dir, "noPaispt", "coAno", "coMes", "vlFob").filter(F.col("noPaispt").isNotNull())
    return lines.groupBy("noPaispt", month.alias("_m")).agg(F.sum("vlFob").alias("y")), *export_span(spark, data_dir, month)


def level_breaks(series: DataFrame, country: str) -> DataFrame:
    """Per country the month ``_m`` that splits its series best, with the sums and counts on both sides.

    Every month with at least ``MIN_SIDE_MONTHS`` months on each side is tried; the break that leaves
    the smallest squared deviations from the two sides' means wins, the earliest on ties.
    """
    whole = Window.partitionBy(country)
    before = whole.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    n, n1, total, s1 = (F.col(c) for c in ("n", "n1", "total", "s1"))
    sums = series.select(
        country, "_m", F.count(F.lit(1)).over(whole).alias("n"), F.count(F.lit(1)).over(before).alias("n1"),
        F.sum("y").over(whole).alias("total"), F.coalesce(F.sum("y").over(before), F.lit(0)).alias("s1"),
        F.pow(F.col("y") - F.avg("y").over(whole), 2).alias("deviation"),
    ).withColumn("spread", F.sum("deviation").over(whole))
    # What a break explains grows with (n * s1 - n1 * total)^2 / (n1 * n2); whole numbers keep ties exact.
    shift = (n * s1.cast("decimal(30,0)") - n1 * total.cast("decimal(30,0)")).cast("double")
    tried = sums.filter((n1 >= MIN_SIDE_MONTHS) & (n - n1 >= MIN_SIDE_MONTHS) & (F.col("spread") > 0))
    gains = tried.withColumn("gain", shift * shift / (n1 * (n - n1)))
    return gains.groupBy(country).agg(
        F.max_by(F.struct("_m", "n", "n1", "total", "s1", "gain", "spread"), F.struct("gain", -F.col("_m"))).alias("b")
    ).select(country, "b.*")


def export_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each destination's exports shifted most to a lasting new level."""
    monthly, lo, hi = monthly_exports(spark, data_dir)
    best = level_breaks(month_by_month(monthly, "noPaispt", lo, hi), "noPaispt")
    n, n1, total, s1 = (F.col(c) for c in ("n", "n1", "total", "s1"))
    return best.select(
        "noPaispt", index_year(F.col("_m")).alias("break_year"), index_month(F.col("_m")).alias("break_month"),
        (s1 / n1).alias("mean_before"), ((total - s1) / (n - n1)).alias("mean_after"),
        (F.col("gain") / n / F.col("spread")).alias("explained"),
    )
