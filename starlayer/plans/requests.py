"""The service's export request reproduced on detail lines.

The statistics service answers one request: exports (flow 1) of beef product codes in one year,
every month, totalled by month and the six descriptive attributes. The same request run on the
declaration lines gives a locally computed extract in exactly the shape bronze receives, and each
step -- flow, period, members, totals -- is usable on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.selection import filter_flow, filter_members, filter_period, unique_lines
from starlayer.plans import exports as X
from starlayer.sources.tables import read_table

DETAIL_KEYS = ["coAno", "coMes", "coNcm", "noNcmpt", "noUf", "noPaispt", "noBlocopt", "noVia", "noUrf"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_lines")


def codes_of_headings(spark: SparkSession, data_dir: str, headings: list[str]) -> DataFrame:
    """Product codes of the catalogue whose heading is listed (one-column member list)."""
    catalog = read_table(spark, data_dir, "ncm_products")
    return broadcast_if_small(catalog.filter(F.col("coSh4").isin(headings)).select("coNcm").distinct())


def flow_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines only (flow 1), every column and repeat kept."""
    return filter_flow(_lines(spark, data_dir), X.EXPORT_FLOW)


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """January to May of 2020 and of 2021: a year range with a month range inside each year."""
    return filter_period(_lines(spark, data_dir), (2020, 2021), (1, 5))


def member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh and frozen beef codes shipped by sea or air; other attributes unrestricted."""
    members = {
        "coNcm": codes_of_headings(spark, data_dir, ["0201", "0202"]),
        "noVia": ["MARÍTIMA", "AÉREA"],
        "noUf": [],
        "noPaispt": [],
        "noBlocopt": [],
        "noUrf": [],
    }
    lines = _lines(spark, data_dir)
    return filter_members(lines, members).select(*lines.columns)


def trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export value, weight and line count by year, month and the six attributes."""
    lines = unique_lines(filter_flow(_lines(spark, data_dir), X.EXPORT_FLOW), [*DETAIL_KEYS, "vlFob", "kgLiquido"])
    return lines.groupBy(*DETAIL_KEYS).agg(
        F.sum("vlFob").alias("total_fob"), F.sum("kgLiquido").alias("total_kg"), F.count(F.lit(1)).alias("n_lines")
    )


def request_extract(lines: DataFrame, codes: DataFrame, years: tuple[int, int], months: tuple[int, int]) -> DataFrame:
    """Flow, period and product filters, then totals per month and attributes, shaped as bronze text."""
    kept = filter_members(filter_period(filter_flow(lines, X.EXPORT_FLOW), years, months), {"coNcm": codes})
    sums = unique_lines(kept, [*DETAIL_KEYS, "vlFob", "kgLiquido"]).groupBy(*DETAIL_KEYS).agg(F.sum("vlFob").alias("fob"), F.sum("kgLiquido").alias("kg"))
    return sums.select(
        F.col("coAno").cast("string").alias("coAno"),
        F.lpad(F.col("coMes").cast("string"), 2, "0").alias("coMes"),
        *DETAIL_KEYS[2:],
        F.col("fob").cast("string").alias("vlFob"),
        F.col("kg").cast("string").alias("kgLiquido"),
    )


def request_extract_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beef-export request for 2023 computed from the lines, as the service would deliver it."""
    codes = codes_of_headings(spark, data_dir, X.BEEF_HEADINGS)
    return request_extract(_lines(spark, data_dir), codes, X.REQUEST_YEARS, X.REQUEST_MONTHS)
