"""The warehouse jobs: raw extracts to silver, silver to the star, and reports read from the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import job_root
from starlayer.operators.conform import to_silver
from starlayer.operators.sinks import write_layer, write_tables
from starlayer.operators.star import (
    Star, build_dimension, build_star, dimension, dimension_sizes, key_members, lookup_keys, small_side,
)
from starlayer.plans import exports as X
from starlayer.sources.tables import read_layer, read_table


def silver_from_extracts(extracts: DataFrame) -> DataFrame:
    """Rename and type raw extract rows into silver (every row kept, failed conversions NULL)."""
    return to_silver(extracts, X.SILVER_RENAMES, X.SILVER_TYPES, required=X.BRONZE_FIELDS)


def star_from_silver(silver: DataFrame, null_safe: bool = False) -> Star:
    return build_star(silver, X.DIMENSION_TABLES, X.FACT_COLUMNS, X.FACT_KEY_ORDER, null_safe=null_safe)


def write_silver(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Replace silver at ``<root>/silver`` and return the written snapshot."""
    path = write_layer(silver, f"{root}/silver")
    return read_layer(spark, path)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and type the raw extracts, write silver (replacing the previous one), return it."""
    extracts = read_table(spark, data_dir, "export_records")
    silver = silver_from_extracts(extracts)
    return write_silver(spark, silver, job_root(spark, "bronze_to_silver"))


def build_and_write_star(spark: SparkSession, extracts: DataFrame, root: str, null_safe: bool = False) -> Star:
    """Silver, then the fact and six dimensions from one written snapshot of it."""
    silver = write_silver(spark, silver_from_extracts(extracts), root)
    star = star_from_silver(silver, null_safe=null_safe)
    locations = write_tables(star.tables(X.FACT_TABLE), f"{root}/gold")
    return Star(
        fact=read_layer(spark, locations[X.FACT_TABLE]),
        dimensions={t: read_layer(spark, locations[t]) for t in X.DIMENSION_TABLES.values()},
        sizes=star.sizes,
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write silver, the fact ``fato`` and the six dimensions; return the fact."""
    extracts = read_table(spark, data_dir, "export_records")
    return build_and_write_star(spark, extracts, job_root(spark, "gold_star_build")).fact


def gold_fact_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built with null-safe lookups: a NULL attribute takes the NULL member's key."""
    silver = silver_from_extracts(read_table(spark, data_dir, "export_records"))
    return star_from_silver(silver, null_safe=True).fact


def _dimension_job(spark: SparkSession, data_dir: str, attr: str) -> DataFrame:
    silver = silver_from_extracts(read_table(spark, data_dir, "export_records"))
    dim = build_dimension(silver.select(attr), attr)
    table = X.DIMENSION_TABLES[attr]
    path = write_layer(dim, f"{job_root(spark, table)}/{table}")
    return read_layer(spark, path)


def dim_urf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customs offices of exit with dense keys in byte order, NULL first."""
    return _dimension_job(spark, data_dir, "urf")


def dim_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of origin with dense keys in byte order, NULL first."""
    return _dimension_job(spark, data_dir, "uf_origem")


def dim_bloco_economico(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic blocs with dense keys in byte order, NULL first."""
    return _dimension_job(spark, data_dir, "bloco_economico")


def dim_via(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport modes with dense keys in byte order, NULL first."""
    return _dimension_job(spark, data_dir, "via")


def dim_pais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination countries with dense keys in byte order, NULL first."""
    return _dimension_job(spark, data_dir, "pais")


def dim_desc_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product descriptions with dense keys in byte order, NULL first."""
    return _dimension_job(spark, data_dir, "desc_item")


def country_month_totals(fact: DataFrame, dim_pais: DataFrame, dim_rows: int | None) -> DataFrame:
    """Value and weight per (ano, mes, pais), read from fact rows and the country dimension.

    The fact is totalled by country key first, so only one row per (year, month, key) meets the
    dimension in the join.
    """
    per_key = fact.groupBy("ano", "mes", "id_pais").agg(
        F.sum(F.col("valor_fob_us").cast("double")).alias("total_fob_us"),
        F.sum(F.col("kgLiquido").cast("double")).alias("total_kg"),
    )
    return per_key.join(small_side(dim_pais, dim_rows), "id_pais").select("ano", "mes", "pais", "total_fob_us", "total_kg")


def flagship_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and weight of exports to each destination country in each month, from the star.

    Only the country key is needed here: the fact's other five lookups can only drop rows with a
    NULL attribute, which a filter does without building those dimensions.
    """
    silver = silver_from_extracts(read_table(spark, data_dir, "export_records"))
    keyed = key_members(silver.select("pais"), ["pais"])
    sizes = dimension_sizes(keyed)
    reaching = silver.filter(F.expr(" AND ".join(f"{a} IS NOT NULL" for a in X.DIMENSION_TABLES)))
    fact = lookup_keys(reaching, keyed, ["pais"], sizes=sizes)
    return country_month_totals(fact, dimension(keyed, "pais"), sizes.get("pais"))


__all__ = [
    "bronze_to_silver", "gold_star_build", "gold_fact_null_safe", "flagship_country_month",
    "dim_urf", "dim_uf", "dim_bloco_economico", "dim_via", "dim_pais", "dim_desc_item",
    "silver_from_extracts", "star_from_silver", "build_and_write_star", "key_members", "dimension",
]
