"""Data-quality reports and reconciliations over the raw extracts, the star and the lines.

Each report answers one question a data team asks before trusting a load: which rows fail to
convert, which attributes are missing, which members are spelled several ways, where the fact
loses rows, and whether the delivered totals agree with the detail lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed, job_root
from starlayer.functions.calendar import next_month_start_utc, whole_days_between
from starlayer.functions.casts import lenient_float, lenient_int, plain_decimal_text
from starlayer.functions.text import normal_form_col
from starlayer.operators.incremental import month_winners, rows_of_winners
from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.selection import export_lines, unique_lines, without_copies
from starlayer.operators.sinks import write_layer
from starlayer.operators.star import key_members, small_side
from starlayer.plans import exports as X
from starlayer.plans.warehouse import silver_from_extracts, star_from_silver
from starlayer.sources.tables import read_layer, read_table

# Raw attribute columns that become dimensions, in report order.
RAW_ATTRIBUTES = ["noNcmpt", "noUf", "noPaispt", "noBlocopt", "noVia", "noUrf"]
INT_FIELDS = ["coAno", "coMes"]
FLOAT_FIELDS = ["vlFob", "kgLiquido"]


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_records")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_lines")


def conversion_failures(extracts: DataFrame) -> DataFrame:
    """One row per raw row and failing column: text present whose silver conversion gives NULL."""
    checks = [(c, lenient_int(c)) for c in INT_FIELDS] + [(c, lenient_float(c)) for c in FLOAT_FIELDS]
    failures = F.array(*[
        F.when(F.col(c).isNotNull() & conv.isNull(), F.struct(F.lit(c).alias("failed_column"), F.col(c).alias("failed_text")))
        for c, conv in checks
    ])
    cols = extracts.columns
    return extracts.select(*cols, F.explode(F.filter(failures, lambda s: s.isNotNull())).alias("_f")).select(
        *cols, "_f.failed_column", "_f.failed_text"
    )


def cast_failure_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose year, month or measure text cannot be converted, one row per failing column.

    The quarantine is written apart from silver so the failing rows can be fixed and replayed.
    """
    quarantined = conversion_failures(_extracts(spark, data_dir))
    path = write_layer(quarantined, f"{job_root(spark, 'cast_failure_quarantine')}/quarantine")
    return read_layer(spark, path)


def null_attribute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract run: rows, NULLs per star attribute and the rows the fact will drop."""
    names = {"noUrf": "null_urf", "noUf": "null_uf", "noBlocopt": "null_bloco", "noVia": "null_via",
             "noPaispt": "null_pais", "noNcmpt": "null_desc"}
    any_null = F.lit(False)
    for c in names:
        any_null = any_null | F.col(c).isNull()
    return _extracts(spark, data_dir).groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(n) for c, n in names.items()],
        F.count(F.when(any_null, 1)).alias("rows_dropped"),
    )


def member_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values of an attribute that share a normal form with another raw value.

    Rows are first reduced to distinct (attribute, value) pairs with their counts; only those
    distinct values go through the Python normal form.
    """
    pairs = (
        _extracts(spark, data_dir)
        .select(*RAW_ATTRIBUTES)
        .unpivot([], RAW_ATTRIBUTES, "attribute", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("attribute", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    normal = pairs.withColumn("normal_form", normal_form_col("raw_value"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("attribute", "normal_form"))
    return normal.withColumn("n_spellings", spellings).filter(F.col("n_spellings") >= 2).select(
        "attribute", "raw_value", "normal_form", "n_rows", "n_spellings"
    )


def description_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions shared by several codes and codes delivered with several descriptions."""
    pairs = (
        _extracts(spark, data_dir)
        .filter(F.col("coNcm").isNotNull() & F.col("noNcmpt").isNotNull())
        .groupBy("coNcm", "noNcmpt")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    codes_per_desc = F.count(F.lit(1)).over(Window.partitionBy("noNcmpt"))
    descs_per_code = F.count(F.lit(1)).over(Window.partitionBy("coNcm"))
    p = pairs.select("coNcm", "noNcmpt", "n_rows", codes_per_desc.alias("_cd"), descs_per_code.alias("_dc"))
    shared = p.filter(F.col("_cd") >= 2).select(F.lit("shared_description").alias("kind"), "coNcm", "noNcmpt", "n_rows", F.col("_cd").alias("n_partners"))
    split = p.filter(F.col("_dc") >= 2).select(F.lit("split_code").alias("kind"), "coNcm", "noNcmpt", "n_rows", F.col("_dc").alias("n_partners"))
    return shared.unionByName(split)


def multi_bloc_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries delivered under more than one bloc, whose measures repeat once per bloc."""
    rows = _extracts(spark, data_dir).filter(F.col("noPaispt").isNotNull() & F.col("noBlocopt").isNotNull())
    per_bloc = rows.groupBy("noPaispt", "noBlocopt").agg(F.count(F.lit(1)).alias("n"))
    countries = per_bloc.groupBy("noPaispt").agg(
        F.count(F.lit(1)).alias("n_blocs"),
        F.array_sort(F.collect_list("noBlocopt")).alias("blocs"),
        F.sum("n").alias("n_rows"),
    ).filter(F.col("n_blocs") >= 2)
    catalog = read_table(spark, data_dir, "partner_countries").groupBy("noPaispt").agg(
        F.count_distinct("noBlocopt").alias("catalog_blocs")
    )
    return countries.join(broadcast_if_small(catalog), "noPaispt", "left").select(
        "noPaispt", "n_blocs", "blocs", "n_rows", F.coalesce("catalog_blocs", F.lit(0)).alias("catalog_blocs")
    )


def float_rounding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure texts whose exact decimal value changes when stored as a 32-bit float."""
    texts = (
        _extracts(spark, data_dir)
        .select(*FLOAT_FIELDS)
        .unpivot([], FLOAT_FIELDS, "column_name", "raw_text")
        .filter(F.col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    plain = plain_decimal_text("raw_text")
    exact = plain.try_cast("decimal(38,6)")
    as_float = plain.try_cast("float").cast("double")
    # Doubles hold whole numbers exactly only up to 2**53; a float beyond it is a whole number.
    whole = F.when(F.abs(as_float) >= 2.0**53, as_float.try_cast("bigint")).cast("decimal(38,6)")
    err = F.coalesce(F.abs(exact - whole).cast("double"), F.abs(exact.cast("double") - as_float))
    return texts.select(
        "column_name", "raw_text", exact.alias("exact_value"), as_float.alias("float_value"),
        err.alias("abs_error"), "n_rows",
    ).filter(F.col("exact_value").isNotNull() & F.col("float_value").isNotNull() & (F.col("abs_error") != 0))


def _reaches_fact(cols=tuple(X.DIMENSION_TABLES)) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver month: rows and value that reach the fact, and what its inner joins drop."""
    silver = silver_from_extracts(_extracts(spark, data_dir))
    reach = _reaches_fact()
    fob = F.col("valor_fob_us").cast("double")
    g = silver.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(reach, 1)).alias("fact_rows"),
        F.coalesce(F.sum(fob), F.lit(0.0)).alias("silver_fob"),
        F.coalesce(F.sum(F.when(reach, fob)), F.lit(0.0)).alias("fact_fob"),
    )
    return g.select(
        "ano", "mes", "silver_rows", "fact_rows", (F.col("silver_rows") - F.col("fact_rows")).alias("dropped_rows"),
        "silver_fob", "fact_fob", (F.col("silver_fob") - F.col("fact_fob")).alias("dropped_fob"),
    )


ROUNDTRIP_COLUMNS = ["mes", "ano", "valor_fob_us", "kgLiquido", "cod_ncm", "desc_item", "uf_origem",
                     "bloco_economico", "via", "pais", "urf"]


def star_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows, either way, between the fact joined back to its dimensions and silver."""
    silver = silver_from_extracts(_extracts(spark, data_dir))
    star = star_from_silver(silver)
    restored = star.fact
    for attr, table in X.DIMENSION_TABLES.items():
        restored = restored.join(small_side(star.dimensions[table], star.sizes.get(table)), f"id_{attr}")
    restored = restored.select(*ROUNDTRIP_COLUMNS)
    expected = silver.filter(_reaches_fact()).select(*ROUNDTRIP_COLUMNS)
    missing = expected.exceptAll(restored).select(F.lit("missing").alias("side"), *ROUNDTRIP_COLUMNS)
    extra = restored.exceptAll(expected).select(F.lit("extra").alias("side"), *ROUNDTRIP_COLUMNS)
    return missing.unionByName(extra)


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, distinct values, text lengths and blank texts."""
    extracts = _extracts(spark, data_dir)
    kinds = {f.name: f.dataType.simpleString() for f in extracts.schema.fields}
    cols = extracts.columns
    long = extracts.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                     F.lit(kinds[c] == "string").alias("is_text"))
            for c in cols
        ])).alias("_c")
    ).select("_c.*")
    g = long.groupBy("column_name", "is_text").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_null"),
        F.count_distinct("v").alias("n_distinct"),
        F.min(F.length("v")).alias("_min"),
        F.max(F.length("v")).alias("_max"),
        F.count(F.when(F.col("v").rlike(r"^\s*$"), 1)).alias("_blank"),
    )
    text = F.col("is_text")
    return g.select(
        "column_name", "n_rows", "n_null", "n_distinct",
        F.when(text, F.col("_min")).cast("int").alias("min_length"),
        F.when(text, F.col("_max")).cast("int").alias("max_length"),
        F.when(text, F.col("_blank")).alias("n_blank"),
    )


def unknown_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered (code, year) pairs that no catalogue version covers, and whether the code exists."""
    pairs = (
        _extracts(spark, data_dir)
        .filter(F.col("coNcm").isNotNull())
        .groupBy("coNcm", lenient_int("coAno").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    catalog = broadcast_if_small(
        read_table(spark, data_dir, "ncm_products").select(
            F.col("coNcm").alias("_code"), "startYear", "endYear"
        )
    )
    valid = (
        (pairs["coNcm"] == catalog["_code"])
        & (catalog["startYear"] <= pairs["year"])
        & (catalog["endYear"].isNull() | (pairs["year"] <= catalog["endYear"]))
    )
    unmatched = pairs.join(catalog, valid, "left_anti")
    codes = broadcast_if_small(read_table(spark, data_dir, "ncm_products").select("coNcm").distinct())
    known = unmatched.join(codes.withColumn("known_code", F.lit(True)), "coNcm", "left")
    return known.select("coNcm", "year", F.coalesce("known_code", F.lit(False)).alias("known_code"), "n_rows")


def extract_vs_lines_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value delivered by the latest run covering each month against the detail lines."""
    ex = _extracts(spark, data_dir).select(
        lenient_int("coAno").alias("ano"), lenient_int("coMes").alias("mes"),
        "extract_id", "loaded_at", lenient_float("vlFob").cast("double").alias("fob"),
    ).filter(F.col("ano").isNotNull() & F.col("mes").isNotNull())
    per_run = ex.groupBy("ano", "mes", "extract_id", "loaded_at").agg(F.sum("fob").alias("fob"))
    latest = per_run.groupBy("ano", "mes").agg(
        F.max_by("fob", F.struct("loaded_at", "extract_id")).alias("extract_fob")
    ).withColumn("in_extracts", F.lit(True))
    lines = export_lines(_lines(spark, data_dir), ["coAno", "coMes", "vlFob"]).groupBy(
        F.col("coAno").alias("ano"), F.col("coMes").alias("mes")
    ).agg(F.sum("vlFob").alias("lines_fob")).withColumn("in_lines", F.lit(True))
    j = latest.join(lines, ["ano", "mes"], "full_outer")
    return j.select(
        "ano", "mes",
        F.coalesce("in_extracts", F.lit(False)).alias("in_extracts"),
        F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
        F.coalesce("extract_fob", F.lit(0.0)).alias("extract_fob"),
        F.coalesce("lines_fob", F.lit(0)).alias("lines_fob"),
    ).withColumn("diff", F.col("extract_fob") - F.col("lines_fob").cast("double"))


def dedupe_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declaration line, written as a table for downstream reports."""
    lines = _lines(spark, data_dir)
    path = write_layer(without_copies(lines), f"{job_root(spark, 'dedupe_trade_lines')}/trade_lines")
    return read_layer(spark, path)


def dedupe_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row (NULL equal to NULL, text exact) with its number of copies."""
    extracts = _extracts(spark, data_dir)
    return extracts.groupBy(*extracts.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def late_registration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after their shipment month lines are registered, bucketed, per month and flow."""
    lines = unique_lines(_lines(spark, data_dir), ["coAno", "coMes", "flow", "registered_at", "vlFob"])
    lag = whole_days_between(next_month_start_utc(F.col("coAno"), F.col("coMes")), F.col("registered_at"))
    bucket = (
        F.when(lag < 0, "in_month").when(lag <= 30, "0_30").when(lag <= 90, "31_90")
        .when(lag <= 365, "91_365").otherwise("over_365")
    )
    return lines.groupBy("coAno", "coMes", "flow", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("vlFob").alias("total_fob")
    )


def data_freshness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported month: runs and rows that delivered it, first and last landing, and delay."""
    ex = _extracts(spark, data_dir).select(
        lenient_int("coAno").alias("ano"), lenient_int("coMes").alias("mes"), "extract_id", "loaded_at"
    )
    g = ex.groupBy("ano", "mes").agg(
        F.count_distinct("extract_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return g.withColumn(
        "lag_days", whole_days_between(next_month_start_utc(F.col("ano"), F.col("mes")), F.col("first_loaded_at"))
    )


def enrich_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code of every destination name in the lines, exposing names with no match."""
    names = (
        unique_lines(_lines(spark, data_dir), ["noPaispt"])
        .filter(F.col("noPaispt").isNotNull())
        .groupBy("noPaispt")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    catalog = read_table(spark, data_dir, "partner_countries").groupBy("noPaispt").agg(
        F.min("coPais").alias("coPais"), F.count_distinct("coPais").alias("n_codes")
    )
    j = names.join(broadcast_if_small(catalog), "noPaispt", "left")
    return j.select("noPaispt", "coPais", F.coalesce("n_codes", F.lit(0)).alias("n_codes"), "n_lines")


def product_description_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with the catalogue description valid in its year, and whether they agree."""
    lines = unique_lines(_lines(spark, data_dir), ["coNcm", "coAno", "noNcmpt"])
    catalog = broadcast_if_small(
        read_table(spark, data_dir, "ncm_products").select(
            F.col("coNcm").alias("_code"), "startYear", "endYear",
            F.col("noNcmpt").alias("catalog_desc"), F.col("noUnid").alias("unit"),
        )
    )
    valid = (
        (lines["coNcm"] == catalog["_code"])
        & (catalog["startYear"] <= lines["coAno"])
        & (catalog["endYear"].isNull() | (lines["coAno"] <= catalog["endYear"]))
    )
    j = lines.join(catalog, valid, "left")
    return j.select(
        "line_id", "coNcm", "coAno", "catalog_desc", "unit",
        F.when(F.col("noNcmpt").isNotNull() & F.col("catalog_desc").isNotNull(),
               F.col("noNcmpt") == F.col("catalog_desc")).alias("desc_matches"),
    )


def country_totals_single_bloc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value and weight per destination with each delivery counted once.

    A country in two blocs is delivered once per bloc with the same measures, so totals over the
    raw rows double count it. Per month only the latest run covering it counts (later runs restate
    earlier ones); inside that run, rows equal in everything but the bloc are one delivery.
    """
    silver = silver_from_extracts(_extracts(spark, data_dir))
    winners = checkpointed(month_winners(silver))
    latest = rows_of_winners(silver, broadcast_if_small(winners))
    delivery = ["ano", "mes", "cod_ncm", "desc_item", "uf_origem", "pais", "via", "urf", "valor_fob_us", "kgLiquido"]
    per_delivery = latest.groupBy(*delivery).agg(F.count(F.lit(1)).alias("_copies"))
    return per_delivery.groupBy("ano", "mes", "pais").agg(
        F.sum(F.col("valor_fob_us").cast("double")).alias("total_fob_us"),
        F.sum(F.col("kgLiquido").cast("double")).alias("total_kg"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum(F.col("_copies") - 1).alias("n_repeats"),
    )


def dimension_key_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose surrogate key changes when the latest run joins the data.

    Keys are rebuilt on every full build (NULL first, then byte order), so a new member sorting
    before existing ones shifts their keys; facts keyed in an earlier build then point at other
    members. One row per attribute and member present before and after whose key moved.
    """
    extracts = _extracts(spark, data_dir)
    latest = extracts.agg(F.max(F.struct("loaded_at", "extract_id")).alias("_l")).select("_l.extract_id").scalar()
    before = silver_from_extracts(extracts.filter(F.col("extract_id") != latest))
    after = silver_from_extracts(extracts)
    attrs = list(X.DIMENSION_TABLES)
    kb = key_members(before, attrs).withColumnRenamed("key", "key_before")
    ka = key_members(after, attrs).withColumnRenamed("key", "key_after")
    on = (kb["attribute"] == ka["attribute"]) & kb["value"].eqNullSafe(ka["value"])
    both = kb.join(ka, on).select(kb["attribute"], kb["value"].alias("member"), "key_before", "key_after")
    return both.filter(F.col("key_before") != F.col("key_after")).select(
        "attribute", "member", F.col("key_before").cast("int").alias("key_before"), F.col("key_after").cast("int").alias("key_after")
    )
