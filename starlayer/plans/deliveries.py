"""What the service delivered, held against what was asked, what the lines say and what came before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed, job_root
from starlayer.functions import json_body as J
from starlayer.functions.casts import lenient_double, lenient_int
from starlayer.functions.text import clean_form_col, normal_form_col
from starlayer.operators.incremental import RUN_ORDER, month_winners, rows_of_winners
from starlayer.operators.ingest import parsed_records
from starlayer.operators.joins import broadcast_if_small
from starlayer.operators.selection import export_lines
from starlayer.operators.sinks import write_layer
from starlayer.plans import exports as X
from starlayer.plans.requests import DETAIL_KEYS, codes_of_headings
from starlayer.plans.warehouse import silver_from_extracts, write_silver
from starlayer.sources.tables import read_layer, read_table

RECORD_KEY = ["ano", "mes", *DETAIL_KEYS[2:]]

# What the reports read of a request's filter; everything else in it is left aside.
REQUEST_FILTER = (
    "yearStart string, yearEnd string, monthStart string, monthEnd string, "
    "filterArray array<struct<idInput: string, item: array<string>>>"
)


def member_spellings(silver: DataFrame, attributes: list[str]) -> DataFrame:
    """Per attribute and raw value: the spelling that its member has in most rows.

    Spellings of one member differ only in case, white space or accent encoding. Only distinct
    values go through the Python text functions.
    """
    values = silver.select(*attributes).unpivot([], attributes, "attribute", "raw_value").filter(F.col("raw_value").isNotNull())
    counted = values.groupBy("attribute", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    clean = counted.withColumn("clean", clean_form_col("raw_value")).withColumn("member", normal_form_col("raw_value"))
    rows = clean.withColumn("rows", F.sum("n").over(Window.partitionBy("attribute", "member", "clean")))
    # The smallest (-rows, text) is the most frequent clean form, the first in byte order on ties.
    best = F.min(F.struct(-F.col("rows"), "clean")).over(Window.partitionBy("attribute", "member"))
    return rows.select("attribute", "raw_value", best["clean"].alias("spelling"))


def conform_member_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with one spelling per member, so that dimensions and totals no longer split it.

    The mapping from raw values to spellings is written beside the table.
    """
    root = job_root(spark, "conform_member_spellings")
    silver = silver_from_extracts(read_table(spark, data_dir, "export_records"))
    attributes = list(X.DIMENSION_TABLES)
    mapping = read_layer(spark, write_layer(member_spellings(silver, attributes), f"{root}/spellings"))
    changed = mapping.filter("raw_value != spelling")
    conformed = silver
    for a in attributes:
        own = changed.filter(F.col("attribute") == a).select(F.col("raw_value").alias("_raw"), F.col("spelling").alias("_spelling"))
        conformed = conformed.join(broadcast_if_small(own), F.col(a) == F.col("_raw"), "left")
        conformed = conformed.withColumn(a, F.coalesce("_spelling", a)).drop("_raw", "_spelling")
    return write_silver(spark, conformed.select(*silver.columns), root)


def _differs(a: Column, b: Column) -> Column:
    """Whether two sums differ by more than rounding; NULL differs from any number."""
    close = F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return ~(a.eqNullSafe(b) | close)


def extract_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each extract run added or revised against the last run that delivered the same key."""
    rows = read_table(spark, data_dir, "export_records").select(*X.BRONZE_FIELDS, *RUN_ORDER).distinct()
    sums = rows.groupBy(
        lenient_int("coAno").alias("ano"), lenient_int("coMes").alias("mes"), *RECORD_KEY[2:], *RUN_ORDER
    ).agg(F.sum(lenient_double("vlFob")).alias("fob"), F.sum(lenient_double("kgLiquido")).alias("kg"))
    runs = Window.partitionBy(*RECORD_KEY).orderBy(*RUN_ORDER)
    compared = sums.select(
        "*", F.lag("fob").over(runs).alias("prev_fob"), F.lag("kg").over(runs).alias("prev_kg"), F.row_number().over(runs).alias("_n")
    )
    revised = _differs(F.col("fob"), F.col("prev_fob")) | _differs(F.col("kg"), F.col("prev_kg"))
    change = F.when(F.col("_n") == 1, "new").when(revised, "revised")
    return compared.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *RECORD_KEY, *RUN_ORDER, "change", "prev_fob", "fob", "prev_kg", "kg"
    )


def request_vs_bronze_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export request computed from the lines against the delivered records, per month and attributes.

    A month counts as its latest run delivered it. Both sides go into one aggregation, so nothing
    is joined on the wide key.
    """
    codes = codes_of_headings(spark, data_dir, X.BEEF_HEADINGS)
    lines = export_lines(
        read_table(spark, data_dir, "trade_lines").join(codes, "coNcm", "left_semi"), [*DETAIL_KEYS, "vlFob", "kgLiquido"]
    ).select(
        F.col("coAno").alias("ano"), F.col("coMes").alias("mes"), *RECORD_KEY[2:], F.lit(False).alias("bronze"),
        F.col("vlFob").cast("double").alias("fob"), F.col("kgLiquido").cast("double").alias("kg"),
    )
    extracts = read_table(spark, data_dir, "export_records")
    dated = extracts.withColumn("ano", lenient_int("coAno")).withColumn("mes", lenient_int("coMes")).filter("ano is not null and mes is not null")
    latest = rows_of_winners(dated, broadcast_if_small(checkpointed(month_winners(dated))))
    records = latest.join(codes, "coNcm", "left_semi").select(*dated.columns).distinct().select(
        *RECORD_KEY, F.lit(True).alias("bronze"), lenient_double("vlFob").alias("fob"), lenient_double("kgLiquido").alias("kg")
    )

    def side(value: str, bronze: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("bronze") == bronze, F.col(value))), F.lit(0.0))

    sums = lines.unionByName(records).groupBy(*RECORD_KEY).agg(
        F.bool_or(~F.col("bronze")).alias("in_lines"), F.bool_or("bronze").alias("in_bronze"),
        side("fob", False).alias("lines_fob"), side("fob", True).alias("bronze_fob"),
        side("kg", False).alias("lines_kg"), side("kg", True).alias("bronze_kg"),
    )
    return sums.select(
        *RECORD_KEY, "in_lines", "in_bronze", "lines_fob", "bronze_fob", (F.col("bronze_fob") - F.col("lines_fob")).alias("diff_fob"),
        "lines_kg", "bronze_kg", (F.col("bronze_kg") - F.col("lines_kg")).alias("diff_kg"),
    )


def _outside(field: str, low: str, high: str) -> Column:
    """Whether a field breaks the filter's inclusive range; a bound that is absent or unreadable is open."""
    lo, hi = (lenient_double(F.col(f"wanted.{bound}")) for bound in (low, high))
    value = lenient_double(field)
    inside = F.coalesce(value >= lo, lo.isNull()) & F.coalesce(value <= hi, hi.isNull())
    return (lo.isNotNull() | hi.isNotNull()) & (value.isNull() | ~inside)


def records_outside_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records that the request did not ask for, one row per condition they fail.

    The member list for product descriptions holds product codes, so it is held against the code.
    """
    responses = read_table(spark, data_dir, "api_responses").withColumn("wanted", F.from_json("request_filter", REQUEST_FILTER))
    records = parsed_records(responses, ("response_id", "wanted")).filter("is_object")
    known = F.create_map(*[x for f in J.RECORD_FIELDS for x in (F.lit(f), F.col("coNcm" if f == "noNcmpt" else f))])
    others = F.from_json("extras_json", "map<string,string>")

    def failed(name: Column, value: Column) -> Column:
        return F.struct(name.alias("condition"), value.alias("value"))

    def member(entry: Column) -> Column:
        name = entry["idInput"]
        return failed(name, F.when(name.isin(*J.RECORD_FIELDS), known[name]).otherwise(others[name]))

    def breaks(entry: Column) -> Column:
        listed = F.coalesce(F.array_contains(entry["item"], member(entry)["value"]), F.lit(False))
        return entry["idInput"].isNotNull() & (F.size(entry["item"]) > 0) & ~listed

    lists = F.coalesce(F.col("wanted.filterArray"), F.array().cast("array<struct<idInput: string, item: array<string>>>"))
    ranges = F.array(
        F.when(_outside("coAno", "yearStart", "yearEnd"), failed(F.lit("year"), F.col("coAno"))),
        F.when(_outside("coMes", "monthStart", "monthEnd"), failed(F.lit("month"), F.col("coMes"))),
    )
    every = F.array_distinct(F.concat(F.array_compact(ranges), F.transform(F.filter(lists, breaks), member)))
    return records.select("response_id", "record_index", F.inline(every))
