"""Service responses to bronze: validate each fetch, choose each request's fetch, flatten records.

A response counts when its HTTP status is 2xx and its body is one complete JSON object holding an
array at ``data.list``. Of the counting responses of a request, the latest (``fetched_at``, then
``response_id``) is chosen. Validation and the choice only move small per-response rows; the
bodies themselves are parsed where they are read, and only the chosen ones are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions import json_body as J
from starlayer.operators.joins import broadcast_if_small

NO_RESPONSE = "no_response"
HTTP_STATUS = "http_status"
ACCEPTED_REASONS = (J.OK, J.EMPTY_LIST)


def status_ok(status: Column) -> Column:
    return status.between(200, 299)


def reason_column(status: Column, outcome_reason: Column) -> Column:
    """The first failing check: no response, HTTP status, then what the body outcome says."""
    return (
        F.when(status.isNull(), F.lit(NO_RESPONSE))
        .when(~status_ok(status), F.lit(HTTP_STATUS))
        .otherwise(outcome_reason)
    )


def spread(df: DataFrame) -> DataFrame:
    """Give the Python parse at least one task per core when the input arrives in few partitions.

    Large inputs already come in many splits and are left alone (no shuffle); a handful of big
    response files would otherwise be parsed by a handful of tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def classify_responses(responses: DataFrame) -> DataFrame:
    """Per response: ``reason``, ``record_count`` (length of data.list when an array) and ``accepted``.

    All input columns except the body are kept.
    """
    keep = [c for c in responses.columns if c != "body"]
    outcome = spread(responses).select(*keep, J.body_outcome("body").alias("_o"))
    return outcome.select(
        *keep,
        reason_column(F.col("http_status"), F.col("_o.reason")).alias("reason"),
        F.col("_o.record_count").alias("record_count"),
    ).withColumn("accepted", F.col("reason").isin(*ACCEPTED_REASONS))


def latest_flag(classified: DataFrame, per: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Add ``is_latest``: the accepted response with the latest fetch of each request, or of each ``per``."""
    w = Window.partitionBy(*per).orderBy(
        F.col("accepted").desc(), F.col("fetched_at").desc(), F.col("response_id").desc()
    )
    return classified.withColumn("is_latest", F.col("accepted") & (F.row_number().over(w) == 1))


def parsed_records(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per element of ``data.list`` of every parsable body, whatever the HTTP status."""
    parsed = spread(responses).select(*keep, J.parse_body("body").alias("_p")).filter(F.col("_p.records").isNotNull())
    return parsed.select(*keep, F.inline("_p.records"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every response with its outcome and its parsed records, from one parse of each body.

    Columns: the input columns except the body, ``reason``, ``record_count``, ``accepted`` and
    ``records`` (array of flat records, NULL unless data.list is an array).
    """
    keep = [c for c in responses.columns if c != "body"]
    parsed = spread(responses).select(*keep, J.parse_body("body").alias("_p"))
    return parsed.select(
        *keep,
        reason_column(F.col("http_status"), F.col("_p.reason")).alias("reason"),
        F.col("_p.record_count").alias("record_count"),
        F.col("_p.records").alias("records"),
    ).withColumn("accepted", F.col("reason").isin(*ACCEPTED_REASONS))


def record_fields(records: DataFrame) -> DataFrame:
    """The eleven export fields of flattened records, identified by response and position."""
    return records.select("response_id", "record_index", *J.RECORD_FIELDS)


def chosen_records(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records of the chosen fetches only; other bodies are never exploded."""
    picked = responses.join(broadcast_if_small(chosen.select("response_id")), "response_id", "left_semi")
    return parsed_records(picked)


def records_summary(records: DataFrame) -> tuple[int, list[str]]:
    """Record count and the distinct dotted paths of extra fields (each becomes a column)."""
    paths = records.select(F.explode(F.map_keys(F.from_json("extras_json", "map<string,string>"))).alias("path")).distinct()
    return records.count(), sorted(r["path"] for r in paths.collect())


def extra_column_names(paths: list[str]) -> dict[str, str]:
    """A column name for each dotted path of an extra field.

    Column names are compared ignoring case. A path that equals a bronze column or an earlier path
    (in code-point order) in that way gets ``#2`` appended, or the next free number: ``VLFOB#2``.
    """
    taken = {c.lower() for c in ("response_id", "record_index", *J.RECORD_FIELDS)}
    names = {}
    for path in sorted(paths):
        name, number = path, 1
        while name.lower() in taken or not name:
            number += 1
            name = f"{path}#{number}"
        taken.add(name.lower())
        names[path] = name
    return names


def with_extra_columns(records: DataFrame, paths: list[str]) -> DataFrame:
    """Spread the extra fields into one text column per dotted path (see :func:`extra_column_names`)."""
    extras = F.from_json("extras_json", "map<string,string>")
    names = extra_column_names(paths)
    return records.select(
        "response_id", "record_index", *J.RECORD_FIELDS, *[extras[p].alias(name) for p, name in names.items()]
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Per response, field and kind ('extra' or 'missing'): how many object records show it."""

    def entries(fields: str, kind: str) -> Column:
        return F.transform(fields, lambda field: F.struct(field.alias("field"), F.lit(kind).alias("kind")))

    # Both kinds from one pass: a union would parse every body once for each.
    drift = F.concat(entries("extra_fields", "extra"), entries("missing_fields", "missing"))
    return (
        records.filter(F.col("is_object"))
        .select("response_id", F.inline(drift))
        .groupBy("response_id", "field", "kind")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def shape(df: DataFrame) -> DataFrame:
    """Row and column count of a table as one row ``(n_rows, n_cols)``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(df.columns)).cast("int"))
