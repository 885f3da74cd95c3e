"""Network, similarity, segmentation, forecasting and anomaly models over the export lines.

All of them start from the same export lines as the reports (flow 1, each line id once) and
pre-aggregate before modelling, so a model sees one row per entity (and month), not per line.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed, job_root
from starlayer.functions.calendar import index_month, index_year, month_index
from starlayer.operators.graph import weighted_pagerank
from starlayer.operators.joins import join_on
from starlayer.operators.similarity import all_pairs_cosine
from starlayer.operators.sinks import write_layer
from starlayer.operators.stats import line_fit
from starlayer.plans.lines import export_span, exports_of, heading, unit_value
from starlayer.sources.tables import read_layer

SERIES = ["heading", "noPaispt"]
log = logging.getLogger(__name__)


def route_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of states and destinations in the export network weighted by value."""
    edges = (
        exports_of(spark, data_dir, "noUf", "noPaispt", "vlFob")
        .filter(F.col("noUf").isNotNull() & F.col("noPaispt").isNotNull())
        .groupBy("noUf", "noPaispt")
        .agg(F.sum("vlFob").cast("double").alias("w"))
        .filter(F.col("w") > 0)
        .select(
            F.struct(F.lit("state").alias("node_type"), F.col("noUf").alias("node")).alias("src"),
            F.struct(F.lit("country").alias("node_type"), F.col("noPaispt").alias("node")).alias("dst"),
            "w",
        )
    )
    ranks = weighted_pagerank(edges)
    return ranks.select(F.col("node.node_type").alias("node_type"), F.col("node.node").alias("node"), "rank")


def product_mix_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every pair of destinations' export value by product code."""
    vectors = (
        exports_of(spark, data_dir, "noPaispt", "coNcm", "vlFob")
        .filter(F.col("noPaispt").isNotNull())
        .groupBy(F.col("noPaispt").alias("item"), F.col("coNcm").alias("dim"))
        .agg(F.sum("vlFob").cast("double").alias("v"))
    )
    pairs = all_pairs_cosine(vectors)
    return pairs.select(
        F.col("item_a").alias("country_a"), F.col("item_b").alias("country_b"), "cosine",
        F.col("n_shared").alias("n_shared_codes"),
    )


def destination_profile_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Segment destinations by product mix (value share per heading) and seasonality (share per month).

    Features are shares, so large and small markets with the same profile fall together; k-means
    runs on standardised features. Output: one row per destination with its cluster, total value
    and distance to its cluster centre.
    """
    exports = exports_of(spark, data_dir, "noPaispt", "coNcm", "coMes", "vlFob").filter(F.col("noPaispt").isNotNull())
    # Everything below derives from these few totals, so the lines are read once.
    cells = checkpointed(exports.groupBy("noPaispt", heading().alias("heading"), "coMes").agg(F.sum("vlFob").alias("fob")))
    total = F.sum("fob").over(Window.partitionBy("noPaispt"))

    def shares(column: str) -> GroupedData:
        sums = cells.groupBy("noPaispt", column).agg(F.sum("fob").cast("double").alias("fob"))
        return sums.withColumn("share", F.when(total != 0, F.col("fob") / total).otherwise(0.0)).groupBy("noPaispt")

    mix = shares("heading").pivot("heading").agg(F.first("share"))
    season = shares("coMes").pivot("coMes", list(range(1, 13))).agg(F.first("share"))
    season = season.select("noPaispt", *[F.col(str(m)).alias(f"month_{m:02d}") for m in range(1, 13)])
    totals = cells.groupBy("noPaispt").agg(F.sum("fob").alias("total_fob"))
    features = checkpointed(mix.join(season, "noPaispt").join(totals, "noPaispt").fillna(0.0))
    feature_cols = [c for c in features.columns if c not in ("noPaispt", "total_fob")]
    n = features.count()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(features)
    scored = model.transform(features)
    # k centres of a few dozen numbers each: a literal the JVM indexes by cluster, no Python per row.
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.stages[-1].clusterCenters()])
    squares = F.zip_with(vector_to_array("features"), centers[F.col("cluster")], lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
    return scored.select(
        "noPaispt", F.col("cluster").cast("int").alias("cluster"), "total_fob", distance.alias("distance"),
    )


def months_ahead(monthly: DataFrame, keys: list[str], lo: Column, hi: Column, horizon: int) -> DataFrame:
    """Forecast ``horizon`` months after month ``hi`` from monthly values ``y`` of months ``lo`` to ``hi``.

    Per series (``keys``), with missing months as zero: a multiplicative calendar-month
    profile, a deseasonalised level (mean of the last twelve months) and a deseasonalised linear
    trend. The forecast is ``max(0, level + trend * (h + 5.5)) * profile(month)``, h months ahead.
    """
    series = monthly.select(*keys).distinct()
    # One row per series and month of the period: bounded by the calendar, not by the lines.
    grid = series.select("*", F.explode(F.sequence(lo, hi)).alias("_m"))
    filled = join_on(grid, monthly, [*keys, "_m"], "left").fillna(0.0, ["y"]).withColumn(
        "cal", index_month(F.col("_m"))
    )
    overall = F.avg("y").over(Window.partitionBy(*keys))
    month_mean = F.avg("y").over(Window.partitionBy(*keys, "cal"))
    prof = filled.withColumn("profile", F.when(overall > 0, month_mean / overall).otherwise(F.lit(1.0)))
    deseason = prof.withColumn("d", F.when(F.col("profile") > 0, F.col("y") / F.col("profile")).otherwise(F.col("y")))
    fit = line_fit(deseason.withColumn("t", F.col("_m").cast("double")), keys, "t", "d").select(
        *keys, F.coalesce("slope", F.lit(0.0)).alias("trend")
    )
    level = deseason.filter(F.col("_m") > hi - 12).groupBy(*keys).agg(F.avg("d").alias("_level"))
    profiles = prof.select(*keys, "cal", "profile").distinct()
    ahead = join_on(level, fit, keys).select(*keys, "_level", "trend", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("_m", hi + F.col("h")).withColumn("cal", index_month(F.col("_m")))
    out = join_on(ahead, profiles, [*keys, "cal"], "left")
    forecast = F.greatest(F.lit(0.0), F.col("_level") + F.col("trend") * (F.col("h") + 5.5)) * F.coalesce("profile", F.lit(1.0))
    return out.select(*keys, "_m", "h", forecast.alias("forecast_fob"))


def _monthly_value(exports: DataFrame) -> DataFrame:
    month = month_index(F.col("coAno"), F.col("coMes"))
    return exports.groupBy(heading().alias("heading"), "noPaispt", month.alias("_m")).agg(F.sum("vlFob").alias("fob"))


def monthly_export_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months of export value per heading and destination, by profile, level and trend."""
    monthly = _monthly_value(exports_of(spark, data_dir, "coAno", "coMes", "coNcm", "noPaispt", "vlFob"))
    lo, hi = export_span(spark, data_dir, month_index(F.col("coAno"), F.col("coMes")))
    ahead = months_ahead(monthly.select(*SERIES, "_m", F.col("fob").cast("double").alias("y")), SERIES, lo, hi, horizon)
    return ahead.select(
        "heading", "noPaispt", index_year(F.col("_m")).alias("year"), index_month(F.col("_m")).alias("month"),
        F.col("h").cast("int").alias("horizon"), "forecast_fob",
    )


def export_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest twelve months forecast from the months before them, beside what happened.

    The value of the same month a year earlier stands beside it as the naive forecast. The total
    absolute error of both is written as a table of its own and logged.
    """
    exports = exports_of(spark, data_dir, "coAno", "coMes", "coNcm", "noPaispt", "vlFob").filter(F.col("noPaispt").isNotNull())
    monthly = checkpointed(_monthly_value(exports))
    lo, last = export_span(spark, data_dir, month_index(F.col("coAno"), F.col("coMes")))
    known = monthly.filter(F.col("_m") <= last - 12).select("heading", "noPaispt", "_m", F.col("fob").cast("double").alias("y"))
    ahead = months_ahead(known, SERIES, lo, last - 12, 12)
    keys = ["heading", "noPaispt", "_m"]
    year_ago = monthly.select("heading", "noPaispt", (F.col("_m") + 12).alias("_m"), F.col("fob").alias("naive_fob"))
    beside = join_on(join_on(ahead, monthly.withColumnRenamed("fob", "actual_fob"), keys, "left"), year_ago, keys, "left")
    tested = beside.fillna(0, ["actual_fob", "naive_fob"]).select(
        "heading", "noPaispt", index_year(F.col("_m")).alias("coAno"), index_month(F.col("_m")).alias("coMes"),
        "actual_fob", "naive_fob", "forecast_fob",
    )
    root = job_root(spark, "export_forecast_backtest")
    tested = read_layer(spark, write_layer(tested, f"{root}/months"))
    errors = tested.agg(*[
        F.sum(F.abs(F.col(f"{kind}_fob") - F.col("actual_fob")).cast("double")).alias(f"{kind}_error") for kind in ("forecast", "naive")
    ])
    log.info("total absolute error: %s", read_layer(spark, write_layer(errors, f"{root}/errors")).first().asDict())
    return tested


def unit_value_anomaly_model(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Score every export line's price per kilogram against a trained model.

    A linear model of log price per kilogram on product code, destination, transport mode and
    calendar month (one-hot) is fitted on all priced lines; a line's score is its residual in
    units of the residual standard deviation, and lines beyond ``threshold`` are flagged.
    Lines without a positive weight and value get no price and no score.
    """
    lines = exports_of(spark, data_dir, "coNcm", "noPaispt", "noVia", "coMes", "vlFob", "kgLiquido")
    has_price = (F.col("kgLiquido") > 0) & (F.col("vlFob") > 0)
    # Fitting passes over the rows several times: keep the de-duplicated, narrow lines.
    exports = checkpointed(lines.select(
        "line_id", "coNcm", "noPaispt", "noVia", F.col("coMes").cast("string").alias("coMes"),
        unit_value().alias("unit_value"), F.when(has_price, F.log(unit_value())).alias("label"),
    ))
    cats = ["coNcm", "noPaispt", "noVia", "coMes"]
    indexed, encoded = [f"{c}_i" for c in cats], [f"{c}_v" for c in cats]
    model = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ]).fit(exports.filter(F.col("label").isNotNull()))
    scored = model.transform(exports)
    resid = F.col("label") - F.col("prediction")
    sd = scored.filter(F.col("label").isNotNull()).agg(F.stddev_pop(resid)).scalar()
    z = F.when(F.col("label").isNotNull() & (sd > 0), resid / sd)
    return scored.select(
        "line_id", "coNcm", "noPaispt", "noVia", F.col("coMes").cast("int").alias("coMes"), "unit_value",
        F.when(F.col("label").isNotNull(), F.exp("prediction")).alias("expected_unit_value"),
        z.alias("z_score"), (F.abs(z) > threshold).alias("is_anomaly"),
    )
