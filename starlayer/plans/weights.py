"""Net weights for export lines delivered without one, so that totals and prices per kilogram cover every line."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed, job_root
from starlayer.operators.joins import broadcast_if_small, join_on
from starlayer.operators.sinks import write_layer
from starlayer.operators.stats import exact_quantiles, quantile_column
from starlayer.plans.lines import exports_of, heading, unit_value
from starlayer.sources.tables import read_layer

FOLDS = 5
PASSES = 3
CLOSE = 0.1  # log errors below this weigh alike
ATTRIBUTES = ["coNcm", "heading"]
log = logging.getLogger(__name__)


def estimate_weights(lines: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``lines`` with ``kg_estimate``, always above 0, from their value, product and month.

    The lines are dealt into ``folds`` by their id, and each fold is estimated by a model of the others, so no
    estimate draws on the line's own weight. At least one line of the others must have one.
    """
    valued = F.col("vlFob") > 0
    known = lines.withColumns({
        "heading": heading(), "_log_value": F.when(valued, F.log("vlFob")).otherwise(0.0), "_valued": valued.cast("double"),
        "_time": F.col("coAno") - 2000 + F.col("coMes") / 12,
        "_label": F.when(F.col("kgLiquido") > 0, F.log("kgLiquido")), "_fold": F.pmod(F.xxhash64("line_id"), F.lit(folds)),
    })
    indexed, encoded = [f"_{c}_i" for c in ATTRIBUTES], [f"_{c}_v" for c in ATTRIBUTES]
    features = Pipeline(stages=[
        StringIndexer(inputCols=ATTRIBUTES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=["_log_value", "_valued", "_time", *encoded], outputCol="_features"),
    ]).fit(known).transform(known)
    # Each fit passes over the lines a few times.
    ready = checkpointed(features.select("line_id", "_features", "_label", "_fold"))
    parts = []
    for fold in range(folds):
        others = ready.where((F.col("_fold") != fold) & F.col("_label").isNotNull())
        parts.append(_robust_fit(others).transform(ready.where(F.col("_fold") == fold)))
    estimates = reduce(DataFrame.unionByName, parts).select("line_id", F.exp("_log_kg").alias("kg_estimate"))
    return lines.join(estimates, "line_id")


def _robust_fit(lines: DataFrame) -> LinearRegressionModel:
    """A linear model of ``_label`` that weighs a line less the further it lay off in the pass before.

    That brings the fit close to the smallest absolute error: weights in the wrong unit hardly move it. The
    penalty is worth about one line, so a product with few lines stays near its heading.
    """
    fit = LinearRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_log_kg", weightCol="_weight",
        regParam=1 / max(lines.count(), 1), standardization=False,
    ).fit
    model = fit(lines.withColumn("_weight", F.lit(1.0)))
    for _ in range(PASSES - 1):
        off = F.greatest(F.abs(F.col("_label") - F.col("_log_kg")), F.lit(CLOSE))
        model = fit(model.transform(lines).withColumn("_weight", CLOSE / off).drop("_log_kg"))
    return model


def estimate_errors(estimated: DataFrame) -> DataFrame:
    """Mean absolute log error of the estimates, and of value over the product's median price, where a weight is known."""
    known = estimated.where((F.col("vlFob") > 0) & (F.col("kgLiquido") > 0)).withColumn("price", unit_value())
    medians = exact_quantiles(known, ["coNcm"], "price", [0.5]).select("coNcm", F.col(quantile_column(0.5)).alias("median"))

    def error(estimate: Column) -> Column:
        return F.avg(F.abs(F.log(estimate / F.col("kgLiquido"))))

    both = join_on(known, broadcast_if_small(medians), ["coNcm"])
    return both.agg(error(F.col("kg_estimate")).alias("model_error"), error(F.col("vlFob") / F.col("median")).alias("naive_error"))


def missing_weight_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated weight of every export line beside the delivered one.

    Writes the lines with missing weights filled in and marked (``lines``), and the error of the model beside
    that of the product's median price (``errors``).
    """
    root = job_root(spark, "missing_weight_estimates")
    estimated = estimate_weights(exports_of(spark, data_dir, "coAno", "coMes", "coNcm", "noPaispt", "vlFob", "kgLiquido"))
    missing = ~F.coalesce(F.col("kgLiquido") > 0, F.lit(False))
    filled = F.when(missing, F.col("kg_estimate")).otherwise(F.col("kgLiquido"))
    lines = read_layer(spark, write_layer(estimated.withColumns({"kg": filled, "is_estimated": missing}), f"{root}/lines"))
    errors = read_layer(spark, write_layer(estimate_errors(lines), f"{root}/errors"))
    log.info("mean absolute log error: %s", errors.first().asDict())
    return lines.select("line_id", "kgLiquido", "kg_estimate")
