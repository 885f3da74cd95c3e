"""Estimated weights: better than the product's median price, and blind to the line's own weight."""

import pytest
from pyspark.sql import functions as F

from starlayer.plans import weights
from starlayer.plans.lines import exports_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_beats_median_price(spark, scratch, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = weights.missing_weight_estimates(spark, data_dir)
    assert rows.where("not (kg_estimate > 0 and kg_estimate < 1e300)").count() == 0
    assert rows.count() == exports_of(spark, data_dir, "vlFob").count()
    written = f"{scratch}/out/missing_weight_estimates"
    errors = spark.read.parquet(f"{written}/errors").first()
    assert errors["model_error"] < errors["naive_error"]
    lines = spark.read.parquet(f"{written}/lines")
    assert lines.where("not kg > 0 or is_estimated != (kgLiquido is null or kgLiquido <= 0)").count() == 0


def test_own_weight_has_no_say(spark, sf0001):
    lines = exports_of(spark, sf0001, "coAno", "coMes", "coNcm", "vlFob", "kgLiquido").where("kgLiquido > 0")
    chosen = lines.agg(F.max("line_id")).first()[0]
    changed = lines.withColumn("kgLiquido", F.when(F.col("line_id") == chosen, F.lit(10**9)).otherwise(F.col("kgLiquido")))
    one, other = (weights.estimate_weights(x).where(F.col("line_id") == chosen).first()["kg_estimate"] for x in (lines, changed))
    assert one == pytest.approx(other, rel=1e-9)
