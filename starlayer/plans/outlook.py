"""What recent and coming months will total: completion of late registrations, and forecasts that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.functions.calendar import MICROS_PER_DAY, index_month, index_year, month_index
from starlayer.plans.lines import export_span, exports_of
from starlayer.plans.models import months_ahead

LEVELS = (("total", 0), ("chapter", 2), ("heading", 4), ("code", None))  # characters of the product code


def recent_month_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's export value known at the end of the latest month, and what it will be once late lines are in.

    Lines are counted by shipment month and by how many months later they were registered. The growth from one
    age to the next over all months old enough to show it is what younger months still have ahead of them.
    """
    shipped = month_index(F.col("coAno"), F.col("coMes"))
    lo, hi = export_span(spark, data_dir, shipped)
    day = F.date_from_unix_date(F.floor(F.unix_micros("registered_at") / MICROS_PER_DAY).cast("int"))
    age = F.greatest(month_index(F.year(day), F.month(day)) - F.col("m"), F.lit(0))
    lines = exports_of(spark, data_dir, "coAno", "coMes", "vlFob", "registered_at").withColumn("m", shipped)
    totals = checkpointed(lines.groupBy("m", age.alias("age")).agg(F.sum("vlFob").alias("fob")))
    # From here on there is one row per month and age: a calendar's worth.
    months = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("m"))
    grid = months.select("m", F.explode(F.sequence(F.lit(0), hi - F.col("m"))).alias("age"))
    so_far = Window.partitionBy("m").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(totals, ["m", "age"], "left").fillna(0, ["fob"])
    known = filled.select("m", "age", F.sum("fob").over(so_far).alias("c"), F.lead("age").over(Window.partitionBy("m").orderBy("age")).alias("later"))
    known = known.withColumn("next", F.lead("c").over(Window.partitionBy("m").orderBy("age")))
    growth = known.where("later is not null").groupBy("age").agg((F.sum("next") / F.nullif(F.sum("c"), F.lit(0))).alias("f"))
    ahead = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    factors = growth.select("age", F.product(F.coalesce("f", F.lit(1.0))).over(ahead).alias("factor"))
    now = known.where("later is null").join(factors, "age", "left").join(totals.groupBy("m").agg(F.sum("fob").alias("final")), "m", "left")
    factor = F.coalesce("factor", F.lit(1.0))
    return now.select(
        index_year(F.col("m")).alias("coAno"), index_month(F.col("m")).alias("coMes"), F.col("c").alias("known_fob"),
        factor.alias("completion_factor"), (F.col("c") * factor).alias("estimated_fob"), F.coalesce("final", F.lit(0)).alias("final_fob"),
    )


def reconcile(base: DataFrame, period: str, value: str) -> DataFrame:
    """Change ``value`` as little as possible, by least squares over all nodes, so that parents equal their children's sum.

    ``base`` has ``level`` (0 for the root), ``node`` and ``parent``, with one row per node and ``period``. Going up, a
    node learns what its subtree would best total and how easily that gives way; going down, each parent's
    difference is shared out by how easily its children give way. Adds ``reconciled``.
    """
    deepest = base.agg(F.max("level")).first()[0] or 0
    at = lambda i: base.where(F.col("level") == i)
    up = [at(deepest).withColumns({"best": F.col(value), "give": F.lit(1.0), "below": F.lit(None).cast("double"), "room": F.lit(None).cast("double")})]
    for i in range(deepest - 1, -1, -1):
        sums = up[0].groupBy(F.col("parent").alias("node"), period).agg(F.sum("best").alias("below"), F.sum("give").alias("room"))
        share = F.col("room") + 1
        up.insert(0, checkpointed(at(i).join(sums, ["node", period]).withColumns(
            {"best": (F.col(value) * F.col("room") + F.col("below")) / share, "give": F.col("room") / share}
        ).select(*up[0].columns)))
    down = [up[0].withColumn("reconciled", F.col("best"))]
    for level in up[1:]:
        gap = ((F.col("reconciled") - F.col("below")) / F.col("room")).alias("gap")
        above = down[-1].select(F.col("node").alias("parent"), period, gap)
        down.append(level.join(above, ["parent", period]).withColumn("reconciled", F.col("best") + F.col("give") * F.col("gap")).drop("gap"))
    out = down[0]
    for level in down[1:]:
        out = out.unionByName(level)
    return out.select(*base.columns, "reconciled")


def coherent_export_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next twelve months of export value for every code, heading, chapter and the total, forecast each and made to add up."""
    month = month_index(F.col("coAno"), F.col("coMes"))
    lo, hi = export_span(spark, data_dir, month)
    codes = exports_of(spark, data_dir, "coAno", "coMes", "coNcm", "vlFob").groupBy("coNcm", month.alias("_m")).agg(F.sum("vlFob").alias("fob"))
    name = lambda length: F.col("coNcm") if length is None else F.substring("coNcm", 1, length)
    nodes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("level"), name(length).alias("node"), name(LEVELS[max(i - 1, 0)][1]).alias("parent"))
        for i, (_, length) in enumerate(LEVELS)
    ]))
    keys = ["level", "node", "parent"]
    monthly = codes.select("_m", "fob", nodes.alias("n")).select("n.*", "_m", "fob").groupBy(*keys, "_m").agg(F.sum("fob").cast("double").alias("y"))
    base = checkpointed(months_ahead(monthly, keys, lo, hi, 12).select(*keys, "_m", F.col("forecast_fob").alias("base_fob")))
    level = F.element_at(F.array(*[F.lit(n) for n, _ in LEVELS]), F.col("level") + 1)
    return reconcile(base, "_m", "base_fob").select(
        level.alias("level"), "node", index_year(F.col("_m")).alias("coAno"), index_month(F.col("_m")).alias("coMes"),
        "base_fob", F.col("reconciled").alias("forecast_fob"),
    )
