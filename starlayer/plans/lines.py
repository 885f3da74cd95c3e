"""Reports over declaration lines: totals, rankings, shares, growth, calendars and quantiles.

Every report starts from the export lines -- flow 1, each ``line_id`` once (repeats are exact
copies) -- and compares text exactly as stored, a NULL attribute forming a group of its own.
Totals are pre-aggregated before any window or join, so windows only ever see one row per group
and period, never the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.functions.calendar import index_month, index_year, month_index
from starlayer.operators.joins import broadcast_if_small, join_on
from starlayer.operators.sampling import stratified_sample
from starlayer.operators.selection import export_lines, filter_flow, totals, unique_lines
from starlayer.operators.stats import exact_quantiles, line_fit, quantile_column
from starlayer.sources.tables import read_table


def _trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_lines")


def export_span(spark: SparkSession, data_dir: str, column: F.Column | str) -> tuple[F.Column, F.Column]:
    """(min, max) of a column over export lines, as scalar subqueries.

    Repeats cannot change a minimum or maximum, so the raw scan is used: no de-duplication.
    """
    value = F.col(column) if isinstance(column, str) else column
    raw = _trade_lines(spark, data_dir).filter(F.col("flow") == 1).select(value.alias("_v"))
    return raw.agg(F.min("_v")).scalar(), raw.agg(F.max("_v")).scalar()


def exports_of(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Export lines (flow 1), one row per line id, with ``line_id`` and the given columns."""
    return export_lines(_trade_lines(spark, data_dir), list(columns))


def heading(col: str = "coNcm"):
    """A product heading: the first four characters of the product code."""
    return F.substring(F.col(col), 1, 4)


def unit_value() -> F.Column:
    """Price per kilogram; NULL unless the line has a positive weight."""
    return F.when(F.col("kgLiquido") > 0, F.col("vlFob").cast("double") / F.col("kgLiquido").cast("double"))


def raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with their repeats, for results that a repeat cannot change: no de-duplication."""
    return filter_flow(_trade_lines(spark, data_dir), 1)


# ---------------------------------------------------------------- plain totals


def exports_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total exports by state of origin and year."""
    return totals(exports_of(spark, data_dir, "coAno", "noUf", "vlFob", "kgLiquido"), ["coAno", "noUf"])


def exports_by_bloc_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total exports by economic bloc and month; countries without a bloc form the NULL group."""
    return totals(exports_of(spark, data_dir, "coAno", "coMes", "noBlocopt", "vlFob", "kgLiquido"), ["coAno", "coMes", "noBlocopt"])


def unit_value_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted average price per kilogram of each product and month (lines with weight > 0)."""
    t = totals(exports_of(spark, data_dir, "coNcm", "coAno", "coMes", "vlFob", "kgLiquido").filter(F.col("kgLiquido") > 0), ["coNcm", "coAno", "coMes"])
    return t.select(
        "coNcm", "coAno", "coMes", "total_fob", "total_kg",
        (F.col("total_fob").cast("double") / F.col("total_kg").cast("double")).alias("unit_value"),
        "n_lines",
    )


def trade_balance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports, imports and their balance per partner country and year."""
    lines = unique_lines(_trade_lines(spark, data_dir).filter(F.col("flow").isin(1, 2)), ["flow", "coAno", "noPaispt", "vlFob"])
    t = lines.groupBy("coAno", "noPaispt").agg(
        F.coalesce(F.sum(F.when(F.col("flow") == 1, F.col("vlFob"))), F.lit(0)).alias("export_fob"),
        F.coalesce(F.sum(F.when(F.col("flow") == 2, F.col("vlFob"))), F.lit(0)).alias("import_fob"),
    )
    return t.withColumn("balance", F.col("export_fob") - F.col("import_fob"))


def mode_mix_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exported weight by transport mode at each customs office of exit."""
    t = exports_of(spark, data_dir, "noUrf", "noVia", "kgLiquido").groupBy("noUrf", "noVia").agg(
        F.coalesce(F.sum("kgLiquido"), F.lit(0)).alias("total_kg"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    office = F.sum("total_kg").over(Window.partitionBy("noUrf"))
    return t.select(
        "noUrf", "noVia", "total_kg", office.alias("office_kg"),
        F.when(office != 0, F.col("total_kg") / office.cast("double")).alias("share_kg"),
        "n_lines",
    )


def country_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each destination's share of the year's export value (the NULL country included)."""
    t = exports_of(spark, data_dir, "coAno", "noPaispt", "vlFob").groupBy("coAno", "noPaispt").agg(F.sum("vlFob").alias("total_fob"))
    year = F.sum("total_fob").over(Window.partitionBy("coAno"))
    return t.select(
        "coAno", "noPaispt", "total_fob", year.alias("year_fob"),
        F.when(year != 0, F.col("total_fob") / year.cast("double")).alias("share"),
    )


# ---------------------------------------------------------------- rankings


def top_destinations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest destinations by export value in each year, ties at the boundary kept."""
    t = (
        exports_of(spark, data_dir, "coAno", "noPaispt", "vlFob")
        .filter(F.col("noPaispt").isNotNull())
        .groupBy("coAno", "noPaispt")
        .agg(F.sum("vlFob").alias("total_fob"))
    )
    r = F.rank().over(Window.partitionBy("coAno").orderBy(F.col("total_fob").desc()))
    return t.withColumn("rank", r.cast("int")).filter(F.col("rank") <= 10)


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest product codes by export value from each state, ties kept."""
    t = (
        exports_of(spark, data_dir, "noUf", "coNcm", "vlFob")
        .filter(F.col("noUf").isNotNull())
        .groupBy("noUf", "coNcm")
        .agg(F.sum("vlFob").alias("total_fob"))
    )
    r = F.rank().over(Window.partitionBy("noUf").orderBy(F.col("total_fob").desc()))
    return t.withColumn("rank", r.cast("int")).filter(F.col("rank") <= 5)


def destination_concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl-Hirschman index of each heading's destinations per year."""
    per_country = (
        exports_of(spark, data_dir, "coNcm", "coAno", "noPaispt", "vlFob")
        .groupBy(heading().alias("heading"), "coAno", "noPaispt")
        .agg(F.sum("vlFob").alias("s"))
    )
    g = per_country.groupBy("heading", "coAno").agg(
        F.sum("s").alias("total_fob"),
        F.count(F.lit(1)).alias("n_countries"),
        F.sum(F.col("s").cast("double") * F.col("s").cast("double")).alias("_ss"),
    )
    return g.select(
        "heading", "coAno", "total_fob", "n_countries",
        F.when(F.col("total_fob") != 0, F.col("_ss") / F.pow(F.col("total_fob").cast("double"), 2)).alias("hhi"),
    )


# ---------------------------------------------------------------- calendars


def _monthly(df: DataFrame, keys: list[str], name: str = "total_fob") -> DataFrame:
    return df.groupBy(*keys, "coAno", "coMes").agg(F.sum("vlFob").alias(name)).withColumn(
        "_m", month_index(F.col("coAno"), F.col("coMes"))
    )


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each destination's export value against the previous calendar month."""
    m = _monthly(exports_of(spark, data_dir, "noPaispt", "coAno", "coMes", "vlFob"), ["noPaispt"])
    prev = F.sum("total_fob").over(Window.partitionBy("noPaispt").orderBy("_m").rangeBetween(-1, -1))
    return m.select(
        "noPaispt", "coAno", "coMes", "total_fob", prev.alias("prev_fob"),
    ).withColumn(
        "growth",
        F.when(F.col("prev_fob") != 0, F.col("total_fob") / F.col("prev_fob").cast("double") - 1),
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each destination's monthly value against the same month a year earlier."""
    m = _monthly(exports_of(spark, data_dir, "noPaispt", "coAno", "coMes", "vlFob"), ["noPaispt"])
    prev = F.sum("total_fob").over(Window.partitionBy("noPaispt").orderBy("_m").rangeBetween(-12, -12))
    return m.select(
        "noPaispt", "coAno", "coMes", "total_fob", prev.alias("prev_year_fob"),
    ).withColumn(
        "growth",
        F.when(F.col("prev_year_fob") != 0, F.col("total_fob") / F.col("prev_year_fob").cast("double") - 1),
    )


def cumulative_ytd_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date export value per destination, month by month."""
    m = _monthly(exports_of(spark, data_dir, "noPaispt", "coAno", "coMes", "vlFob"), ["noPaispt"], "month_fob")
    w = Window.partitionBy("noPaispt", "coAno").orderBy("coMes").rangeBetween(Window.unboundedPreceding, 0)
    return m.select("noPaispt", "coAno", "coMes", "month_fob", F.sum("month_fob").over(w).alias("ytd_fob"))


def rolling_12m_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month export value per product code, across year boundaries."""
    m = _monthly(exports_of(spark, data_dir, "coNcm", "coAno", "coMes", "vlFob"), ["coNcm"], "month_fob")
    w = Window.partitionBy("coNcm").orderBy("_m").rangeBetween(-11, 0)
    return m.select("coNcm", "coAno", "coMes", "month_fob", F.sum("month_fob").over(w).alias("rolling_fob"))


def pivot_months_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per destination and year with the value of each month in its own column."""
    months = [
        F.sum(F.when(F.col("coMes") == m, F.col("vlFob"))).alias(f"m{m:02d}") for m in range(1, 13)
    ]
    return exports_of(spark, data_dir, "noPaispt", "coAno", "coMes", "vlFob").groupBy("noPaispt", "coAno").agg(*months, F.sum("vlFob").alias("year_fob"))


def new_and_lost_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations gained ('new') or lost ('lost') from one year to the next."""
    exports = exports_of(spark, data_dir, "coAno", "noPaispt", "vlFob")
    lo, hi = export_span(spark, data_dir, "coAno")
    yearly = exports.filter(F.col("noPaispt").isNotNull()).groupBy("noPaispt", "coAno").agg(
        F.sum("vlFob").alias("fob")
    )
    cur = yearly.select("noPaispt", F.col("coAno").alias("y"), F.col("fob").alias("curr_fob"))
    prev = yearly.select("noPaispt", (F.col("coAno") + 1).alias("y"), F.col("fob").alias("prev_fob"))
    both = cur.join(prev, ["noPaispt", "y"], "full_outer").filter((F.col("y") > lo) & (F.col("y") <= hi))
    status = F.when(F.col("prev_fob").isNull(), F.lit("new")).when(F.col("curr_fob").isNull(), F.lit("lost"))
    return both.select(
        F.col("y").cast("int").alias("coAno"), "noPaispt", status.alias("status"),
        F.coalesce("prev_fob", F.lit(0)).alias("prev_fob"),
        F.coalesce("curr_fob", F.lit(0)).alias("curr_fob"),
    ).filter(F.col("status").isNotNull())


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each calendar month's value compares with the average month, per heading."""
    exports = exports_of(spark, data_dir, "coNcm", "coAno", "coMes", "vlFob")
    # Months of the period, from the raw scan (repeats cannot move the first or last month).
    raw = _trade_lines(spark, data_dir).filter(F.col("flow") == 1).select(month_index(F.col("coAno"), F.col("coMes")).alias("_m"))
    span = raw.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    # Years of the period holding each calendar month, and the period length: a dozen numbers.
    cal = span.select(F.explode(F.sequence("lo", "hi")).alias("_m")).select(index_month(F.col("_m")).alias("coMes"))
    per_month = cal.groupBy("coMes").agg(F.count(F.lit(1)).alias("n_years"))
    n_months = span.select((F.col("hi") - F.col("lo") + 1).alias("n_months")).scalar()
    by_month = exports.groupBy(heading().alias("heading"), "coMes").agg(F.sum("vlFob").alias("s"))
    per_heading = by_month.groupBy("heading").agg(
        F.map_from_entries(F.collect_list(F.struct("coMes", "s"))).alias("by_month"), F.sum("s").alias("total")
    )
    grid = per_heading.select("heading", "by_month", "total", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("coMes"))
    # At most twelve calendar months: a bounded side to broadcast.
    g = grid.join(F.broadcast(per_month), "coMes", "left")
    month_mean = F.coalesce(F.col("by_month")[F.col("coMes")], F.lit(0)).cast("double") / F.col("n_years")
    overall = F.col("total").cast("double") / n_months
    return g.select(
        "heading", F.col("coMes").cast("int").alias("coMes"),
        F.when((overall != 0) & (F.col("n_years") > 0), month_mean / overall).alias("seasonal_index"),
    )


def export_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive months with exports, per destination (earliest on ties)."""
    active = (
        raw_exports(spark, data_dir)
        .filter(F.col("noPaispt").isNotNull())
        .select("noPaispt", month_index(F.col("coAno"), F.col("coMes")).alias("_m"))
        .distinct()
    )
    island = F.col("_m") - F.row_number().over(Window.partitionBy("noPaispt").orderBy("_m"))
    runs = active.withColumn("_isl", island).groupBy("noPaispt", "_isl").agg(
        F.min("_m").alias("s"), F.max("_m").alias("e"), F.count(F.lit(1)).alias("len")
    )
    best = runs.groupBy("noPaispt").agg(F.max_by(F.struct("len", "s", "e"), F.struct("len", -F.col("s"))).alias("b"))
    return best.select(
        "noPaispt",
        F.col("b.len").cast("int").alias("streak_months"),
        index_year(F.col("b.s")).alias("start_year"), index_month(F.col("b.s")).alias("start_month"),
        index_year(F.col("b.e")).alias("end_year"), index_month(F.col("b.e")).alias("end_month"),
    )


def first_export_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First month each product code went to each destination, and its value that month."""
    monthly = (
        exports_of(spark, data_dir, "noPaispt", "coNcm", "coAno", "coMes", "vlFob")
        .filter(F.col("noPaispt").isNotNull())
        .groupBy("noPaispt", "coNcm", month_index(F.col("coAno"), F.col("coMes")).alias("_m"))
        .agg(F.sum("vlFob").alias("fob"))
    )
    g = monthly.groupBy("noPaispt", "coNcm").agg(
        F.min("_m").alias("_first"), F.min_by("fob", "_m").alias("first_month_fob"), F.count(F.lit(1)).alias("n_months")
    )
    return g.select(
        "noPaispt", "coNcm",
        index_year(F.col("_first")).alias("first_year"), index_month(F.col("_first")).alias("first_month"),
        "first_month_fob", "n_months",
    )


# ---------------------------------------------------------------- hierarchies and cubes


def ncm_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals per chapter (2 digits), heading (4) and full code (8), rolled up from the codes' totals."""
    levels = F.explode(
        F.array(
            F.struct(F.lit("chapter").alias("level"), F.substring("coNcm", 1, 2).alias("prefix")),
            F.struct(F.lit("heading").alias("level"), F.substring("coNcm", 1, 4).alias("prefix")),
            F.struct(F.lit("code").alias("level"), F.col("coNcm").alias("prefix")),
        )
    )
    codes = totals(exports_of(spark, data_dir, "coAno", "coNcm", "vlFob", "kgLiquido"), ["coAno", "coNcm"])
    exploded = codes.select("coAno", "total_fob", "total_kg", levels.alias("_l"))
    return exploded.groupBy("coAno", F.col("_l.level").alias("level"), F.col("_l.prefix").alias("prefix")).agg(
        F.sum("total_fob").alias("total_fob"), F.sum("total_kg").alias("total_kg")
    )


def rollup_bloc_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals rolled up country -> bloc -> year; ``level`` tells subtotals from NULL groups."""
    keys = ["coAno", "noBlocopt", "noPaispt"]
    r = totals(exports_of(spark, data_dir, *keys, "vlFob", "kgLiquido"), keys).rollup(*keys).agg(
        F.sum("total_fob").alias("total_fob"), F.sum("total_kg").alias("total_kg"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return r.filter(F.col("_gid") != 7).select(
        "coAno", level.cast("int").alias("level"), "noBlocopt", "noPaispt", "total_fob", "total_kg"
    )


def cube_via_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of transport mode and state, subtotals and grand total."""
    c = totals(exports_of(spark, data_dir, "noVia", "noUf", "vlFob", "kgLiquido"), ["noVia", "noUf"]).cube("noVia", "noUf").agg(
        F.grouping("noVia").alias("_gv"), F.grouping("noUf").alias("_gu"),
        F.sum("total_fob").alias("total_fob"), F.sum("total_kg").alias("total_kg"), F.sum("n_lines").alias("n_lines"),
    )
    return c.select(
        "noVia", "noUf", (F.col("_gv") == 1).alias("via_all"), (F.col("_gu") == 1).alias("state_all"),
        "total_fob", "total_kg", "n_lines",
    )


# ---------------------------------------------------------------- distributions


def median_unit_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per kilogram of each product code and year."""
    uv = exports_of(spark, data_dir, "coNcm", "coAno", "vlFob", "kgLiquido").filter(F.col("kgLiquido") > 0).select("coNcm", "coAno", unit_value().alias("uv"))
    q = exact_quantiles(uv, ["coNcm", "coAno"], "uv", [0.5])
    return q.select("coNcm", "coAno", F.col(quantile_column(0.5)).alias("median_unit_value"), F.col("n").alias("n_lines"))


def outlier_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced beyond three interquartile ranges from their product-year quartiles."""
    uv = exports_of(spark, data_dir, "coNcm", "coAno", "vlFob", "kgLiquido").filter(F.col("kgLiquido") > 0).select(
        "line_id", "coNcm", "coAno", unit_value().alias("unit_value")
    )
    q = checkpointed(exact_quantiles(uv, ["coNcm", "coAno"], "unit_value", [0.25, 0.75]).select(
        "coNcm", "coAno", F.col(quantile_column(0.25)).alias("q1"), F.col(quantile_column(0.75)).alias("q3")
    ))
    # One row per (code, year): broadcast when its measured size allows, so a product-year holding
    # a large share of the lines is never funnelled into one join task.
    j = join_on(uv, broadcast_if_small(q), ["coNcm", "coAno"])
    iqr = F.col("q3") - F.col("q1")
    side = F.when(F.col("unit_value") < F.col("q1") - 3 * iqr, F.lit("low")).when(
        F.col("unit_value") > F.col("q3") + 3 * iqr, F.lit("high")
    )
    return j.select("line_id", "coNcm", "coAno", "unit_value", "q1", "q3", side.alias("side")).filter(
        F.col("side").isNotNull()
    )


def unit_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of export value against net weight per heading."""
    lines = exports_of(spark, data_dir, "coNcm", "vlFob", "kgLiquido").filter(F.col("kgLiquido").isNotNull()).select(
        heading().alias("heading"), F.col("kgLiquido").cast("double").alias("x"), F.col("vlFob").cast("double").alias("y")
    )
    fit = line_fit(lines, ["heading"], "x", "y")
    return fit.select("heading", "slope", "intercept", "r2", F.col("n").alias("n_lines"))


def export_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear yearly trend of export value per destination over every year of the data.

    Years without lines count as zero; the fit is computed from per-country sums over the
    years with lines and closed-form sums over the year range, so no zero rows are produced.
    """
    exports = exports_of(spark, data_dir, "coAno", "noPaispt", "vlFob")
    lo, hi = export_span(spark, data_dir, "coAno")
    n = (hi - lo + 1).cast("double")
    xm = (lo + hi) / 2.0
    sxx = n * (n * n - 1) / 12.0
    yearly = exports.filter(F.col("noPaispt").isNotNull()).groupBy("noPaispt", "coAno").agg(
        F.sum("vlFob").cast("double").alias("y")
    )
    g = yearly.groupBy("noPaispt").agg(F.sum("y").alias("sy"), F.sum((F.col("coAno") - xm) * F.col("y")).alias("sxy"))
    slope = F.when(n > 1, F.col("sxy") / sxx)
    mean = F.col("sy") / n
    return g.select(
        "noPaispt", slope.alias("slope"), F.when(n > 1, mean - slope * xm).alias("intercept"),
        mean.alias("mean_fob"), n.cast("int").alias("n_years"),
    )


# ---------------------------------------------------------------- samples and sketches


def stratified_sample_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Exactly ceil(fraction * n) random lines from each (year, destination) stratum.

    Lines are ordered inside their stratum by a seeded hash; only a per-stratum cut of candidates
    is ranked (see :func:`stratified_sample`), so the work stays near ``fraction`` of the lines.
    """
    lines = exports_of(spark, data_dir, "coAno", "noPaispt", "vlFob")
    sample = stratified_sample(lines, ["coAno", "noPaispt"], "line_id", fraction, seed)
    return sample.select("line_id", "coAno", "noPaispt", "vlFob", "stratum_size")


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destinations per product code and year (HyperLogLog++, ~1% error)."""
    return raw_exports(spark, data_dir).groupBy("coNcm", "coAno").agg(
        F.approx_count_distinct("noPaispt", rsd=0.01).alias("n_countries_est")
    )


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per kilogram per heading and year."""
    uv = exports_of(spark, data_dir, "coNcm", "coAno", "vlFob", "kgLiquido").filter(F.col("kgLiquido") > 0).select(
        heading().alias("heading"), "coAno", unit_value().alias("uv")
    )
    g = uv.groupBy("heading", "coAno").agg(
        F.percentile_approx("uv", [0.1, 0.5, 0.9], 10000).alias("_q"), F.count(F.lit(1)).alias("n_lines")
    )
    return g.select("heading", "coAno", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"), "n_lines")


def approx_heavy_routes(spark: SparkSession, data_dir: str, support: float = 0.002) -> DataFrame:
    """Routes (state, office, destination) carrying at least ``support`` of all export lines.

    Counts are exact: a partial aggregation per task keeps one counter per route seen there, and
    the number of routes is bounded by states x offices x destinations, not by the line count.
    """
    exports = exports_of(spark, data_dir, "noUf", "noUrf", "noPaispt")
    routes = exports.groupBy("noUf", "noUrf", "noPaispt").agg(F.count(F.lit(1)).alias("n_lines_est"))
    n = routes.agg(F.sum("n_lines_est")).scalar()
    return routes.filter(F.col("n_lines_est") >= F.lit(support) * n)
