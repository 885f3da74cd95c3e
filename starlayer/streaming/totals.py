"""Running monthly export totals per destination from detail lines as they are registered.

A line counts once however often it is delivered (repeats are exact copies), and only when it is
registered at most 90 days after the first instant of the month following its shipment month. That
rule alone leaves lines out: arrival order does not matter, because each batch lands its lines by
month and totals the months it touches from all lines landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import state_root
from starlayer.functions.calendar import next_month_start_utc
from starlayer.operators.sinks import holds_data, overwrite_partitions
from starlayer.streaming.common import landed_files, run_until_caught_up, table_files

LATENESS_DAYS = 90


def on_time(lateness_days: int = LATENESS_DAYS) -> F.Column:
    """Registered within the bound, counted in days of 24 hours from the first instant (UTC) after the month."""
    end = F.unix_micros(next_month_start_utc(F.col("coAno"), F.col("coMes")))
    return F.unix_micros("registered_at") <= end + lateness_days * 86_400_000_000


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Totals of distinct lines per month and destination; repeated deliveries are exact copies."""
    return lines.distinct().groupBy("coAno", "coMes", "noPaispt").agg(
        F.sum("vlFob").alias("total_fob"), F.sum("kgLiquido").alias("total_kg"), F.count(F.lit(1)).alias("n_lines")
    )


def maintain_monthly_totals(spark: SparkSession, source_dir: str, pattern: str, root: str) -> DataFrame:
    """Land each batch's on-time export lines by month, then total the months it touches anew.

    No line is lost to the order in which files arrive, and a batch that runs twice replaces what it
    landed. A batch reads only the months that it has lines for.
    """
    landed, out = f"{root}/landed", f"{root}/totals"
    columns = ["line_id", "coAno", "coMes", "noPaispt", "vlFob", "kgLiquido"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{landed}/batch={batch_id}"
        exports = batch.filter((F.col("flow") == 1) & on_time()).select(*columns)
        # Months are gathered first, so that a task writes few of them; a large month is split.
        exports.hint("rebalance", "coAno", "coMes").write.mode("overwrite").partitionBy("coAno", "coMes").parquet(path)
        months = session.read.schema(exports.schema).parquet(path).select("coAno", "coMes").distinct().collect()
        if months:
            touched = F.lit(False)
            for m in months:
                touched = touched | ((F.col("coAno") == m["coAno"]) & (F.col("coMes") == m["coMes"]))
            lines = session.read.schema(exports.schema).parquet(landed).filter(touched).select(*columns)
            overwrite_partitions(monthly_totals(lines), out, ["coAno", "coMes"])

    run_until_caught_up(landed_files(spark, source_dir, pattern).writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    schema = "coAno int, coMes int, noPaispt string, total_fob long, total_kg long, n_lines long"
    if not holds_data(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select("coAno", "coMes", "noPaispt", "total_fob", "total_kg", "n_lines")


def streaming_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per destination kept current as lines are registered, late lines excluded."""
    root = state_root(spark, "streaming_monthly_totals", f"{data_dir}/trade_lines.parquet")
    return maintain_monthly_totals(spark, *table_files(spark, data_dir, "trade_lines"), root)
