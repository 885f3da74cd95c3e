"""Dense surrogate keys 1..N in a chosen order, at any number of members.

A global ``row_number()`` window funnels every member through one task. Here the members are
range-partitioned on the order instead, saved with a reliable checkpoint (range bounds are
sampled, so the partitioning must be fixed before it is counted), counted per partition, and
numbered by adding each partition's offset to the row's position inside it. Only the table of
per-partition counts -- one row per partition and group -- is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.config import ensure_checkpoint_dir
from starlayer.operators.joins import join_on

_PID = "_sl_pid"
_POS = "_sl_pos"


def dense_keys(
    members: DataFrame,
    order: Sequence[Column],
    key_col: str,
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering the rows of each group 1..N without gaps in ``order``.

    ``members`` should hold one row per member: the numbering is deterministic when ``order``
    is a total order within a group. ``order`` items are sort expressions such as
    ``F.col("v").asc_nulls_first()``.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ranged = (
        members.repartitionByRange(num_partitions, *sort_exprs)
        if num_partitions
        else members.repartitionByRange(*sort_exprs)
    )
    fixed = ranged.sortWithinPartitions(*sort_exprs).checkpoint(eager=True)

    # Position inside the partition: the low 33 bits of monotonically_increasing_id.
    local = fixed.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    stats = local.groupBy(*group_cols, _PID).agg(
        F.count(F.lit(1)).alias("_sl_n"), F.min(_POS).alias("_sl_start")
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_sl_offset", F.coalesce(F.sum("_sl_n").over(before), F.lit(0)))
    # Bounded by (#partitions x #groups) rows whatever the data size: safe to broadcast.
    keyed = join_on(local, F.broadcast(offsets.drop("_sl_n")), [*group_cols, _PID])
    return keyed.withColumn(
        key_col, F.col("_sl_offset") + F.col(_POS) - F.col("_sl_start") + 1
    ).drop(_PID, _POS, "_sl_offset", "_sl_start")
