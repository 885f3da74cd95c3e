"""Join helpers that broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import broadcast_max_rows


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when its row count is within the session's bound, else leave it to a shuffle join.

    Pass ``rows`` when the count is already known; otherwise it is measured (a catalogue table's
    count comes from Parquet footers, without reading data).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= broadcast_max_rows(df.sparkSession) else df


def join_on(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    """Join on equal ``cols`` where NULL matches NULL (group keys treat NULL as a value of its own).

    The result keeps the left side's copy of the key columns.
    """
    cols = list(cols)
    renamed = right.select(*[F.col(c).alias(f"_jk_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(renamed[f"_jk_{c}"])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_jk_{c}" for c in cols])
