"""Selecting and totalling detail lines the way the statistics service answers a request.

The service is asked for one trade flow, an inclusive year range with a month range applied
within each year, member lists per attribute (an empty list meaning every value) and totals by
month and the descriptive attributes. These are the same operations on a table of lines, so a
request can be reproduced, checked or extended without the service.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.operators.joins import broadcast_if_small, join_on

# Ids that one task counts when looking for repeated ones, about 90 bytes each.
IDS_PER_TASK = 2_000_000


def filter_flow(df: DataFrame, flow: int, flow_col: str = "flow") -> DataFrame:
    """Keep the rows of one trade flow (1 = exports, 2 = imports)."""
    return df.filter(F.col(flow_col) == flow)


def filter_period(
    df: DataFrame,
    years: tuple[int, int],
    months: tuple[int, int],
    year_col: str = "coAno",
    month_col: str = "coMes",
) -> DataFrame:
    """Inclusive year range and inclusive month range *within each year* (not a continuous span)."""
    return df.filter(F.col(year_col).between(*years) & F.col(month_col).between(*months))


def filter_members(df: DataFrame, members: Mapping[str, Iterable]) -> DataFrame:
    """Keep rows whose value is listed for every attribute with a non-empty list.

    Matching is exact (case, white space and accents significant); an empty list keeps every
    value, NULL included, and a NULL never matches a non-empty list. A list may also be a
    one-column DataFrame of members, which is applied as a semi join instead of an IN list.
    """
    for column, values in members.items():
        if isinstance(values, DataFrame):
            member_col = values.columns[0]
            df = df.join(
                values.select(F.col(member_col).alias(column)).distinct(), column, "left_semi"
            )
            continue
        values = list(values)
        if values:
            df = df.filter(F.col(column).isin(values))
    return df


def unique_lines(
    df: DataFrame, columns: Sequence[str] | None = None, id_col: str = "line_id", exact_copies: bool = True
) -> DataFrame:
    """One row per line id, keeping ``id_col`` and ``columns`` (all columns when None).

    Repeated deliveries of a line are exact copies, so a DISTINCT over the needed columns gives one
    row per line: a hash aggregation over only those columns, instead of a sort-based
    ``first()`` of every column. With ``exact_copies=False`` (a feed without that guarantee)
    the first copy per id is kept instead.
    """
    if columns is not None:
        df = df.select(id_col, *[c for c in columns if c != id_col])
    if exact_copies:
        return df.distinct()
    return df.dropDuplicates([id_col])


def without_copies(df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``df`` with one row of each set of exact copies, for wide rows whose copies share ``id_col``.

    The ids alone are counted first. Only rows whose id comes more than once are then compared whole;
    all others pass without a shuffle, so that a task need not hold every column of its rows.
    """
    ids = df.select(id_col)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, ids.count() // IDS_PER_TASK + 1)
    repeated = checkpointed(ids.repartition(tasks, id_col).groupBy(id_col).count().filter("count > 1").select(id_col))
    repeated = broadcast_if_small(repeated)
    single, copied = (join_on(df, repeated, [id_col], how) for how in ("left_anti", "left_semi"))
    return single.unionByName(copied.distinct())


def export_lines(lines: DataFrame, columns: Sequence[str] | None = None, flow: int = 1) -> DataFrame:
    """Export lines, each line counted once: the flow filter runs before the de-duplication."""
    return unique_lines(filter_flow(lines, flow), columns)


def totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "vlFob",
    weight_col: str = "kgLiquido",
    count_col: str | None = "n_lines",
) -> DataFrame:
    """Total value and weight by ``keys``; NULL keys form groups of their own."""
    aggs = [F.sum(value_col).alias("total_fob"), F.sum(weight_col).alias("total_kg")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)
