"""Gold layer: dimensions with dense surrogate keys, and a fact table carrying those keys.

All dimensions are derived in one pass over the input: the descriptive attributes are unpivoted
into ``(attribute, value)`` pairs, made distinct (partial aggregation on the map side, so only
distinct members cross the network), and numbered per attribute with :func:`dense_keys`. The keyed
members are checkpointed once, so the dimensions written and the keys the fact carries come from
the same snapshot. Each fact lookup is a many-to-one join against one dimension; a dimension is
broadcast only when its exact, measured row count is within the configured bound, otherwise the
join shuffles (AQE splits skewed join partitions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import BROADCAST_ROW_BYTES, broadcast_max_rows
from starlayer.operators.keys import dense_keys

ATTRIBUTE = "attribute"
MEMBER = "value"
KEY = "key"


@dataclass
class Star:
    """A fact table and its dimensions, keyed by table name."""

    fact: DataFrame
    dimensions: dict[str, DataFrame] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    def tables(self, fact_name: str = "fato") -> dict[str, DataFrame]:
        return {fact_name: self.fact, **self.dimensions}


def members(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Distinct ``(attribute, value)`` pairs over all rows, NULL kept as a member of its own."""
    if len(attrs) == 1:
        pairs = df.select(F.lit(attrs[0]).alias(ATTRIBUTE), F.col(attrs[0]).cast("string").alias(MEMBER))
    else:
        pairs = df.select(*[F.col(a).cast("string") for a in attrs]).unpivot([], list(attrs), ATTRIBUTE, MEMBER)
    return pairs.distinct()


def key_members(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """``(attribute, value, key)``: keys 1..N per attribute, NULL first, then UTF-8 byte order.

    The keyed members (one row per member, small) are checkpointed: the size check, every
    lookup and every dimension write then read the same fixed keys without recomputing them.
    """
    return dense_keys(members(df, attrs), [F.col(MEMBER).asc_nulls_first()], KEY, [ATTRIBUTE]).checkpoint()


def dimension(keyed: DataFrame, attr: str) -> DataFrame:
    """Two-column dimension ``id_<attr> int, <attr> string`` taken from keyed members."""
    return keyed.filter(F.col(ATTRIBUTE) == attr).select(
        F.col(KEY).cast("int").alias(f"id_{attr}"), F.col(MEMBER).alias(attr)
    )


def build_dimension(df: DataFrame, attr: str) -> DataFrame:
    """The dimension of one attribute: every distinct value with its dense key."""
    return dimension(key_members(df, [attr]), attr)


def dimension_sizes(keyed: DataFrame) -> dict[str, int]:
    """Members per attribute, long ones counted as several, so that a bound on them bounds their bytes too."""
    wide = F.ceil(F.coalesce(F.octet_length(MEMBER), F.lit(0)) / BROADCAST_ROW_BYTES)
    return {r[ATTRIBUTE]: r["n"] for r in keyed.groupBy(ATTRIBUTE).agg(F.sum(F.greatest(wide, F.lit(1))).alias("n")).collect()}


def lookup_keys(
    df: DataFrame,
    keyed: DataFrame,
    attrs: Sequence[str],
    null_safe: bool = False,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Attach ``id_<attr>`` for every attribute by a many-to-one inner join.

    With ``null_safe=False`` a row whose attribute is NULL finds no member and is dropped (plain
    equality never matches NULL); with ``null_safe=True`` it takes the NULL member's key.
    """
    sizes = dict(sizes) if sizes is not None else dimension_sizes(keyed)
    limit = broadcast_max_rows(df.sparkSession)
    for a in attrs:
        d = dimension(keyed, a).withColumnRenamed(a, "_sl_member")
        if sizes.get(a, 0) <= limit:
            d = F.broadcast(d)
        cond = df[a].eqNullSafe(d["_sl_member"]) if null_safe else df[a] == d["_sl_member"]
        df = df.join(d, cond, "inner").drop("_sl_member")
    return df


def small_side(df: DataFrame, rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within the configured bound."""
    if rows is not None and rows <= broadcast_max_rows(df.sparkSession):
        return F.broadcast(df)
    return df


def lookup_key(df: DataFrame, dim: DataFrame, attr: str, null_safe: bool = False, dim_rows: int | None = None) -> DataFrame:
    """Attach ``id_<attr>`` from a two-column dimension ``(id_<attr>, <attr>)`` by a many-to-one join.

    The dimension is broadcast when its row count (``dim_rows``, measured when not given) is
    within the session's bound.
    """
    rows = dim.count() if dim_rows is None else dim_rows
    d = small_side(dim.withColumnRenamed(attr, "_sl_member"), rows)
    cond = df[attr].eqNullSafe(d["_sl_member"]) if null_safe else df[attr] == d["_sl_member"]
    return df.join(d, cond, "inner").drop("_sl_member")


def project_fact(df: DataFrame, keep: Sequence[str], key_attrs: Sequence[str]) -> DataFrame:
    """The fact layout: the kept source columns, then ``id_<attr>`` for each attribute, in order."""
    return df.select(*keep, *[f"id_{a}" for a in key_attrs])


def build_star(
    df: DataFrame,
    dimension_tables: Mapping[str, str],
    keep: Sequence[str],
    key_order: Sequence[str],
    null_safe: bool = False,
) -> Star:
    """Wide table to fact plus dimensions.

    ``dimension_tables`` maps attribute to dimension table name; ``keep`` are the source columns
    the fact keeps, followed by the ``id_<attr>`` keys in ``key_order``. The fact is neither
    deduplicated nor aggregated.
    """
    attrs = list(dimension_tables)
    keyed = key_members(df, attrs)
    sizes = dimension_sizes(keyed)
    with_keys = lookup_keys(df, keyed, attrs, null_safe=null_safe, sizes=sizes)
    fact = project_fact(with_keys, keep, key_order)
    dims = {table: dimension(keyed, a) for a, table in dimension_tables.items()}
    return Star(fact=fact, dimensions=dims, sizes={t: sizes.get(a, 0) for a, t in dimension_tables.items()})
