"""Connected components of links, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.config import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every id in ``links``, a table of two columns of ids.

    Each round points all neighbours of an id at the smallest id among them, first the larger
    neighbours and then the smaller ones, until only stars are left; the number of rounds grows with
    the logarithm of the longest chain. Links with a null end and links to itself join nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while state != (state := stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = checkpointed(smaller.union(lowest).distinct())
    return stars.union(stars.select("v", "v").distinct()).toDF("node", "component")
