"""Sharding: longest-processing-time scheduling of groups that must stay together.

The largest groups are scheduled one by one; all smaller ones are first gathered into bins by hash,
so what the heap handles is bounded by ``max_units`` and ``BINS`` whatever the number of groups,
and no row moves until its shard is known.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.llm.text_columns import text_key
from starlayer.operators.keys import dense_keys

MAX_UNITS = 8192
BINS = 256  # for each power of two of the row size


def least_loaded(sizes: list[int], n_shards: int) -> list[int]:
    """Shard of each unit: largest first, each to the shard with the least so far (ties: lowest number)."""
    heap = [(0, s) for s in range(n_shards)]
    shards = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(heap)
        shards[i] = shard
        heapq.heappush(heap, (load + sizes[i], shard))
    return shards


def assign_shards(
    rows: DataFrame, group: list[str], size: str, n_shards: int, max_units: int = MAX_UNITS
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) so that equal ``group`` values share one and sizes come out near equal.

    Rows of a group must have the same size. Null group values form a group like any other. An empty
    table stays empty.
    """
    spark = rows.sparkSession
    names = rows.columns
    row_class = F.floor(F.log2(F.col(size) + 1)).cast("int")
    total = rows.agg(F.sum(size)).first()[0] or 0
    # Fewer than max_units groups can hold more than this share each.
    large = rows.groupBy(*group).agg(F.sum(size).alias("_sum")).where(F.col("_sum") * max_units > total).collect()
    group_type = ", ".join(f"_g{i} {rows.schema[g].dataType.simpleString()}" for i, g in enumerate(group))
    known = spark.createDataFrame([(*r[:-1], i) for i, r in enumerate(large)], f"{group_type}, _large int")
    same = [rows[g].eqNullSafe(known[f"_g{i}"]) for i, g in enumerate(group)]
    marked = rows.join(F.broadcast(known), same, "left").select(
        *[rows[c] for c in names],
        "_large",
        F.when(F.col("_large").isNull(), row_class * BINS + F.pmod(F.xxhash64(*group), F.lit(BINS))).cast("int").alias("_bin"),
    )
    bins = marked.where(F.col("_bin").isNotNull()).groupBy("_bin").agg(F.sum(size).alias("_sum")).orderBy("_bin").collect()
    shards = least_loaded([r["_sum"] for r in [*large, *bins]], n_shards)
    units = [(i, None) for i in range(len(large))] + [(None, r["_bin"]) for r in bins]
    table = spark.createDataFrame([(*u, s) for u, s in zip(units, shards)], "_l int, _b int, shard int")
    unit = F.col("_large").eqNullSafe(F.col("_l")) & F.col("_bin").eqNullSafe(F.col("_b"))
    return marked.join(F.broadcast(table), unit).select(*names, "shard")


def shard_documents(docs: DataFrame, n_shards: int, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and gapless slot of every row; rows with equal texts (null as empty) share a shard.

    Returns the id, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot``. Slots follow
    the id, null first. Repeated rows each get a slot of their own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc).alias("_doc"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
        *text_key(F.col(text)),
    )
    placed = assign_shards(checkpointed(rows), ["_key1", "_key2"], "size", n_shards).drop("_key1", "_key2")
    slots = dense_keys(placed, [F.col("_doc").asc_nulls_first(), F.col("text_crc32")], "slot", ["shard"])
    return slots.select(F.col("_doc").alias(doc), "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def shards_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, copies together."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    placed = shard_documents(docs, 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
