"""Mixing sources to target weights by repeating or thinning whole documents.

Sizes are summed per source, which gives each source a repetition rate. A document is emitted
floor(rate) times, plus once more with the rate's fraction as its probability. Those draws come from
one hash-seeded number per source, stepped through the source's documents in order of size: each
document keeps its own probability, reruns agree, and the source's total misses its target by less
than its largest document instead of by the spread of independent draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.llm.text_columns import words
from starlayer.operators.keys import dense_keys

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight; no source gets over ``max_repeats`` times its size, others take the excess."""
    out = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    left = total
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] > max_repeats * sizes[i] * weight}
        if not full:
            for i in free:
                out[i] = left * weights[i] / weight
            break
        for i in full:
            out[i] = max_repeats * sizes[i]
        left -= sum(out[i] for i in full)
        free -= full
    return out


def repetitions(
    rows: DataFrame, doc: str, source: str, size: str, weights=WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of document id, source and size.

    Sources in code-point order, null last, take the weights in turn, repeating. Sources are
    categories: their list goes through the driver, their documents never do. Empty documents
    keep a source's rate and add nothing to its size. Rows with the same id are separate documents.
    """
    spark = rows.sparkSession
    rows = checkpointed(rows)
    sums = rows.groupBy(source).agg(F.sum(size).alias("_sum")).orderBy(F.col(source).asc_nulls_last()).collect()
    sizes = [r["_sum"] or 0 for r in sums]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes), max_repeats)
    kind = rows.schema[source].dataType.simpleString()
    table = spark.createDataFrame(
        [(r[0], s, float(t), t / s if s else 0.0) for r, s, t in zip(sums, sizes, goals)],
        f"_source {kind}, source_size long, target double, _rate double",
    )
    order = [F.col(size).desc(), F.col(doc).asc_nulls_first()]
    ranked = dense_keys(rows, order, "_rank", [source])
    start = (F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 30)) + 0.5) / (1 << 30)
    fraction = F.col("_rate") - F.floor("_rate")
    extra = F.floor(start + fraction * F.col("_rank")) - F.floor(start + fraction * (F.col("_rank") - 1))
    return (
        ranked.join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.floor("_rate") + extra).cast("int"))
        .drop("_source", "_rate", "_rank")
    )


def _sized(source: str, text: str) -> list[Column]:
    return [F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size")]


def mix_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every input row as often as its source's rate asks for, its columns unchanged.

    Rows that repeat an id, source and size count as one document and are copied alike. A null source
    is a source; a null text is empty. An empty table stays empty.
    """
    names = docs.columns
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(doc).alias("doc"), *_sized(source, text)
    )
    copies = repetitions(rows.select("doc", "source", "size").distinct(), "doc", "source", "size", **options).select(
        *[F.col(c).alias(f"_{c}") for c in ("doc", "source", "size")], "copies"
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("doc", "source", "size")]
    repeated = rows.join(copies, same).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select(*[F.col(f"row.`{c}`").alias(c) for c in names])


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the words that the mix takes of it, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = docs.select("doc_id", *_sized("source", "text"))
    mixed = repetitions(rows, "doc_id", "source", "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
