"""Byte-level de-duplication: every stretch of ``WINDOW`` bytes that also starts elsewhere goes.

Suffixes are compared one bucket at a time. A sample that covers every window (its smallest gram)
puts suffixes into buckets and settles which of them can tie over ``WINDOW`` bytes at all; only those
are compared in full, so a task holds one bucket and not the suffixes of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.arrays import Texts, sliced
from starlayer.llm.repeats import ByteUnits, Rule, with_repeats, without_spans

WINDOW = 400
GRAM = 32


def drop_repeated_bytes(docs: DataFrame, doc: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row ``doc``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes.

    A byte goes when a string of ``window`` bytes that covers it also starts anywhere else, in the same
    text too; all occurrences go. Matches never cross texts. A null text is empty. Rows with a null id
    stay whole and are no one's repeat; other rows with equal texts repeat each other.
    """
    rows = docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text"))
    found = with_repeats(rows, Rule(ByteUnits, window, min(GRAM, window), False))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts = Texts(batch.column(2))
            stays = without_spans(batch, texts.starts, texts.size)
            kept, spans = [], []
            for a, b in zip(texts.starts[:-1], texts.starts[1:]):
                kept.append(texts.data[a:b][stays[a:b]].tobytes())
                edges = np.flatnonzero(np.diff(np.concatenate([[True], stays[a:b], [True]])))
                spans.append(edges.reshape(-1, 2).tolist())
            counts = np.diff(texts.starts)
            removed = counts - np.array([len(k) for k in kept], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(removed), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "n_removed", "spans", "kept"],
            )

    kind = rows.schema["doc"].dataType.simpleString()
    return found.select("doc", "version", "text", "spans").mapInArrow(
        rewrite, f"doc {kind}, n_bytes long, n_removed long, spans array<array<long>>, kept binary"
    )


def byte_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes and stretches, and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_bytes(docs).select(
        F.col("doc").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
