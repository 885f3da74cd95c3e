"""Passage de-duplication: words that repeat a passage of an earlier document go.

Documents are joined on winnowed anchors, all windows of ``WINDOW`` words that share an anchor are
compared by hash, and the maximal repeats that equal windows make up are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.arrays import Texts, sliced
from starlayer.llm.repeats import Rule, WordUnits, with_repeats, without_spans

WINDOW = 50
GRAM = 10


def drop_repeated_passages(docs: DataFrame, doc: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row ``doc``, ``n_words``, ``n_removed``, the maximal removed ``spans`` of words and the ``kept`` words.

    A word goes when a window of ``window`` words that covers it also starts in a document with a smaller
    id. Kept words are joined by one space. A null text is empty. Rows with a null id stay whole and
    remove nothing elsewhere; rows that repeat an id do not count against each other.
    """
    rows = docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text"))
    found = with_repeats(rows, Rule(WordUnits, window, min(GRAM, window), True))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = Texts(batch.column(2)).words()
            stays = without_spans(batch, words.first, len(words.start))
            data = words.texts.data.tobytes()
            kept, spans = [], []
            for a, b in zip(words.first[:-1], words.first[1:]):
                left = np.flatnonzero(stays[a:b]) + a
                kept.append(b" ".join([data[x:y] for x, y in zip(words.start[left].tolist(), words.end[left].tolist())]))
                edges = np.flatnonzero(np.diff(np.concatenate([[True], stays[a:b], [True]])))
                spans.append(edges.reshape(-1, 2).tolist())
            counts = words.counts
            removed = np.array([sum(y - x for x, y in s) for s in spans], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(removed), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc", "n_words", "n_removed", "spans", "kept"],
            )

    kind = rows.schema["doc"].dataType.simpleString()
    return found.select("doc", "version", "text", "spans").mapInArrow(
        rewrite, f"doc {kind}, n_words long, n_removed long, spans array<array<long>>, kept string"
    )


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_passages(docs).select(
        F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
