"""Ranked lexical search: every query item against all documents, as products of dense blocks.

A document is counted once, for the terms that some item asks for. Scoring turns a tile of documents
into a matrix of term impacts and multiplies it with the weights of a tile of items, over the compact
vocabulary of those items alone. All factors are whole numbers, and a product sums so few terms that it
stays below 2**53, so float64 gives exact scores and equal documents tie exactly. Each tile hands on
its best documents only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed, ensure_workers_import
from starlayer.llm.arrays import Texts, owners, sliced

TOP = 10
BLOCK_TERMS = 1_000_000  # item terms that are held and broadcast at a time
TILE_DOCS, TILE_ITEMS, TILE_TERMS = 2048, 64, 4096

# A term's impact is below 10**6 and its weight below 10**5 for any 64-bit corpus.
assert TILE_TERMS * 10**6 * 10**5 < 2**53

# ASCII letters and digits make up terms, and so does every byte of a character beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[128:] = False
for _first, _last in ("09", "AZ", "az"):
    _BREAKS[ord(_first) : ord(_last) + 1] = False


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A-Z in lower case, and how many come before each text."""
    found = Texts(column, lower=True).words(_BREAKS)
    return found.hashes().view(np.int64), found.first


class Items(NamedTuple):
    """A block of query items: ``ids``, and one pair of item and term number for each term of an item."""

    ids: pa.Array
    vocabulary: np.ndarray  # sorted term hashes
    item: np.ndarray  # ascending
    term: np.ndarray

    @classmethod
    def of(cls, pairs: pa.Table) -> Items:
        coded = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        vocabulary, term = np.unique(pairs["term"].to_numpy(), return_inverse=True)
        item = coded.indices.to_numpy()
        order = np.lexsort((term, item))
        return cls(coded.dictionary, vocabulary, item[order], term[order])

    def tiles(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First item, number of items, their terms, and a 0/1 matrix of items by terms."""
        for first in range(0, len(self.ids), TILE_ITEMS):
            a, b = np.searchsorted(self.item, (first, first + TILE_ITEMS))
            number = min(TILE_ITEMS, len(self.ids) - first)
            terms, slot = np.unique(self.term[a:b], return_inverse=True)
            for at in range(0, len(terms), TILE_TERMS):
                own = (slot >= at) & (slot < at + TILE_TERMS)
                holds = np.zeros((number, min(TILE_TERMS, len(terms) - at)))
                holds[self.item[a:b][own] - first, slot[own] - at] = 1
                yield first, number, terms[at : at + TILE_TERMS], holds


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per row ``doc``, its number ``n`` of terms, and the ``terms`` of the vocabulary in it with their counts ``tf``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in sliced(batches, "text"):
            hashes, first = _terms(batch.column(1))
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            asked = vocabulary[at] == hashes
            both, tf = np.unique(owners(first)[asked] * len(vocabulary) + at[asked], return_counts=True)
            row, term = np.divmod(both, len(vocabulary))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), *lists], ["doc", "n", "terms", "tf"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc {kind}, n long, terms array<int>, tf array<int>")


def _statistics(counted: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each vocabulary term."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            sums[:n_terms] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=n_terms)
            n = batch.column(0).to_numpy()
            sums[n_terms:] += ((n > 0).sum(), n.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "number"])

    sums = np.zeros(n_terms + 2, np.int64)
    tallies = counted.select("n", "terms").mapInArrow(tally, "at long, number long")
    for at, number in tallies.groupBy("at").agg(F.sum("number")).collect():  # one row per vocabulary term
        sums[at] = number
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _best(scores: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row that reach ``least``; ties to the first columns."""
    edge = least
    if scores.shape[1] > k:
        edge = np.maximum(edge, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= edge[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    counted = checkpointed(_count_terms(docs, items.vocabulary))
    n_docs, n_terms, holders = _statistics(counted, len(items.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], float)
    shared = sc.broadcast((items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        slot = np.full(len(weights), -1)
        top = np.zeros((len(items.ids), k), np.int64)  # best scores that this task has seen
        for whole in batches:
            for at in range(0, whole.num_rows, TILE_DOCS):
                batch = whole.slice(at, TILE_DOCS)
                batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))
                length = [10 + 90 * n * n_docs // max(n_terms, 1) for n in batch.column(1).to_pylist()]
                term, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy())
                impact = 10**9 * tf // (1000 * tf + 8 * np.array(length)[doc])
                scores = np.zeros((len(items.ids), batch.num_rows), np.int64)
                for first, number, terms, holds in items.tiles():
                    slot[terms] = np.arange(len(terms))
                    own = np.flatnonzero(slot[term] >= 0)
                    tile = np.zeros((len(terms), batch.num_rows))
                    tile[slot[term[own]], doc[own]] = impact[own]
                    slot[terms] = -1
                    scores[first : first + number] += ((holds * weights[terms]) @ tile).astype(np.int64)
                item, column = _best(scores, k, np.maximum(top[:, 0], 1))
                found = scores[item, column]
                tops = np.zeros_like(top)
                tops[item, np.arange(len(item)) - np.searchsorted(item, item)] = found
                top = np.sort(np.hstack([top, tops]), axis=1)[:, -k:]
                yield pa.RecordBatch.from_arrays(
                    [items.ids.take(pa.array(item)), batch.column(0).take(pa.array(column)), pa.array(found)], ["item", "doc", "score"]
                )

    kinds = [items.ids.type, counted.schema["doc"].dataType.simpleString()]
    return counted.mapInArrow(score, f"item {_spark_type(kinds[0])}, doc {kinds[1]}, score long")


def _spark_type(kind: pa.DataType) -> str:
    from pyspark.sql.pandas.types import from_arrow_type

    return from_arrow_type(kind).simpleString()


def search(
    docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", k: int = TOP
) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item``, ``rank`` from 1, ``doc`` and ``score`` above 0.

    A term is a run of characters other than ASCII marks, white space and controls, with A-Z in lower case.
    It weighs more the fewer documents hold it; its repeats in a document count less and less, and less in
    a long document. Equal scores go to the smaller document id, a null id last. Rows of items with one id
    are one item; repeated document rows are documents of their own. Null and empty texts have no terms,
    so they are neither found nor find anything. Items are held in blocks of about ``BLOCK_TERMS`` terms,
    and each block reads the documents once.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    docs = docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item).alias("item"), F.col(item_text).cast("string").alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            hashes, first = _terms(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners(first))), pa.array(hashes)], ["item", "term"])

    kind = items.schema["item"].dataType.simpleString()
    pairs = checkpointed(items.mapInArrow(split, f"item {kind}, term long").distinct())
    blocks = -(-pairs.count() // BLOCK_TERMS)
    found = spark.createDataFrame([], f"item {kind}, doc {docs.schema['doc'].dataType.simpleString()}, score long")
    for block in range(blocks):
        held = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if held.num_rows:
            found = found.unionByName(_search_block(docs, Items.of(held), k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, where leaked passages show first."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
