"""Alignment of two tokenizers over a corpus: which tokens end together, and how often each pair does.

Tasks write one run for every few megabytes of text: its documents' groups of tokens, and pair-document
records (token of the second tokenizer, token of the first, document, number of links), dealt by the
second token's low bits, sorted and compressed. Counting merges the runs of a part by a heap, a bounded
number at a time and in several rounds, with each run's records summed per pair first. The last round
sees all pairs of a second token one after the other, so it knows the highest count as it goes. The runs
are then read once more, and every record streams its pair's count back to its document, in the task
that holds the run: no record of a document ever crosses the network.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed, ensure_workers_import
from starlayer.llm.arrays import owners, sliced
from starlayer.llm.byte_bpe import MergeAutomaton, tokenizer_settings

PARTS = 16
FAN_IN = 32  # runs that one task merges at a time

_RECORD = np.dtype([("pair", "<i8"), ("row", "<i4"), ("links", "<i4")])
_TOTAL = np.dtype([("pair", "<i8"), ("links", "<i8")])
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_FIRST_BITS = 21  # a pair is the second tokenizer's id, then this many bits for the first one's
_ROW_BITS = 24  # for the number of a text within its run


def _pack(rows: np.ndarray) -> bytes:
    """Columns one after the other, sorted pairs as differences, compressed."""
    columns = [np.diff(rows["pair"], prepend=0), *[rows[n] for n in rows.dtype.names[1:]]]
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 3)


def _unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    raw = zstandard.decompress(data)
    rows, at = np.empty(len(raw) // kind.itemsize, kind), 0
    for name in kind.names:
        rows[name] = np.frombuffer(raw, kind[name], len(rows), at)
        at += kind[name].itemsize * len(rows)
    rows["pair"] = np.cumsum(rows["pair"])
    return rows


class TokenPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, settings: str, model: bytes):
        self.model = model
        self.first = MergeAutomaton(settings)
        self.first_size = np.zeros(self.first.size + len(self.first.special), np.int64)
        for i, label in self.first.labels.items():
            self.first_size[i] = len(label)
        pieces = self.second
        self.labels = []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            self.labels.append(bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
        self.second_size = np.array([len(x) for x in self.labels])
        self.words = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(max(len(self.first_size), len(self.labels)))]

    @property
    def second(self):
        """The second tokenizer, made in each process anew, as it cannot be sent."""
        if "_second" not in self.__dict__:
            import sentencepiece

            self._second = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return self._second

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_second"}

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and number of tokens per text by the first tokenizer, then by the second; none where bytes get lost."""
        second, labels = self.second.encode(texts, num_threads=1), self.labels
        same = [b"".join([labels[i] for i in ids]) == f" {t}".encode() and ids for t, ids in zip(texts, second)]
        second = [ids or [] for ids in same]
        # The first tokenizer loses nothing, so only the second one decides.
        first = self.first.encode([f" {t}" if ids else "" for t, ids in zip(texts, second)], special=False)
        counts = np.array([len(x) for x in second], np.int64)
        flat = np.fromiter(chain.from_iterable(second), np.int64, int(counts.sum()))
        return np.frombuffer(b"".join(first), "<i4").astype(np.int64), np.array([len(x) // 4 for x in first]), flat, counts

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray]:
        """Per text its numbers and its spelled groups; and the pair-document records of all texts, sorted."""
        a, n_a, b, n_b = self.tokens(texts)
        end_a, end_b = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        last_a, last_b = np.searchsorted(end_a, shared), np.searchsorted(end_b, shared)
        of_a, of_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        text = owners(np.append(0, np.cumsum(n_a)))[last_a]
        links = np.bincount(text, minlength=len(texts))
        # Tokens of a group stand together, the first tokenizer's before the second's.
        words = np.empty(len(a) + len(b), np.int64)
        mark = len(self.words) // 3
        closes_a, closes_b = np.isin(np.arange(len(a)), last_a), np.isin(np.arange(len(b)), last_b)
        words[np.arange(len(a)) + np.append(0, last_b + 1)[of_a]] = a + mark * closes_a
        words[np.arange(len(b)) + (last_a + 1)[of_b]] = b + 2 * mark * closes_b
        words, cuts, spelled = words.tolist(), np.append(0, np.cumsum(n_a + n_b)).tolist(), self.words
        groups = [b"".join([spelled[w] for w in words[x:y]])[:-1] for x, y in zip(cuts, cuts[1:])]
        both, times = np.unique((b[last_b] << _FIRST_BITS | a[last_a]) << _ROW_BITS | text, return_counts=True)
        records = np.empty(len(times), _RECORD)
        records["pair"], records["row"], records["links"] = both >> _ROW_BITS, both & (1 << _ROW_BITS) - 1, times
        return dict(zip(_NUMBERS, (n_a, n_b, links, links))), groups, records


def _write_runs(docs: DataFrame, pair: TokenPair) -> DataFrame:
    """One row per run: its documents, and its records in ``PARTS`` compressed parts."""
    shared = docs.sparkSession.sparkContext.broadcast(pair)
    kind = docs.schema["doc"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            numbers, groups, records = shared.value.align([t or "" for t in batch.column(1).to_pylist()])
            part = (records["pair"] >> _FIRST_BITS) % PARTS
            parts = [_pack(records[part == p]) for p in range(PARTS)]
            packed = pa.array([zstandard.compress(g, 3) for g in groups], pa.binary())
            rows = pa.StructArray.from_arrays(
                [batch.column(0), *[pa.array(numbers[n].astype(np.int64)) for n in _NUMBERS], packed], ["doc", *_NUMBERS, "groups"]
            )
            whole = pa.array([0, len(rows)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(whole, rows), pa.array([parts], pa.list_(pa.binary()))], ["docs", "parts"])

    fields = ", ".join(f"{n}: long" for n in _NUMBERS)
    return docs.mapInArrow(write, f"docs array<struct<doc: {kind}, {fields}, groups: binary>>, parts array<binary>")


def _sum_pairs(runs: Iterator[np.ndarray]) -> np.ndarray:
    """Merge sorted runs by a heap and add up the links of each pair."""
    merged = heapq.merge(*[zip(r["pair"].tolist(), r["links"].tolist()) for r in runs])
    return np.array([(pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0))], _TOTAL)


def _count_pairs(runs: DataFrame) -> np.ndarray:
    """Links of every pair in the corpus, in order of pairs.

    Two tokens that end together end in the same bytes, so one is an ending of the other. That bounds
    the number of pairs by the bytes of both vocabularies, whatever the corpus.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums = []
                for packed in parts.as_py():
                    records = _unpack(packed, _RECORD)
                    starts = np.flatnonzero(np.diff(records["pair"], prepend=-1))
                    rows = np.empty(len(starts), _TOTAL)
                    rows["pair"] = records["pair"][starts]
                    rows["links"] = np.add.reduceat(records["links"], starts, dtype=np.int64) if len(starts) else 0
                    sums.append(_pack(rows))
                yield pa.RecordBatch.from_arrays([pa.array([run] * PARTS), pa.array(range(PARTS), pa.int32()), pa.array(sums, pa.binary())], ["run", "part", "totals"])

    def merge(some: pa.Table) -> pa.Table:
        sums = _sum_pairs(_unpack(t, _TOTAL) for t in some["totals"].to_pylist())
        return pa.table([some["run"][:1], some["part"][:1], pa.array([_pack(sums)], pa.binary())], ["run", "part", "totals"])

    schema = "run long, part int, totals binary"
    left = runs.count()
    totals = runs.select(F.monotonically_increasing_id().alias("run"), "parts").mapInArrow(total, schema)
    while True:
        left = -(-left // FAN_IN)
        totals = totals.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(max(left, 1)))).groupBy("part", "run").applyInArrow(merge, schema)
        if left <= 1:
            break
    sums = [_unpack(r["totals"], _TOTAL) for r in totals.select("totals").collect()]
    return np.sort(np.concatenate([np.empty(0, _TOTAL), *sums]), order="pair")


def align_tokens(docs: DataFrame, settings: str, model: bytes, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of two tokenizers side by side, per input row.

    ``settings`` are a byte-level tokenizer's, ``model`` is a SentencePiece one that puts a space before the
    text; the first reads that space too. A place where tokens of both end closes a group and links those
    two. Returns ``doc``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the most frequent of the second token in all documents, ties included), ``count_sum`` (over the links,
    how often their pair is linked in all documents) and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty text.
    Special tokens' strings are plain text. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    docs = docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text"))
    runs = checkpointed(_write_runs(docs, TokenPair(settings, model)))
    counts = _count_pairs(runs)
    second = counts["pair"] >> _FIRST_BITS
    starts = np.flatnonzero(np.diff(second, prepend=-1))
    highest = np.maximum.reduceat(counts["links"], starts) if len(starts) else counts["links"]
    best = counts["links"] == np.repeat(highest, np.diff(np.append(starts, len(counts))))
    shared = spark.sparkContext.broadcast((counts, best))

    def stream_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(0).slice(i, 1).flatten()
                sums = np.zeros((2, len(rows)), np.int64)
                for packed in batch.column(1)[i].as_py():
                    records = _unpack(packed, _RECORD)
                    at = np.searchsorted(counts["pair"], records["pair"])
                    links = records["links"].astype(np.int64)
                    np.add.at(sums[0], records["row"], links * best[at])
                    np.add.at(sums[1], records["row"], links * counts["links"][at])
                columns = dict(zip(["doc", *_NUMBERS, "groups"], rows.flatten()))
                groups = pa.array([zstandard.decompress(g).decode() for g in columns.pop("groups").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values(), *map(pa.array, sums), groups], [*columns, "n_best", "count_sum", "groups"])

    kind = docs.schema["doc"].dataType.simpleString()
    numbers = ", ".join(f"{n} long" for n in (*_NUMBERS, "n_best", "count_sum"))
    return runs.mapInArrow(stream_back, f"doc {kind}, {numbers}, groups string")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers' tokens line up in every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(docs, tokenizer_settings(), piece_model())
    digest = F.when(F.col("n_groups") == 0, F.lit("")).otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups", digest).withColumnsRenamed({"doc": "doc_id", "groups": "groups_sha256"})
