"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces are range-sorted by length and ranked, and gaps are kept sorted by size. Equal lengths and
equal gaps are interchangeable, so a step of the sweep works on whole runs: the longest pieces go to
the smallest gaps that hold them, rank decides who gets which, the gaps shrink, and the sweep repeats
until every run is placed. The number of runs is bounded by the sequence length, not by the corpus;
the pieces themselves are ranked and placed by Spark and never leave it.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import checkpointed, ensure_workers_import
from starlayer.llm.arrays import Texts, owners, sliced
from starlayer.operators.keys import dense_keys

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 200_000

# Latin letters, then marks that the tokenizer keeps together; no apostrophe, no special token.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([-.,;:!?#$%&*|()\"/=+@\[\]{}~^]*)")
_JOINED = 200


class WordIds:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer drops white space and splits words before it merges, so a text's ids are the ids of
    its words. Words of letters alone skip its slow splitting patterns and are encoded many at a time.
    The cache is emptied when it holds ``CACHED_WORDS``.
    """

    def __init__(self, settings: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(settings)
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.last = {i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")}
        self.known: dict[int, int] = {}
        self.parts: dict[str, bytes] = {}  # little-endian unsigned 32-bit ids, a fifth of a list's memory
        self.ids: list[bytes] = []

    def _encode_letters(self, parts: list[str]) -> None:
        joined = [" ".join(parts[i : i + _JOINED]) for i in range(0, len(parts), _JOINED)]
        todo = iter(parts)
        for code in self.letters.encode_batch_fast(joined, add_special_tokens=False):
            start, data = 0, np.array(code.ids, "<u4").tobytes()
            for end, i in enumerate(code.ids, 1):
                if i in self.last:
                    self.parts[next(todo)] = data[4 * start : 4 * end]
                    start = end

    def _encode(self, words: list[str]) -> list[bytes]:
        """Encode the parts not seen before in one batch, then put the words together."""
        split = [(m[1].lower(), m[2]) if (m := _PLAIN.fullmatch(w)) else (w, "") for w in words]
        new = {a for a, b in split if a not in self.parts}
        plain = [a for a in new if a.isalpha() and _PLAIN.fullmatch(a)]
        self._encode_letters(plain)
        others = list(new.difference(plain) | {b for _, b in split if b and b not in self.parts})
        for part, code in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False)):
            self.parts[part] = np.array(code.ids, "<u4").tobytes()
        return [self.parts[a] + self.parts[b] if b else self.parts[a] for a, b in split]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        texts = Texts(column)
        words = texts.words()
        hashes, first, at = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.ids) > CACHED_WORDS:
            self.known, self.parts, self.ids = {}, {}, []
        slots = [self.known.get(h, -1) for h in hashes.tolist()]
        new = [i for i, s in enumerate(slots) if s < 0]
        data = texts.data.tobytes()
        spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
        for i, ids in zip(new, self._encode([data[a:b].decode() for a, b in spans])):
            slots[i] = self.known[int(hashes[i])] = len(self.ids)
            self.ids.append(ids)
        codes = [self.ids[s] for s in slots]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        flat = np.frombuffer(b"".join(codes), "<u4")
        size = sizes[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        shift = np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], size)
        return flat[np.arange(len(shift)) + shift], np.diff(ends[words.first])


@lru_cache(1)
def _word_ids(settings: str) -> WordIds:
    """One encoder for all tasks of a Python worker, so that they share its tokenizer and word cache."""
    return WordIds(settings)


def token_pieces(docs: DataFrame, settings: str, doc: str, text: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids, closed by ``END_ID``, into pieces of at most ``capacity``.

    ``settings`` is the tokenizer's file as text; tasks get it from Spark. Returns ``doc``, ``piece`` (from 0), ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit).
    A null or empty text is the end id alone.
    """
    ensure_workers_import(docs.sparkSession)
    kind = docs.schema[doc].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(shared.value)
        for batch in sliced(batches, "text"):
            ids, counts = encode(batch.column(1))
            ends = np.cumsum(counts)
            closed = np.insert(ids, ends, END_ID).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
            start = piece * capacity
            length = np.minimum(counts[row] - start, capacity)
            offsets = np.concatenate([[0], np.cumsum(length)]) * 4
            blobs = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(closed.tobytes())]
            )
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length)]
            yield pa.RecordBatch.from_arrays([*columns, blobs.cast(pa.binary())], ["doc", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, f"doc {kind}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Place runs of equal lengths, longest first, each into the smallest gap that holds it.

    Returns steps (length, first rank, first sequence, offset), sorted by length and rank, and the number
    of sequences. Ranks and sequences of a step count on together.
    """
    steps = []
    gaps: list[int] = []  # sizes that some open sequence has left, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of sequences (first, number)
    opened = 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                full, rest = divmod(left, capacity // length)
                for number, fill in ((full, capacity // length), (1, rest)):
                    if number and fill:
                        for k in range(fill):
                            steps.append((length, rank + k * number, opened, k * length))
                        leave(capacity - fill * length, opened, number)
                        opened, rank = opened + number, rank + number * fill
                break
            gap = gaps[at]
            first, number = runs[gap].pop()
            used = min(number, left)
            if used < number:
                runs[gap].append((first + used, number - used))
            elif not runs[gap]:
                del runs[gap], gaps[at]
            steps.append((length, rank, first, capacity - gap))
            leave(gap - length, first, used)
            rank, left = rank + used, left - used
    return np.array(sorted(steps), np.int64).reshape(-1, 4), opened


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: places of all rows in as few sequences as best fit finds.

    Lengths are 1 to ``capacity``. ``order`` ranks rows of equal length; rows equal in it too are
    interchangeable. Equal lengths, however many, are ranked over many tasks. An empty table stays empty.
    """
    spark = pieces.sparkSession
    ensure_workers_import(spark)
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # one row per length at most
    steps, _ = best_fit(counts, capacity)
    plan = spark.sparkContext.broadcast(steps)
    ranked = dense_keys(pieces, [F.col(c).asc_nulls_first() for c in order], "_rank", [length])
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = plan.value
        keys = (steps[:, 0] << 48) + steps[:, 1]
        for batch in batches:
            names = batch.schema.names
            size, rank = (batch.column(names.index(c)).to_numpy(zero_copy_only=False) for c in (length, "_rank"))
            at = np.searchsorted(keys, (size.astype(np.int64) << 48) + rank - 1, side="right") - 1
            sequence = steps[at, 2] + rank - 1 - steps[at, 1]
            kept = [(c, batch.column(i)) for i, c in enumerate(names) if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*[x for _, x in kept], pa.array(sequence), pa.array(steps[at, 3])], [*[c for c, _ in kept], "sequence_id", "offset"]
            )

    return ranked.mapInArrow(place, schema)


def tokenizer_settings(folder: str | None = None) -> str:
    """The word tokenizer's settings from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """The pieces of ``token_pieces``, ids included, each with ``ids_crc32`` and its place in the packed sequences.

    A sequence is the ``ids`` of its ``sequence_id`` put together by ``offset``. Only lengths and
    checksums are sorted for packing; the ids are written once and joined to their places. Rows that
    repeat an id are packed as documents of their own.
    """
    cut = token_pieces(docs, tokenizer_settings(folder), doc, text)
    pieces = checkpointed(cut.withColumn("_row", F.monotonically_increasing_id()))
    lengths = pieces.select("_row", "doc", "piece", "length", F.crc32("ids").alias("ids_crc32"))
    places = pack(checkpointed(lengths), ["doc", "piece", "ids_crc32"]).select("_row", "ids_crc32", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row").withColumnRenamed("doc", doc)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place in the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
