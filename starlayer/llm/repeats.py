"""Find stretches of text that occur elsewhere, by content-defined anchors.

A window is ``length`` consecutive units (words or bytes) of one text. Its anchor is the gram with the
smallest hash inside it, so equal windows have equal anchors wherever they stand, and neighbouring
windows mostly share theirs. Documents first meet on anchors alone: one small row for a run of
windows. Only runs whose anchor occurs again send their content, to be compared window by window,
one anchor at a time. An anchor with very many occurrences is split over salts by document; windows
not settled within a salt meet once more by their own hash. The few anchors that hold a large share of
all runs are known to every task, so that their runs are spread before they meet the counts as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed, ensure_workers_import
from starlayer.llm.arrays import Texts, byte_window_hashes, owners, sliced, window_hashes, window_minima

SALT_ROWS = 10_000
HOT_ANCHORS = 10_000  # at most so many anchors hold one in HOT_ANCHORS of the repeated runs each
_CHUNK = 1 << 16
_BATCH = 1 << 20
_SLICE = 1 << 20
_PLACE = np.uint64((1 << 31) - 1)


class WordUnits:
    """Texts as word hashes; content sent on is the hashes of whole windows."""

    def __init__(self, texts: Texts):
        words = texts.words()
        self.first, self.values = words.first, words.hashes()

    def windows(self, a: int, b: int, length: int) -> np.ndarray:
        return window_hashes(self.values[a:b], length)

    def content(self, a: int, n: int, length: int) -> bytes:
        return self.windows(a, a + n + length - 1, length).tobytes()

    @staticmethod
    def read(content: bytes, length: int) -> np.ndarray:
        return np.frombuffer(content, np.uint64)


class ByteUnits:
    """Texts as UTF-8 bytes; content sent on is the bytes themselves."""

    def __init__(self, texts: Texts):
        self.first, self.data = texts.starts, texts.data

    def windows(self, a: int, b: int, length: int) -> np.ndarray:
        return byte_window_hashes(self.data[a:b], length)

    def content(self, a: int, n: int, length: int) -> bytes:
        return self.data[a : a + n + length - 1].tobytes()

    @staticmethod
    def read(content: bytes, length: int) -> np.ndarray:
        return byte_window_hashes(np.frombuffer(content, np.uint8), length)


class Rule(NamedTuple):
    """What counts as a repeat: windows of ``length`` units, anchored by grams of ``gram`` units.

    ``earlier``: the window also starts in a document with a smaller id; otherwise anywhere else.
    """

    units: type
    length: int
    gram: int
    earlier: bool


def anchor_runs(units, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor: text number, first window, number of windows, anchor."""
    owner = owners(units.first).astype(np.int32)
    for a in range(0, len(owner) - length + 1, _CHUNK):
        b = min(len(owner), a + _CHUNK + length - 1)
        grams = units.windows(a, b, gram)
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        at = (window_minima(placed, length - gram + 1) & _PLACE).astype(np.int64)
        text = owner[a : a + len(at)]
        whole = np.flatnonzero(text == owner[a + length - 1 : b])
        if len(whole):
            new = np.concatenate([[True], (np.diff(at[whole]) != 0) | (np.diff(text[whole]) != 0)])
            start = np.flatnonzero(new)
            n = np.diff(np.append(start, len(whole)))
            first = whole[start]
            yield text[first], first + a - units.first[text[first]], n, grams[at[first]]


def _runs(docs: DataFrame, rule: Rule) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", _SLICE):
            for text, start, n, anchor in anchor_runs(rule.units(Texts(batch.column(2))), rule.length, rule.gram):
                ids = [batch.column(i).take(pa.array(text)) for i in (0, 1)]
                values = [pa.array(start), pa.array(n.astype(np.int32)), pa.array(anchor.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*ids, *values], ["doc", "version", "start", "n", "anchor"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc {kind}, version long, start long, n int, anchor long")


def _contents(marked: DataFrame, rule: Rule) -> DataFrame:
    """One row of content for each run that a text is marked with."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", _SLICE):
            units = rule.units(Texts(batch.column(2)))
            runs = batch.column(3).flatten()
            counts = np.diff(np.asarray(batch.column(3).offsets)) if batch.num_rows else np.empty(0, int)
            text = np.repeat(np.arange(batch.num_rows), counts)
            start, n = (runs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            content = [units.content(a, k, rule.length) for a, k in zip((units.first[text] + start).tolist(), n.tolist())]
            ids = [batch.column(i).take(pa.array(text)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*ids, *(runs.field(i) for i in range(4)), pa.array(content, pa.binary())],
                ["doc", "version", "start", "n", "anchor", "salt", "content"],
            )

    kind = marked.schema["doc"].dataType.simpleString()
    return marked.mapInArrow(cut, f"doc {kind}, version long, start long, n int, anchor long, salt int, content binary")


def _spans(flags: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags that do not cross rows of ``n`` flags: row, first flag in the row, one after the last."""
    row = np.repeat(np.arange(len(n)), n)
    before = np.cumsum(n) - n
    edge = np.flatnonzero(np.diff(row, prepend=-1))
    last = np.zeros(len(flags), bool)
    last[edge] = True
    first = np.flatnonzero(flags & (last | ~np.concatenate([[False], flags[:-1]])))
    after = np.concatenate([last[1:], [True]])
    end = np.flatnonzero(flags & (after | ~np.concatenate([flags[1:], [False]])))
    return row[first], first - before[row[first]], end + 1 - before[row[end]]


def _compared(contents: DataFrame, rule: Rule) -> DataFrame:
    """Repeated spans (``window`` null), and windows of salted anchors still to be compared (``open``: could go)."""
    names = ["doc", "version", "start", "end", "anchor", "window", "open"]

    def settle(rows: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        windows = np.concatenate([rule.units.read(r[6], rule.length) for r in rows])
        n = np.array([r[3] for r in rows])
        owner = np.repeat(np.arange(len(rows)), n)
        _, same, often = np.unique(windows, return_inverse=True, return_counts=True)
        if rule.earlier:
            _, rank = np.unique(np.array([r[0] for r in rows]), return_inverse=True)
            rank = rank[owner]
            lowest = np.full(len(often), len(rows))
            np.minimum.at(lowest, same, rank)
            repeated = rank > lowest[same]
        else:
            repeated = often[same] > 1
        start = np.array([r[2] for r in rows])
        row, a, b = _spans(repeated, n)
        salted = np.array([r[5] >= 0 for r in rows])[owner]
        once = np.zeros(len(windows), bool)
        once[np.unique(same, return_index=True)[1]] = True
        rest = np.flatnonzero(salted & (~repeated | once)) if not rule.earlier else np.flatnonzero(salted & ~repeated)
        at = start[owner[rest]] + rest - (np.cumsum(n) - n)[owner[rest]]
        every = np.concatenate([row, owner[rest]])
        ids = [pa.array([rows[i][0] for i in every], kind), pa.array([rows[i][1] for i in every], pa.int64())]
        ends = np.concatenate([start[row] + b + rule.length - 1, at + rule.length])
        nothing = pa.nulls(len(row), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                *ids, pa.array(np.concatenate([start[row] + a, at])), pa.array(ends),
                pa.concat_arrays([nothing, pa.array([rows[i][4] for i in owner[rest]], pa.int64())]),
                pa.concat_arrays([nothing, pa.array(windows[rest].astype(np.int64))]),
                pa.array(np.concatenate([np.ones(len(row), bool), ~repeated[rest]])),
            ],
            names,
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            kind = batch.schema.field("doc").type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > _BATCH and row[4:6] != rows[-1][4:6]:
                    yield from settle(rows, kind)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[6])
        if rows:
            yield from settle(rows, kind)

    kind = contents.schema["doc"].dataType.simpleString()
    by_anchor = contents.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
    return by_anchor.mapInArrow(compare, f"doc {kind}, version long, start long, end long, anchor long, window long, open boolean")


def with_repeats(docs: DataFrame, rule: Rule) -> DataFrame:
    """``doc``, ``version``, ``text`` and ``spans`` (start, end; may overlap; null if none) of ``docs`` (doc, text).

    Spans count units from the start of the text. ``version`` tells texts under one id apart. Rows with
    a null id have no spans and are no one's repeat.
    """
    ensure_workers_import(docs.sparkSession)
    docs = docs.select("doc", F.xxhash64("text").alias("version"), "text")
    runs = _runs(docs, rule).where("doc is not null")
    ends = [F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n_runs")]
    again = checkpointed(runs.groupBy("anchor").agg(*ends).where("low < high" if rule.earlier else "n_runs > 1").select("anchor", "n_runs"))
    salts = F.ceil(F.col("n_runs") / SALT_ROWS).cast("int")
    salt = F.when(salts > 1, F.pmod(F.xxhash64("doc", "start"), salts)).otherwise(-1).cast("int").alias("salt")
    run = F.struct("start", "n", "anchor", salt)
    total = again.agg(F.sum("n_runs")).first()[0] or 0
    often = (salts > 1) & (F.col("n_runs") * HOT_ANCHORS >= total)
    hot = F.broadcast(again.where(often).select("anchor", salts.alias("spread")))
    place = F.coalesce(F.pmod(F.xxhash64("doc", "start"), "spread"), F.lit(0)).cast("int")
    runs = runs.join(hot, "anchor", "left").withColumn("place", place)
    places = F.explode(F.sequence(F.lit(0), F.when(often, salts - 1).otherwise(0))).alias("place")
    marks = runs.join(again.select("anchor", "n_runs", places), ["anchor", "place"]).groupBy("doc", "version").agg(F.collect_set(run).alias("runs"))
    # Both joins read one shuffle of the texts.
    marked = docs.join(marks, ["doc", "version"], "left").select("doc", "version", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), F.coalesce("runs", F.array().cast(marks.schema["runs"].dataType)).alias("runs"))
    found = _compared(_contents(marked, rule), rule)
    settled = F.when(F.col("window").isNull(), F.xxhash64("doc", "start"))
    meet = Window.partitionBy("anchor", "window", settled)
    other = F.min("doc").over(meet) < F.col("doc") if rule.earlier else F.count("*").over(meet) > 1
    spans = found.withColumn("repeated", F.col("window").isNull() | other).where("repeated and open")
    by_doc = spans.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(by_doc, ["doc", "version"], "left")


def without_spans(batch: pa.RecordBatch, first: np.ndarray, size: int) -> np.ndarray:
    """Flags of the units that the batch's ``spans`` leave; ``first`` counts units before each text."""
    spans = batch.column(batch.schema.get_field_index("spans"))
    counts = np.asarray(pc.fill_null(pc.list_value_length(spans), 0))
    base = np.repeat(first[:-1], counts)
    a, b = (spans.flatten().field(i).to_numpy(zero_copy_only=False) + base for i in (0, 1))
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, a, 1)
    np.add.at(depth, b, -1)
    return np.cumsum(depth[:-1]) == 0
