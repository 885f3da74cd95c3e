"""Byte-pair encoding and decoding with a deterministic automaton compiled from the merge list.

The automaton reads tokens: its state is the token read last, and an arc leads to every token that may
follow. At first all bytes follow each other. Each merge, in order, then adds its gadget: a new token
that is entered like its left part and left like its right part, and no arc from the left part to the
right one any more. Later tokens inherit what is missing from the parts at their edges, so numbered in
order of inheritance the missing arcs of a gadget form a block of states by tokens, and the whole
automaton is one sorted list of the edges of such blocks.

Every string has exactly one path through the automaton, and so has each of its beginnings. Encoding a
word extends these paths byte by byte; decoding writes the bytes that label the arcs.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starlayer.config import ensure_workers_import
from starlayer.llm.arrays import sliced

CACHED_WORDS = 200_000
WORDS_AT_ONCE = 8192
WINDOW = 1024  # bytes of each word that are looked at together

# How the tokenizer splits a text before it merges: contractions, letters, digits, marks, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary: printable ones for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _numbered(part: list[int], rank: list[int]) -> tuple[list[int], list[int], list[list[int]]]:
    """Number tokens so that each is followed by those that extend it, the latest first.

    ``part`` names the token that each one extends, or -1. Returns numbers, the end of each token's
    family, and its direct extensions.
    """
    heirs: list[list[int]] = [[] for _ in part]
    todo = []
    for t in sorted(range(len(part)), key=lambda t: -rank[t]):
        (heirs[part[t]] if part[t] >= 0 else todo).append(t)
    number, size, order = [0] * len(part), [1] * len(part), []
    while todo:
        t = todo.pop()
        number[t] = len(order)
        order.append(t)
        todo.extend(reversed(heirs[t]))
    for t in reversed(order):
        if part[t] >= 0:
            size[part[t]] += size[t]
    return number, [n + s for n, s in zip(number, size)], heirs


def _stand_together(a: int, b: int, left: list[int], right: list[int], rank: list[int], known: dict[tuple[int, int], int]) -> bool:
    """Whether the border between two tokens outlives all merges that make them; ``known`` ranks the merges so far.

    Undoes the two tokens from the latest merge on, and looks at the tokens that then meet at the border.
    """
    while rank[a] >= 0 or rank[b] >= 0:
        if rank[a] > rank[b]:
            until, a = rank[a], right[a]
        else:
            # Of equal merges the first in the text comes first, and the border lies before this one.
            until, b = rank[b] + 1, left[b]
        if known.get((a, b), until) < until:
            return False
    return True


class MergeAutomaton:
    """The compiled automaton, with the ids of words met before; ``labels`` are the bytes of each id."""

    def __init__(self, settings: str):
        import regex

        made = json.loads(settings)
        vocabulary, merges = made["model"]["vocab"], made["model"]["merges"]
        letters = byte_letters()
        size = 1 + max(vocabulary.values())
        self.labels: dict[int, bytes] = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        left, right, rank = [-1] * size, [-1] * size, [-1] * size
        pairs: dict[tuple[int, int], int] = {}
        idle = set()  # tokens that no text contains, as earlier merges always part their halves
        for r, pair in enumerate(merges):
            halves = pair.split(" ") if isinstance(pair, str) else pair
            a, b, token = (vocabulary[t] for t in (*halves, "".join(halves)))
            if a in idle or b in idle or not _stand_together(a, b, left, right, rank, pairs):
                idle.add(token)
                continue
            left[token], right[token], rank[token] = a, b, r
            pairs[a, b] = r
        self.size = size
        self.edges = self._compile(pairs, left, right, rank)
        self.arcs, self.nodes, self.ends = self._spell({t: x for t, x in self.labels.items() if t not in idle})
        self.lengths = np.zeros(size, np.int64)
        self.lengths[list(self.labels)] = [len(x) for x in self.labels.values()]
        self.longest = int(self.lengths.max())
        self.special = {a["content"]: a["id"] for a in made["added_tokens"]}
        if any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in made["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        longest = sorted(self.special, key=len, reverse=True)
        self.at_special = regex.compile(f"({'|'.join(map(regex.escape, longest)) or '(?!)'})")
        self.words = regex.compile(SPLIT)
        self.known: dict[str | int, bytes] = {}

    def _compile(self, pairs: dict[tuple[int, int], int], left: list[int], right: list[int], rank: list[int]) -> np.ndarray:
        """Edges of the missing arcs on the line ``state * size + follower``: odd places end a gap."""
        state, last_state, as_end = _numbered(right, rank)
        follower, last_follower, as_start = _numbered(left, rank)
        self.state, self.follower = np.array(state), np.array(follower)
        blocks = np.empty((len(pairs), 4), np.int64)
        for i, ((a, b), r) in enumerate(pairs.items()):
            # Tokens that took the part in before this merge lost it as their edge.
            later = bisect_right(as_end[a], -r - 1, key=lambda t: -rank[t])
            states = last_state[as_end[a][later - 1]] if later else state[a] + 1
            # In a row of one repeated part the first two merge, so a pair of them is no start after a third.
            later = bisect_right(as_start[b], -r if a == b else -r - 1, key=lambda t: -rank[t])
            followers = last_follower[as_start[b][later - 1]] if later else follower[b] + 1
            blocks[i] = state[a], states, follower[b], followers
        height = blocks[:, 1] - blocks[:, 0]
        row = np.repeat(blocks[:, 0] - np.cumsum(height) + height, height) + np.arange(height.sum())
        start, end = (row * self.size + np.repeat(blocks[:, i], height) for i in (2, 3))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(end[order])
        opens = np.append(True, start[1:] > reach[:-1]) if len(start) else np.empty(0, bool)
        closes = np.append(opens[1:], True) if len(start) else opens
        return np.column_stack([start[opens], reach[closes]]).ravel().astype(np.min_scalar_type(self.size**2))

    @staticmethod
    def _spell(labels: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A prefix tree of all labels: sorted arcs (node and byte), their nodes, and the token that ends in each node."""
        arcs, ends = {}, [-1]
        for token, label in labels.items():
            node = 0
            for byte in label:
                key = node << 8 | byte
                if key not in arcs:
                    arcs[key] = len(ends)
                    ends.append(-1)
                node = arcs[key]
            ends[node] = token
        keys = np.array(sorted(arcs), np.min_scalar_type(len(ends) << 8))
        return keys, np.array([arcs[k] for k in keys.tolist()], np.int64), np.array(ends, np.int64)

    def _matches(self, data: np.ndarray, left: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens that begin at ``starts`` and end within their word: start, end and token."""
        found, at, node = [(starts[:0],) * 3], starts, np.zeros(len(starts), np.int64)
        for depth in range(self.longest):
            inside = left[starts] > depth
            starts, node = starts[inside], node[inside]
            key = (node << 8 | data[starts + depth]).astype(self.arcs.dtype)
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            goes = self.arcs[at] == key
            starts, node = starts[goes], self.nodes[at[goes]]
            token = self.ends[node]
            ends = token >= 0
            found.append((starts[ends], starts[ends] + depth + 1, token[ends]))
            if not len(starts):
                break
        return tuple(np.concatenate(x) for x in zip(*found))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that the split does not cut, as little-endian 32-bit numbers; all words advance together."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        closes = np.cumsum(sizes)
        offset = np.arange(len(data)) - np.repeat(closes - sizes, sizes)
        left = np.repeat(sizes, sizes) - offset
        last = np.full(len(data) + 1, -1)  # the token that closes the path of each beginning, by its end
        for begin in range(0, int(sizes.max(initial=0)), WINDOW):
            start, end, token = self._matches(data, left, np.flatnonzero((offset >= begin) & (offset < begin + WINDOW)))
            order = np.argsort(offset[start], kind="stable")
            start, end, token = start[order], end[order], token[order]
            steps = np.searchsorted(offset[start], np.arange(begin, begin + WINDOW + 1))
            for step, (a, b) in enumerate(zip(steps[:-1], steps[1:]), begin):
                if a == b:
                    break
                to, by = end[a:b], token[a:b]
                if step:
                    free = last[to] < 0
                    to, by = to[free], by[free]
                    arc = self.state[last[start[a:b][free]]] * self.size + self.follower[by]
                    goes = np.searchsorted(self.edges, arc.astype(self.edges.dtype), side="right") % 2 == 0
                    to, by = to[goes], by[goes]
                last[to] = by
        at, opens, found = closes, closes - sizes, [(closes[:0], closes[:0])]
        while len(at):
            found.append((at, last[at]))
            at = at - self.lengths[last[at]]
            more = at > opens
            at, opens = at[more], opens[more]
        ends, ids = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(ends)
        cuts = 4 * np.searchsorted(ends[order], closes, side="right")
        flat = ids[order].astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    def _split(self, text: str, special: bool) -> list[str | int]:
        """The words of a text; special tokens come as their ids."""
        if not special or not self.at_special.search(text):
            return self.words.findall(text)
        out: list[str | int] = []
        for i, part in enumerate(self.at_special.split(text)):
            out += [self.special[part]] if i % 2 else self.words.findall(part)
        return out

    def encode(self, texts: list[str], special: bool = True) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; ``special`` turns special tokens' strings into their ids."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known or {i: np.array([i], "<i4").tobytes() for i in self.special.values()}
        split = [self._split(t, special) for t in texts]
        new = list(set().union(*split).difference(known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            known.update(zip(some, self.encode_words([w.encode() for w in some])))
        self.known = known
        return [b"".join([known[w] for w in words]) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text that the arcs of ``ids`` spell; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        labels = self.labels
        return b"".join([labels.get(i, b"") for i in ids]).decode("utf-8", "replace")


    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """``decode`` for each list of ids, one at a time."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([self.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())


def tokenizer_settings(folder: str | None = None) -> str:
    """The byte-level tokenizer's settings from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, settings: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """The input rows with their text's token ids in the new column ``ids``, an array of int.

    A null or empty text has no tokens. Strings of special tokens become those tokens. ``decoded`` names one
    more column for the text that the ids give back, to compare without a second pass. The automaton is
    compiled once and sent to the tasks, which need no file.
    """
    spark = docs.sparkSession
    ensure_workers_import(spark)
    shared = spark.sparkContext.broadcast(MergeAutomaton(settings))
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in sliced(batches, text):
            codes = automaton.encode([t or "" for t in batch.column(at).to_pylist()])
            offsets = np.append(0, np.cumsum([len(c) for c in codes]) // 4).astype(np.int32)
            new = {ids: pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(codes), "<i4")))}
            if decoded:
                new[decoded] = automaton.decode_column(new[ids])
            yield pa.RecordBatch.from_arrays([*batch.columns, *new.values()], [*batch.schema.names, *new])

    added = [StructField(ids, ArrayType(IntegerType()))] + ([StructField(decoded, StringType())] if decoded else [])
    return docs.mapInArrow(encode, StructType([*docs.schema, *added]))


def decode_tokens(tokens: DataFrame, settings: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The input rows with the text of their token ids in the new column ``text``; null ids give an empty text."""
    spark = tokens.sparkSession
    ensure_workers_import(spark)
    shared = spark.sparkContext.broadcast(MergeAutomaton(settings))
    at = tokens.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = shared.value.decode_column(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text])

    return tokens.mapInArrow(decode, StructType([*tokens.schema, StructField(text, StringType())]))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, tokenizer_settings(), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
