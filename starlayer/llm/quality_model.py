"""Quality and toxicity scores learned from overlapping heuristics instead of hand-made labels.

Simple labellers vote on every text or abstain. Expectation-maximisation over the counts of all vote
patterns estimates how accurate each labeller is, which turns a pattern into a probability. Those
posterior labels train a linear scorer over hashed word features, and the scorer judges every text.
Annotations, where some texts have them, are one more labeller: they sharpen the posteriors of those
texts, and the scorer carries what they say to words that no heuristic knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.config import ensure_workers_import
from starlayer.llm.arrays import Texts, Words, mix, owners, sliced
from starlayer.llm.quality_rules import STOP_WORDS

SAMPLE = 3000  # texts with posterior labels that the scorers are fitted on, and as many annotated ones
ANNOTATED = 0.98  # how often an annotation is right
BUCKETS = 1 << 20

# Words of personal abuse; each is a labeller of its own.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "clown",
    "pathetic", "worthless", "disgusting", "coward", "imbecile", "fool",
)

GOOD, BAD, ABSTAIN = 1, 0, 2


@lru_cache
def _hashes(words: tuple[str, ...]) -> np.ndarray:
    return Texts(pa.array(words)).words().hashes()


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of different words of each text."""
    owner = owners(first)
    own = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    return np.bincount(owner[np.unique(own, return_index=True)[1]], minlength=len(first) - 1)


def _bare(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hashes of the words without one trailing mark, so that 'fool.' counts as 'fool'."""
    last = words.texts.data[np.maximum(words.end - 1, 0)]
    marked = np.flatnonzero(np.isin(last, np.frombuffer(b".,;:!?", np.uint8)) & (words.end - words.start > 1))
    cut = object.__new__(Words)
    cut.texts, cut.start, cut.end, cut.first = words.texts, words.start[marked], words.end[marked] - 1, words.first
    out = hashes.copy()
    out[marked] = cut.hashes()
    return out


def _vote(value: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)) + 0 * value.astype(np.int64)


def votes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Votes on quality (one column per labeller) and on toxicity (one per insult) for each text."""
    texts = Texts(column)
    words = texts.words()
    first, hashes = words.first, words.hashes()
    n = np.maximum(words.counts, 1)
    stops = _per_text(np.isin(hashes, _hashes(STOP_WORDS)), first) / n
    data = texts.data[: texts.size]
    at = texts.starts
    symbols = _per_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), at) / n
    capitals = _per_text((data >= 65) & (data <= 90), at) / np.maximum(_per_text(((data | 32) >= 97) & ((data | 32) <= 122), at), 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again = _per_text(again, first) / n
    length = _per_text(words.end - words.start, first) / n
    distinct = _distinct(hashes, first) / n
    quality = [
        _vote(stops, stops > 0.1, stops < 0.04),
        _vote(symbols, symbols < 0.05, symbols > 0.2),
        _vote(capitals, capitals < 0.3, capitals > 0.6),
        _vote(again, again < 0.1, again > 0.3),
        _vote(distinct, distinct > 0.3, distinct < 0.15),
        _vote(length, (length > 3) & (length < 9), (length < 2) | (length > 15)),
        _vote(n, n >= 30, words.counts < 5),
    ]
    lower = Texts(column, lower=True).words()
    bare = _bare(lower, lower.hashes())
    toxic = [np.where(_per_text(bare == h, first) > 0, BAD, GOOD) for h in _hashes(INSULTS)]
    return np.stack(quality, 1), np.stack(toxic, 1)


def label_model(patterns: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 100) -> np.ndarray:
    """Probability of GOOD for each vote pattern, with the labellers' accuracies estimated from all counts.

    Votes count as independent given the class. The estimate starts from the share of GOOD votes, which
    ties the classes to their names.
    """
    given = (patterns != ABSTAIN).sum(1)
    share = np.where(given > 0, (patterns == GOOD).sum(1) / np.maximum(given, 1), prior)
    good = np.where(share >= 1.0 if prior > 0.9 else share >= 0.75, 0.95, 0.05)
    cases = np.stack([patterns == v for v in (GOOD, BAD, ABSTAIN)], 2)
    for _ in range(rounds):
        weight = np.stack([good, 1 - good]) * counts
        rates = (np.einsum("cp,plv->clv", weight, cases) + 0.5) / (weight.sum(1)[:, None, None] + 1.5)
        prior = np.clip(weight[0].sum() / max(counts.sum(), 1), 0.01, 0.99)
        odds = np.einsum("plv,clv->cp", cases, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(odds[1] - odds[0] + np.log((1 - prior) / prior), -50, 50)))
    return good


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text (words, their beginnings, shapes and immediate repeats), offsets per text."""
    words = Texts(column).words()
    first, hashes, data = words.first, words.hashes(), words.texts.data
    lower = Texts(column, lower=True).words()
    kinds = np.digitize(data, [33, 48, 58, 65, 91, 97, 123, 128])
    shape = kinds[words.start] * 81 + kinds[np.maximum(words.end - 2, words.start)] * 9 + kinds[words.end - 1] if len(hashes) else hashes
    again = np.zeros(len(hashes), np.uint64)
    again[1:] = hashes[1:] == hashes[:-1]
    extra = mix(shape.astype(np.uint64) * np.uint64(2) + again + np.uint64(1))
    start = object.__new__(Words)
    start.texts, start.start, start.end, start.first = lower.texts, lower.start, np.minimum(lower.end, lower.start + 6), first
    every = np.stack([_bare(lower, lower.hashes()), extra, mix(start.hashes())], 1).ravel()
    return (every % np.uint64(BUCKETS)).astype(np.int32), 3 * first


def _scaled(first: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(np.diff(first), 1))


def fit_scorer(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of a logistic scorer (last: intercept); rare classes weigh as much as frequent ones."""
    owner, scale = owners(first), _scaled(first)
    balance = np.where(labels >= 0.5, 0.5 / max((labels >= 0.5).mean(), 1e-9), 0.5 / max((labels < 0.5).mean(), 1e-9)) if len(labels) else labels
    weights, past = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        raw = _per_text(weights[features], first) * scale + weights[-1]
        error = (labels - 1 / (1 + np.exp(-np.clip(raw, -50, 50)))) * balance / max(len(labels), 1)
        step = np.append(np.bincount(features, (error * scale)[owner], BUCKETS), error.sum()) - 1e-6 * weights
        past += step**2
        weights += 0.3 * step / np.sqrt(past)
    return weights


def fit_rare_signs(features: np.ndarray, first: np.ndarray, labels: np.ndarray, least: float = 3.5, error: float = 0.01) -> np.ndarray:
    """Weights of a scorer for a fault that shows in a few words of a long text (last: intercept).

    A feature counts by its log-odds between faulty and clean texts, and only if these reach ``least``;
    the intercept leaves ``error`` of the clean texts on the wrong side.
    """
    own = np.unique(owners(first) * BUCKETS + features)  # each feature once per text
    text, feature = own // BUCKETS, own % BUCKETS
    fault = 1 - labels
    bad, all_bad = np.bincount(feature, fault[text], BUCKETS), fault.sum()
    clean, all_clean = np.bincount(feature, labels[text], BUCKETS), labels.sum()
    share = all_bad / max(len(labels), 1)
    odds = np.log((bad + share + 1e-9) / (all_bad + 1)) - np.log((clean + 1 - share + 1e-9) / (all_clean + 1))
    weights = np.append(np.where(odds > least, -odds, 0), 0)
    raw = _per_text(weights[features], first)[labels >= 0.5]
    weights[-1] = 0.1 - (np.quantile(raw, error) if len(raw) else 0)
    return weights


def score_texts(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", annotations: DataFrame | None = None, sample: int = SAMPLE
) -> DataFrame:
    """Per row ``doc``, ``quality`` and ``civility`` (0 to 1) and ``kept``, set when both reach one half.

    The labellers' accuracies rest on the votes of all texts; the scorers are fitted on at most about ``sample``
    different texts chosen by a hash of their content, however many copies they have. ``annotations`` (``doc``, ``quality`` and ``toxic``, 0 or 1 or null)
    may cover any documents; about ``sample`` of them are used as well. A null or empty text has no features: it gets the
    intercept's score and is not kept. Repeated rows score alike; an empty table gives no rows.
    """
    ensure_workers_import(docs.sparkSession)
    kind = docs.schema[doc].dataType.simpleString()
    docs = docs.select(F.col(doc).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            both = [pa.array(["".join(map(str, v)) for v in group.tolist()]) for group in votes(batch.column(0))]
            yield pa.RecordBatch.from_arrays(both, ["quality", "civility"])

    voted = docs.select("text").mapInArrow(cast_votes, "quality string, civility string")
    counted = voted.groupBy("quality", "civility").count().collect()  # bounded by the number of vote patterns
    total = sum(r["count"] for r in counted)
    posterior = {}
    for name, prior in (("quality", 0.8), ("civility", 0.95)):
        sums: dict[str, int] = {}
        for r in counted:
            sums[r[name]] = sums.get(r[name], 0) + r["count"]
        patterns = np.array([[int(c) for c in p] for p in sums])
        posterior[name] = dict(zip(sums, label_model(patterns, np.array(list(sums.values())), prior))) if sums else {}

    known = docs.sparkSession.createDataFrame([], f"known {kind}, good int, toxic int")
    if annotations is not None:
        known = annotations.select(F.col(doc).alias("known"), F.col("quality").cast("int").alias("good"), F.col("toxic").cast("int").alias("toxic"))
        part = min(1.0, sample / max(known.count(), 1))
        known = known.where(F.pmod(F.xxhash64("known"), F.lit(1 << 30)) < (1 << 30) * part)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            features, first = _features(batch.column(0))
            own = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            both = [["".join(map(str, v)) for v in group.tolist()] for group in votes(batch.column(0))]
            labels = []
            for name, group, column in zip(("quality", "civility"), both, (1, 2)):
                odds = np.array([posterior[name][v] for v in group]).clip(0.05, 0.95)
                said = np.array([np.nan if x is None else x for x in batch.column(column).to_pylist()], float)
                right = np.where(np.isnan(said), 0.5, np.where(said == (name == "quality"), ANNOTATED, 1 - ANNOTATED))
                weight = (right / (1 - right)) ** np.where(np.isnan(said), 1, 2)
                labels.append(pa.array(odds * weight / (odds * weight + 1 - odds)))
            annotated = batch.column(2).is_valid()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.binary()), *labels, annotated], ["features", "quality", "civility", "annotated"]
            )

    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample / max(total, 1))
    # At most about ``sample`` annotations are left, so this side is small whatever the corpus.
    joined = docs.join(F.broadcast(known), F.col("doc") == F.col("known"), "left").where(share | F.col("known").isNotNull())
    # All copies of a text are drawn together; only one of them is sent on.
    drawn = joined.groupBy(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).agg(*[F.max(c).alias(c) for c in ("text", "good", "toxic")])
    learned = drawn.select("text", "good", "toxic").mapInArrow(describe, "features binary, quality double, civility double, annotated boolean").toArrow()
    parts = [np.frombuffer(f, np.int32) for f in learned["features"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    features = np.concatenate([np.empty(0, np.int32), *parts])
    good, civil = (learned[name].to_numpy() for name in ("quality", "civility"))
    said = learned["annotated"].to_numpy(zero_copy_only=False)
    if said.any():
        # Insults in words that no labeller knows pass for civil. What the annotated texts teach about
        # words is one more vote on the others, whose posteriors then count as well.
        part = features[np.repeat(said, np.diff(first))], np.append(0, np.cumsum(np.diff(first)[said]))
        taught = fit_rare_signs(*part, civil[said])
        civil = np.where(~said & (_per_text(taught[features], first) + taught[-1] < 0), np.minimum(civil, 1 - ANNOTATED), civil)
    fits = fit_scorer(features, first, good), fit_rare_signs(features, first, civil)
    weights = docs.sparkSession.sparkContext.broadcast([w.astype(np.float32) for w in fits])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            features, first = _features(batch.column(1))
            sums = [_per_text(w[features].astype(float), first) for w in weights.value]
            raw = [sums[0] * _scaled(first) + weights.value[0][-1], sums[1] + weights.value[1][-1]]
            scores = [1 / (1 + np.exp(-np.clip(r, -50, 50))) for r in raw]
            kept = (scores[0] >= 0.5) & (scores[1] >= 0.5) & (np.diff(first) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores), pa.array(kept)], ["doc", "quality", "civility", "kept"])

    return docs.mapInArrow(score, f"doc {kind}, quality double, civility double, kept boolean")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality and civility of every document, and whether it is fit for training."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_texts(docs, annotations=labels).withColumnRenamed("doc", "doc_id")
