from collections import Counter

import pytest

from starlayer.llm import mixing
from tests.llm.made_up import DOCUMENTS, documents, words


def test_targets_reshare_the_excess():
    assert mixing.targets([10, 10, 10], [1, 1, 1], 30, 2) == [10, 10, 10]
    assert mixing.targets([1, 10, 30], [3, 1, 2], 41, 2) == pytest.approx([2, 13, 26])
    assert mixing.targets([1, 1], [3, 1], 100, 2) == [2, 2]
    assert mixing.targets([], [], 0, 2) == []


def test_sources_come_near_their_targets(spark):
    rows = documents(n=500)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert copies == Counter(r["doc_id"] for r in mixing.mix_documents(docs).collect())
    sizes = {s: sum(len(words(r[1])) for r in rows if r[2] == s) for s in ("a", "b", "ä", None)}
    goals = mixing.targets(list(sizes.values()), [3, 1, 2, 3], 1.5 * sum(sizes.values()), 2)
    longest = max(len(words(r[1])) for r in rows)
    for source, goal in zip(sizes, goals):
        taken = sum(copies[r[0]] * len(words(r[1])) for r in rows if r[2] == source)
        assert abs(taken - goal) <= longest
        rate = goal / sizes[source]
        assert all(int(rate) <= copies[r[0]] <= int(rate) + 1 for r in rows if r[2] == source)


def test_extra_copies_have_the_fraction_as_their_probability(spark):
    rows = spark.range(200).selectExpr("id as doc", "'s' as source", "1L + id as size")
    hits = Counter()
    for seed in range(12):
        for r in mixing.repetitions(rows, "doc", "source", "size", share=1.25, seed=seed).collect():
            hits[r["doc"]] += r["copies"] - 1
    assert sum(hits.values()) == pytest.approx(12 * 50, abs=12)
    assert max(hits.values()) < 10


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
