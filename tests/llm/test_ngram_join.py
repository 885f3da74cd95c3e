import math

import numpy as np
import pytest

from starlayer.llm import ngram_join
from starlayer.llm.components import connected_components
from tests.llm.made_up import DOCUMENTS, documents, words


def shingles(text, n):
    ws = ["".join(c.lower() if c.isascii() else c for c in w) for w in words(text)]
    return {tuple(ws[i : i + n]) for i in range(max(len(ws) - n + 1, 1))} if ws else set()


def classes(rows, n, percent):
    sets = [(r[0], shingles(r[1], n)) for r in rows]
    label = {d: d for d, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if v == high else v for d, v in label.items()}
    return {d: (len(x), label[d]) for d, x in sets}


@pytest.mark.parametrize(("n", "percent", "seed"), [(4, 85, 1), (5, 80, 2)])
def test_classes_equal_brute_force(spark, n, percent, seed):
    rows = documents(seed, 350)
    want = classes(rows, n, percent)
    assert len({c for _, c in want.values()}) < len(rows) - 40
    got = ngram_join.similar_classes(spark.createDataFrame(rows, DOCUMENTS), n=n, percent=percent).collect()
    assert {r["doc"]: (r["n_shingles"], r["component_id"]) for r in got} == want


def test_odd_tables(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_copy_classes(spark, odd).collect()}
    assert got == classes(rows, 4, 85)


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_similar_sets_hardly_ever_fail_the_first_comparison(spark, percent):
    trees, p = ngram_join.tree_count(percent), percent / 100
    marks = [(k, -1, bytes(trees), bytes(k) + b"x" * (trees - k)) for k in range(trees + 1)]  # pair k agrees in k trees
    pairs = spark.createDataFrame(marks, "a long, b long, fa binary, fb binary")
    kept = {r["a"] for r in ngram_join._alike(pairs, percent).collect()}
    lost = sum(math.comb(trees, k) * p**k * (1 - p) ** (trees - k) for k in range(trees + 1) if k not in kept)
    assert lost <= ngram_join.MISS and len(kept) < trees


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 1000)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in range(0, 200, 3)]
    texts += [" ".join([*base[:165], *[f"v{k}" for k in range(j)], *base[165 + j :]]) for j in range(5, 36, 5)]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = ngram_join.similar_classes(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()
    assert {r["doc"]: (r["n_shingles"], r["component_id"]) for r in got} == classes(rows, 4, 85)


def test_no_task_holds_more_than_two_blocks_of_a_group_with_few_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2000)
    rng = np.random.default_rng(5)
    page = [f"w{i}" for i in range(150)]
    texts = [" ".join([*page, *[f"v{k}" for k in rng.integers(0, 1 << 40, 50)]]) for _ in range(100)]
    texts += [t.rsplit(" ", 5)[0] for t in texts[::9]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc long, text string")
    seen, links = [], ngram_join._links

    def watched(members, n, percent):
        seen.extend(r["count"] for r in members.groupBy("part").count().collect())
        return links(members, n, percent)

    monkeypatch.setattr(ngram_join, "_links", watched)
    groups = docs.selectExpr("doc", "197L as size", "0L as grp")
    found = connected_components(ngram_join._group_links(docs, groups, 4, 85)).collect()
    want = {d: c for d, (_, c) in classes(rows, 4, 85).items()}
    assert {r["node"]: r["component"] for r in found} == {d: c for d, c in want.items() if list(want.values()).count(c) > 1}
    assert max(seen) < len(rows) / 2


def test_prefix_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 120).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(60, 120), replace=False), rng.integers(0, 99, 5).astype(np.uint64)])) for _ in range(80)]
    tree = ngram_join.PrefixTree(sets)
    for i, x in enumerate(sets):
        overlaps = [len(np.intersect1d(x, y)) for y in sets]
        want = [j for j, c in enumerate(overlaps) if 100 * c >= 70 * (len(x) + len(sets[j]) - c)]
        assert tree.similar(i, 70).tolist() == want


def test_one_row_of_each_class_stays(spark):
    rows = documents(4, 150)
    docs = spark.createDataFrame([*rows, (None, rows[8][1], None, None, None), rows[8]], DOCUMENTS)
    kept = ngram_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    want = {d for d, (_, c) in classes(rows, 5, 80).items() if c == d}
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(want) and ids.count(None) == 1
    assert ngram_join.keep_one_of_each_class(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.range(1000, 1002).selectExpr("id", "1000L"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_unrelated_texts_under_one_id_both_stay(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(3, first), (3, second), (3, second), (5, first), (1, f"{second} more")]
    kept = ngram_join.keep_one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, f"{second} more"), (3, first)]
