import math
import re
from collections import Counter

import pytest

from starlayer.llm import lexical_search
from tests.llm.made_up import DOCUMENTS, documents


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def ranked(docs, items, k=10):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = 0
            for t in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scores.append((-score, doc))
        out |= {(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"TILE_DOCS": 7, "TILE_ITEMS": 3, "TILE_TERMS": 5, "BLOCK_TERMS": 400}])
def test_ranks_equal_brute_force(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    rows = documents(8, 120)
    items = [(i, r[1]) for i, r in enumerate(documents(8, 70)[3:])] + [(900, "nowhere-else"), (901, None), (902, "a1 b2")]
    got = lexical_search.search(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == ranked([r[:2] for r in rows], items)


def test_report_on_the_odd_tables(spark, odd):
    tables = [[tuple(r) for r in spark.read.parquet(f"{odd}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))]
    items = {}
    for item, text in tables[1]:
        items[item] = f"{items.get(item, '')} {text or ''}"
    assert {tuple(r) for r in lexical_search.benchmark_sources(spark, odd).collect()} == ranked(tables[0], items.items())


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (1, "dog")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "fox"), (7, "cat"), (7, "dog")], "item_id long, text string")
    got = sorted(((r[0] or 0, *r[1:3]) for r in lexical_search.search(docs, items).collect()))
    assert got == [(0, 1, 4), (0, 2, 4), (0, 3, None), (7, 1, 1)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
