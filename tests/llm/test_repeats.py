import hashlib
from collections import Counter

import pytest

from starlayer.llm import byte_dedup, passage_dedup, repeats
from tests.llm.made_up import DOCUMENTS, documents, words


def merged(flags):
    return sum(f and (i == 0 or not flags[i - 1]) for i, f in enumerate(flags))


def passages(rows, window=50):
    lowest = {}
    for doc, text, *_ in rows:
        ws = words(text)
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i : i + window])
            lowest[key] = min(doc, lowest.get(key, doc))
    out = {}
    for doc, text, *_ in rows:
        ws = words(text)
        gone = [False] * len(ws)
        for i in range(len(ws) - window + 1):
            if lowest[tuple(ws[i : i + window])] < doc:
                gone[i : i + window] = [True] * window
        out[doc] = (len(ws), sum(gone), " ".join(w for w, g in zip(ws, gone) if not g))
    return out


def stretches(rows, window=400):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    often = Counter(hash(t[i : i + window]) for t in texts.values() for i in range(len(t) - window + 1))
    out = {}
    for doc, t in texts.items():
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if often[hash(t[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out[doc] = (len(t), sum(gone), merged(gone), bytes(c for c, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("salt_rows", [repeats.SALT_ROWS, 3])
def test_passages_equal_brute_force(spark, monkeypatch, salt_rows):
    monkeypatch.setattr(repeats, "SALT_ROWS", salt_rows)
    rows = documents(5, 150)
    want = passages(rows)
    assert sum(n > 0 for _, n, _ in want.values()) > 30
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == want


@pytest.mark.parametrize("salt_rows", [repeats.SALT_ROWS, 3])
def test_bytes_equal_brute_force(spark, monkeypatch, salt_rows):
    monkeypatch.setattr(repeats, "SALT_ROWS", salt_rows)
    rows = documents(6, 120)
    want = stretches(rows)
    assert sum(n > 0 for _, n, _, _ in want.values()) > 30
    got = byte_dedup.drop_repeated_bytes(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc"]: (r["n_bytes"], r["n_removed"], len(r["spans"]), bytes(r["kept"])) for r in got} == want


def test_byte_report_equals_brute_force_on_whole_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (n, k, s, hashlib.sha256(kept).hexdigest()) for d, (n, k, s, kept) in stretches(rows).items()}
    assert sum(k > 0 for _, k, _, _ in want.values()) > 100
    assert {r[0]: tuple(r[1:]) for r in byte_dedup.byte_dedup_report(spark, sf001).collect()} == want


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (2, "short"), (5, text)], "doc_id long, text string")
    got = sorted((r["doc"] or 0, r["n_removed"]) for r in passage_dedup.drop_repeated_passages(docs).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (2, 0), (5, 90)]
    size = len(text)
    got = sorted((r["doc"] or 0, r["n_removed"]) for r in byte_dedup.drop_repeated_bytes(docs).collect())
    assert got == [(0, 0), (2, 0), (2, size), (2, size), (5, size)]
    for operator in (passage_dedup.drop_repeated_passages, byte_dedup.drop_repeated_bytes):
        assert operator(docs.limit(0)).count() == 0
