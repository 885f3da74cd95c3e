import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlayer.llm import packing
from tests.llm.made_up import DOCUMENTS, documents


def test_word_ids_equal_the_tokenizer(spark, odd):
    texts = [r[1] for r in documents(n=200)]
    texts += [r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").limit(300).collect()]
    settings = packing.tokenizer_settings()
    ids, counts = packing.WordIds(settings)(pa.array(texts))
    plain = [e.ids for e in Tokenizer.from_str(settings).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in plain]
    assert ids.tolist() == [i for x in plain for i in x]


def test_pieces_rebuild_the_documents_and_sequences_have_no_holes(spark):
    rows = documents(n=200)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = packing.pack_documents(docs).collect()
    whole = Tokenizer.from_str(packing.tokenizer_settings())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        cut = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], zlib.crc32(r["ids"])) for r in own] == [
            (i, 4096 * i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(cut)
        ]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 4096) + 2


def test_sequences_hold_the_ids_of_every_row(spark):
    rows = [*documents(n=80), *documents(n=80)[:30], *documents(2, 40)]  # ids repeat, with equal and with other texts
    sequences = defaultdict(dict)
    for r in packing.pack_documents(spark.createDataFrame(rows, DOCUMENTS)).collect():
        sequences[r["sequence_id"]][r["offset"]] = r["ids"]
    ids = [i for s in sequences.values() for _, x in sorted(s.items()) for i in np.frombuffer(x, "<u4").tolist()]
    whole = Tokenizer.from_str(packing.tokenizer_settings())
    want = [i for _, text, *_ in rows for i in [*whole.encode(text or "", add_special_tokens=False).ids, 1]]
    assert sorted(ids) == sorted(want)


def test_report_has_the_checksum_of_the_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = {(r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in packing.pack_documents(docs).collect()}
    assert {(r["doc_id"], r["piece"], r["ids_crc32"]) for r in packing.packing_report(spark, sf0001).collect()} == want


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_one_document_at_a_time(seed):
    rng = np.random.default_rng(seed)
    sizes = sorted(rng.integers(1, 101, 400).tolist(), reverse=True)
    gaps = []
    for size in sizes:
        fit = min((g for g in gaps if g >= size), default=None)
        gaps.append((fit if fit is not None else 100) - size)
        if fit is not None:
            gaps.remove(fit)
    values, counts = np.unique(sizes, return_counts=True)
    steps, opened = packing.best_fit(dict(zip(values.tolist(), counts.tolist())), 100)
    assert opened == len(gaps)


def test_empty_table_and_one_length(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
    same = packing.pack(spark.range(1000).selectExpr("id", "3L as length"), ["id"], capacity=10)
    assert same.select("sequence_id").distinct().count() == 334
