import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starlayer.llm import token_alignment
from starlayer.llm.byte_bpe import byte_letters, tokenizer_settings
from tests.llm.made_up import DOCUMENTS, documents


def aligned(docs):
    """The whole result from the libraries' own tokens and a loop over every byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()

    def ends(labels):
        at, out = 0, {}
        for i, label in enumerate(labels):
            at += len(label)
            out[at] = i
        return out

    found, links = {}, Counter()
    for doc, text in docs:
        found[doc] = ([], [], [], [])
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        end_a, end_b = ends(bytes_a), ends(bytes_b)
        groups, own, x, y = [], [], 0, 0
        for end in sorted(end_a.keys() & end_b.keys()):
            i, j = end_a[end] + 1, end_b[end] + 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            own.append((a[i - 1], b[j - 1]))
            x, y = i, j
        links.update(own)
        found[doc] = (a, b, groups, own)
    highest = {}
    for (_, b), n in links.items():
        highest[b] = max(n, highest.get(b, 0))
    return {
        doc: (len(a), len(b), len(groups), len(own), sum(links[x] == highest[x[1]] for x in own), sum(links[x] for x in own), ";".join(groups))
        for doc, (a, b, groups, own) in found.items()
    }


@pytest.mark.parametrize("fan_in", [token_alignment.FAN_IN, 2])
def test_alignment_equals_brute_force(spark, monkeypatch, fan_in):
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    rows = documents(11, 90)
    rows += [(10_000 + i, t, None, None, None) for i, t in enumerate(["▁ odd", "ﬁ ligature", "two  spaces ", "\x00\x01", "<s> </s> <0x41>", "😀" * 5])]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(9)
    got = token_alignment.align_tokens(docs, tokenizer_settings(), token_alignment.piece_model())
    want = aligned([r[:2] for r in rows])
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert sum(w[0] > 0 for w in want.values()) > 60


def test_report_on_the_odd_tables(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    digest = lambda s: s and hashlib.sha256(s.encode()).hexdigest()
    want = {doc: (*w[:-1], digest(w[-1])) for doc, w in aligned(docs).items()}
    assert {r[0]: tuple(r[1:]) for r in token_alignment.alignment_report(spark, odd).collect()} == want


def test_empty_and_blank_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, None)], "doc_id long, text string")
    align = lambda d: token_alignment.align_tokens(d, tokenizer_settings(), token_alignment.piece_model())
    assert [tuple(r[1:]) for r in align(docs).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert align(docs.limit(0)).count() == 0
