import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from starlayer.llm import byte_bpe
from tests.llm.made_up import DOCUMENTS, documents

ALPHABETS = ["ab", "aeiou nt", "xXyz", "thein rsg's", " \n\t\r\x1c\x85\xa0", "=-_*.", "0123½٣ ", "éñüabć", "😀👩‍👧", "the <|endoftext|>"]


@pytest.fixture(scope="module")
def settings():
    return byte_bpe.tokenizer_settings()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids(codes):
    return [int.from_bytes(codes[i : i + 4], "little") for i in range(0, len(codes), 4)]


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(0, 60))) for _ in range(n)]
    return texts + [f"{a}<|endoftext|>{b}" for a, b in zip(texts[:50], texts[50:100])]


def test_random_texts_equal_the_library(settings, library, monkeypatch):
    texts = made_up_texts(8000) + ["x" * 3000 + " " * 2500, "the" * 2000]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    automaton = byte_bpe.MergeAutomaton(settings)
    assert [ids(c) for c in automaton.encode(texts)] == want
    monkeypatch.setattr(byte_bpe, "WINDOW", 5)
    automaton.known = {}
    assert [ids(c) for c in automaton.encode(texts)] == want
    assert [automaton.decode(w) for w in want] == texts


def test_every_character_is_split_like_in_the_library(settings, library):
    points = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}{c}! {c} " for c in points[i : i + 500]) for i in range(0, len(points), 500)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids(c) for c in byte_bpe.MergeAutomaton(settings).encode(texts)] == want


def test_special_tokens_can_be_plain_text(settings, library):
    library = Tokenizer.from_str(library.to_str())
    library.encode_special_tokens = True
    text = "end <|endoftext|> of it"
    assert ids(byte_bpe.MergeAutomaton(settings).encode([text], special=False)[0]) == library.encode(text).ids


def test_any_merge_order_over_two_letters():
    """Small merge lists are built into a tokenizer each, so that long chains of merges and runs of one letter meet."""
    rng = random.Random(4)
    letter = {b: c for c, b in byte_bpe.byte_letters().items()}
    for _ in range(60):
        tokens, merges = [letter[b] for b in range(256)], []
        known = [letter[97], letter[98]]
        while len(merges) < 12:
            pair = rng.choice(known), rng.choice(known)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
                known.append("".join(pair))
        made = {"model": {"type": "BPE", "vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges}, "added_tokens": [], "version": "1.0"}
        library = Tokenizer.from_str(json.dumps(made))
        words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)] + ["a" * k for k in range(1, 20)]
        got = byte_bpe.MergeAutomaton(json.dumps(made)).encode_words([w.encode() for w in words])
        assert [ids(c) for c in got] == [library.encode(w).ids for w in words], merges


def test_decoding_keeps_going_at_broken_bytes_and_unknown_ids(settings, library):
    rng = random.Random(5)
    automaton = byte_bpe.MergeAutomaton(settings)
    for _ in range(300):
        some = [rng.choice([rng.randrange(256), rng.randrange(50257)]) for _ in range(20)]
        assert automaton.decode(some) == library.decode(some, skip_special_tokens=False)
    assert automaton.decode([39, 70_000, 40]) == automaton.decode([39, 40])


def test_tables(spark, settings, library, odd):
    docs = spark.createDataFrame([(*r[:3], r[3], None) for r in documents(9, 80)], DOCUMENTS.replace("id string", "ids_ string"))
    coded = byte_bpe.encode_texts(docs, settings)
    assert coded.columns == [*docs.columns, "ids"]
    for row in byte_bpe.decode_tokens(coded, settings).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert byte_bpe.encode_texts(docs.limit(0), settings).count() == 0
    texts = {r[0]: r[1] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for doc, n, coded, decoded in byte_bpe.token_round_trip(spark, odd).collect():
        want = library.encode(texts[doc], add_special_tokens=False).ids
        assert (n, coded, decoded) == (len(want), digest(",".join(map(str, want))), digest(texts[doc]))
