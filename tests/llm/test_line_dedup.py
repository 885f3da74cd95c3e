import hashlib

from pyspark.sql import functions as F

from starlayer.llm import line_dedup
from tests.llm.made_up import DOCUMENTS, documents

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(rows):
    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or doc == min(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_first_document_keeps_the_line(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCUMENTS)
    want = expected(rows)
    assert sum(n for _, n, _ in want.values()) > 300
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] or "" for r in kept.collect()} == {d: t for d, (_, _, t) in want.items()}
    bitmaps = {r["doc"]: r["n_dropped"] for r in line_dedup.dropped_line_bitmaps(docs).collect()}
    assert bitmaps == {d: n for d, (_, n, _) in want.items() if n}


def test_report_on_the_odd_tables(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = {r[0]: tuple(r[1:4]) for r in line_dedup.line_dedup_report(spark, odd).collect()}
    assert got == {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in expected(rows).items()}


def test_null_ids_repeated_ids_and_empty_table(spark):
    line = "a line of some length"
    docs = spark.createDataFrame([(None, line), (3, line), (3, f"{line}\nx"), (4, line)], "doc_id long, text string")
    kept = line_dedup.drop_repeated_lines(docs).collect()
    assert sum(line in (r["text"] or "") for r in kept) == 1 and next(r for r in kept if r["doc_id"] is None)["text"] == line
    assert line_dedup.drop_repeated_lines(docs.where(F.lit(False))).count() == 0


def test_a_repeated_id_does_not_cost_another_text_its_lines(spark):
    shared, own = "a line of two documents", "a line that stands nowhere else"
    docs = spark.createDataFrame([(1, shared), (2, f"{shared}\nrest of it all"), (2, f"{own}\nand another one")], "doc_id long, text string")
    assert {r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {shared, "rest of it all", f"{own}\nand another one"}
