from collections import Counter

from starlayer.llm import quality_rules
from tests.llm.made_up import DOCUMENTS, documents, words


def counts(text):
    ws = words(text)
    windows = [tuple(ws[i : i + 3]) for i in range(len(ws) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(ws) < 50 or 100 * len(repeated) > 50 * len(ws)
    return (len(ws), sum(map(len, ws)), symbols, len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_equal_a_plain_loop(spark):
    rows = documents()
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: tuple(r[1:6]) + (r["base_failed"],) for r in got} == {r[0]: counts(r[1]) for r in rows}
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_repeated_lines_weigh_by_their_text(spark):
    prose = " ".join(f"the word{i} of" for i in range(40))
    short, long = f"News of the day\nNews of the day\n{prose}", f"{prose}\n{prose}\nOne more line"
    docs = spark.createDataFrame([(1, short), (2, long)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert got[1]["kept"] and (got[1]["n_dup_lines"], got[1]["dup_line_chars"]) == (1, 12)
    assert got[2]["failed_rules"] == ["repeated_lines"]


def test_labelled_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    judged = quality_rules.quality_report(spark, sf001).join(labels, "doc_id").where("n_words >= 50").collect()
    good, bad = ([r for r in judged if r["quality"] == q] for q in (1, 0))
    assert len(good) > 50 and len(bad) > 10
    assert sum(r["kept"] for r in good) >= 0.98 * len(good)
    assert sum(r["kept"] for r in bad) <= 0.1 * len(bad)


def test_stage_keeps_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS)
    assert quality_rules.keep_good_texts(docs).columns == docs.columns
    assert quality_rules.keep_good_texts(docs.limit(0)).count() == 0


def test_stop_words_are_judged_in_languages_of_the_list_only(spark):
    text = " ".join(f"слово{i} и" if i % 9 else "мысль" for i in range(60))
    docs = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["failed_rules"] for r in quality_rules.quality_verdicts(docs).collect()} == {1: [], 2: ["stop_words"], 3: []}
    assert quality_rules.keep_good_texts(docs).count() == 2 and quality_rules.keep_good_texts(docs.drop("lang")).count() == 3
