"""Quality rules: a threshold table compiled into one projection over whole texts.

Each row of the table bounds one ratio of a text. All measures and comparisons are built-in
column expressions of a single projection, so the scan is the whole job: no shuffle, no Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.text_columns import WHITE, let, words

# Frequent function words of English, French, German and Spanish prose, in lower case, and those languages' codes.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "was",
    "le", "la", "les", "de", "des", "et", "est", "dans", "un", "une", "que", "pour",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "ein", "eine", "nicht",
    "el", "los", "las", "en", "y", "una", "por", "con", "para", "es", "del", "se",
)


STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


class Rule(NamedTuple):
    """A text passes when ``low <= part / whole <= high``; a bound of None is open.

    A rule with ``languages`` judges texts in those alone, and none whose language is not known.
    """

    name: str
    part: str
    whole: str
    low: float | None
    high: float | None
    languages: tuple[str, ...] | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.05, None, STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "dup_line_chars", "word_chars", None, 0.3),
)

MIN_WORDS = 50
MAX_REPEATED = 0.5


def _repeated_words(ws: Column, n_words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = F.transform(
        F.slice(ws, F.lit(1), F.greatest(n_words - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)),
    )

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(
                s, lambda x, k: (x["g"] == F.get(s, k - 1)["g"]) | (x["g"] == F.get(s, k + 1)["g"])
            ),
        )
        places = F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    return let(
        windows, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(F.lit(0))
    )


def _repeated_lines(lines: Column) -> Column:
    """How many lines repeat an earlier one, and their characters other than white space."""
    chars = lambda a: F.length(F.translate(F.array_join(a, ""), WHITE, ""))
    return let(
        F.struct(lines.alias("all"), F.array_distinct(lines).alias("once")),
        lambda x: F.struct(
            (F.size(x["all"]) - F.size(x["once"])).alias("lines"),
            F.when(F.size(x["all"]) > F.size(x["once"]), chars(x["all"]) - chars(x["once"])).otherwise(F.lit(0)).alias("chars"),
        ),
    )


def _counts(text: Column, ws: Column) -> Column:
    n_words = F.size(ws)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    return let(_repeated_lines(lines), lambda repeated: F.struct(
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated["lines"].cast("long").alias("n_dup_lines"),
        _repeated_words(ws, n_words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(ws, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        repeated["chars"].cast("long").alias("dup_line_chars"),
    ))


def _judged(m: Column, rules, lang: Column) -> Column:
    broken = []
    for r in rules:
        ok = F.lit(True)
        if r.low is not None:
            ok = ok & (m[r.part] >= r.low * m[r.whole])
        if r.high is not None:
            ok = ok & (m[r.part] <= r.high * m[r.whole])
        judged = F.lit(True) if r.languages is None else F.coalesce(lang.isin(*r.languages), F.lit(False))
        broken.append(F.when(judged & ~ok, F.lit(r.name)))
    base = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED * m["n_words"])
    return F.struct(
        m.alias("counts"), base.alias("base_failed"), F.array_compact(F.array(*broken)).alias("failed_rules")
    )


def _language(docs: DataFrame, lang: str) -> Column:
    return F.col(lang) if lang in docs.columns else F.lit(None).cast("string")


def verdict(text: Column, lang: Column, rules=RULES) -> Column:
    """One expression for a text's ``counts``, ``base_failed`` and ``failed_rules``.

    Words and counts are bound once inside it, so it may stand in a filter as well as in a projection.
    """
    text = F.coalesce(text, F.lit(""))
    return let(words(text), lambda ws: let(_counts(text, ws), lambda m: _judged(m, rules, lang)))


def quality_verdicts(docs: DataFrame, doc: str = "doc_id", text: str = "text", lang: str = "lang", rules=RULES) -> DataFrame:
    """Measure every text and judge it: ``base_failed`` for short or repetitive texts, ``kept`` for those that pass all.

    Returns per input row the id, the counts, ``base_failed``, ``failed_rules`` (names of the table's
    rules that the text breaks) and ``kept``. A null, empty or blank text has no words, so it fails the
    base test. Repeated rows are judged alike; an empty table gives an empty one. Where ``lang`` is null or no
    column, rules for certain languages do not apply.
    """
    v = F.col("_v")
    return docs.select(F.col(doc), verdict(F.col(text), _language(docs, lang), rules).alias("_v")).select(
        doc, "_v.counts.*", "_v.base_failed", "_v.failed_rules", (~v["base_failed"] & (F.size(v["failed_rules"]) == 0)).alias("kept")
    )


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang", rules=RULES) -> DataFrame:
    """The rows whose text passes the base test and every rule, unchanged."""
    passed = let(verdict(F.col(text), _language(docs, lang), rules), lambda v: ~v["base_failed"] & (F.size(v["failed_rules"]) == 0))
    return docs.where(passed)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "failed_rules",
    )
