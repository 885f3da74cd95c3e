"""Line de-duplication: a line found in several documents stays only in the first of them.

Lines travel as hashes. Range partitioning sorts the hashes with their document and position, and a
running window sees the first occurrence of each key as the rows stream by. Every key is split over
salts first, so that a line shared by a third of all documents is spread over many tasks and comes
out as one document per salt; a second window compares only those winners. What comes back to a document is a sparse bitmap of dropped lines, 64 lines per word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.config import checkpointed
from starlayer.llm.text_columns import WHITE, let

MIN_KEY_CHARS = 10

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _lines(docs: DataFrame, doc: str, text: str, min_chars: int) -> DataFrame:
    version = F.xxhash64(text).alias("version")
    at = docs.select(F.col(doc).alias("doc"), version, F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keys = at.select("doc", "version", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "version", "at")


def dropped_line_bitmaps(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", min_chars: int = MIN_KEY_CHARS, salts: int | None = None
) -> DataFrame:
    """Per text that loses lines: ``doc``, ``version``, ``n_dropped`` and ``bits``, a map from word number to 64 flags.

    Bit ``i % 64`` of word ``i / 64`` is set when line ``i`` is to go; words without any are absent.
    Documents are ordered by id, a null id first. Rows that repeat an id lose a line only to a smaller id;
    ``version``, a hash of the text, tells them apart, so that each loses its own lines only. A null or empty
    text is one empty line, whose key is too short to be dropped.
    """
    salts = salts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning reads its input twice, so the hashes are saved once.
    lines = checkpointed(_lines(docs, doc, text, min_chars)).withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(salts)).cast("int"))
    ranged = lines.repartitionByRange("h1", "h2", "salt")
    first = F.first("doc").over(Window.partitionBy("h1", "h2", "salt").orderBy(F.col("doc").asc_nulls_first(), "at"))
    # Lines beaten within their salt stay spread over the salts; the winners of a key meet under -1.
    beaten = ranged.withColumn("beaten", ~F.col("doc").eqNullSafe(first)).withColumn(
        "salt", F.when(F.col("beaten"), F.col("salt")).otherwise(F.lit(-1))
    )
    first = F.first("doc").over(Window.partitionBy("h1", "h2", "salt").orderBy(F.col("doc").asc_nulls_first(), "at"))
    gone = beaten.withColumn("gone", F.col("beaten") | ~F.col("doc").eqNullSafe(first)).where("gone")
    flags = gone.groupBy("doc", "version", F.expr("at div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("flags")
    )
    return flags.groupBy("doc", "version").agg(
        F.sum(F.bit_count("flags")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "flags"))).alias("bits"),
    )


def kept_text(text: Column, bits: Column) -> Column:
    """The text without the lines flagged in ``bits``; unchanged (null as empty) where there are none."""
    whole = F.coalesce(text, F.lit(""))

    def kept(flags: Column) -> Column:
        def stays(_: Column, i: Column) -> Column:
            return F.getbit(F.get(flags, F.floor(i / 64).cast("int")), i % 64) == 0

        return F.array_join(F.filter(F.split(whole, "\n"), stays), "\n")

    words = F.sequence(F.lit(0), F.floor(F.size(F.split(whole, "\n")) / 64).cast("int"))
    dense = F.transform(words, lambda w: F.coalesce(F.element_at(bits, w), F.lit(0).cast("long")))
    return F.when(bits.isNull(), whole).otherwise(let(dense, kept))


def _with_bitmaps(docs: DataFrame, doc: str, text: str, min_chars: int) -> DataFrame:
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("own")
    )
    bitmaps = dropped_line_bitmaps(docs, doc, text, min_chars)
    return rows.join(bitmaps, rows["id"].eqNullSafe(bitmaps["doc"]) & (F.col("own") == F.col("version")), "left")


def drop_repeated_lines(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """The input rows with repeated lines taken out of their text; all other columns stay as they are."""
    joined = _with_bitmaps(docs, doc, text, min_chars).withColumn(
        "text", F.when(F.col("bits").isNull(), F.col("text")).otherwise(kept_text(F.col("text"), F.col("bits")))
    )
    return joined.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    joined = _with_bitmaps(docs, "doc_id", "text", MIN_KEY_CHARS)
    return joined.select(
        F.col("id").alias("doc_id"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("bits")), 256).alias("kept_sha256"),
    )
