"""From raw documents to packed training sequences: filter, clean, de-duplicate, mix, pack.

Each stage reads what the one before it wrote, so a run that stops can be taken up at any stage and
no stage holds more than its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.config import job_root, new_run_id
from starlayer.llm import line_dedup, mixing, ngram_join, packing, quality_rules


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the threshold table."""
    return quality_rules.keep_good_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds already."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return ngram_join.keep_one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that their sources reach their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line de-duplication", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to a new folder and read again."""
    root = f"{job_root(spark, 'corpus_pipeline')}/{new_run_id()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
