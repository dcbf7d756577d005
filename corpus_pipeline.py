"""From raw documents to packed training sequences: filter, drop near copies, mix sources, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import mixture, near_copies, packing, quality
from quotelake.llm.encoding import tokenizer_path
from quotelake.session import work_folder
from quotelake.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep, judged by a model of these documents."""
    return quality.filtered(docs, quality.fit_labelled(docs, load(spark, tables, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them, shuffled."""
    return mixture.drawn(docs, mixture.mixed(docs))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in sequences of binary lengths."""
    # Fewer remembered words than usual: executors still hold memory of the earlier stages.
    return packing.packed(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, parts=600_000)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; each stage's result is stored before the next starts."""
    docs = load(spark, tables, "documents")
    for name, stage in STAGES:
        stored = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
