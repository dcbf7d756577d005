"""Corpus jobs over a folder of tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    licences,
    manifest,
    mixture,
    near_copies,
    packing,
    passages,
    phrases,
    quality,
    shards,
    token_counts,
    token_files,
    url_rules,
    vectors,
)
from quotelake.llm.encoding import tokenizer_path
from quotelake.session import work_folder
from quotelake.sources.tables import load

SHARDS = 24
# Host, path and verdict of each rule.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a global shuffle, with its size and checksum."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    docs = load(spark, folder, "documents").select(
        "doc_id", size.cast("long").alias("size"), F.crc32("text").alias("text_crc32")
    )
    placed = shards.shuffled(docs, ["doc_id"], SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's ids."""
    pieces = packing.packed(load(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and the verdict."""
    return url_rules.judged(load(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of sources takes."""
    drawn = mixture.mixed(load(spark, folder, "documents"))
    return drawn.withColumn("taken", F.col("size") * F.size("draws")).drop("draws")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to Arrow files; each document's place and checksum, as read back from them."""
    target = work_folder(spark, "tokens")
    files = token_files.write_token_files(
        load(spark, folder, "documents"), target, tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    read = token_files.read_token_files(files)
    tokens = F.floor(F.octet_length("ids") / 4).cast("long")
    return read.select(F.col("key").alias("doc_id"), "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = load(spark, folder, "documents")
    judged = quality.judged(docs, quality.fit_labelled(docs, load(spark, folder, "labels")))
    return judged.drop("score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    counts = token_counts.counted(load(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, line by line or as a whole."""
    return licences.found(load(spark, folder, "documents"))


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-equal vectors every embedding has, and its group of them."""
    return vectors.linked(load(spark, folder, "embeddings"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies, named by the smallest id in it."""
    return near_copies.classes(load(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether a copy that some line ends were lost from still fits it."""
    docs = load(spark, folder, "documents")
    names = ("doc_id", "source", "lang", "n_chars")
    leaf = manifest.row_digest(*names, "text")
    # Every other document is handed in without its line ends.
    cut = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    given = F.when(cut, manifest.row_digest(*names, F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf)
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), given.alias("given"))
    proofs = manifest.witnessed(rows, carried=("given",)).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest("witness").alias("proof_sha256"),
        manifest.folded_root("given", "witness").alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, with the counts behind each score."""
    return phrases.collocations(load(spark, folder, "documents"))


def passage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its passages, learnt from two thirds of the labels; the others are held out."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = passages.fitted(docs, load(spark, folder, "labels").where(~held_out))
    found = passages.scored(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
