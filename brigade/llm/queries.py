"""Ready jobs of (spark, folder) over the tables ``documents``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm import decontamination, embedding_dedup, language_id, license_scan, segmentation, sharding, simhash_dedup, substring_dedup, token_counts

TOKEN_LIMIT = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_bytes(text: str = "text"):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and what was removed."""
    cut = substring_dedup.remove_repeated_passages(read(spark, folder, "documents"))
    return cut.select("doc_id", "cut.*")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards with equal row counts, each with the sources' shares of the whole."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), "source", "doc_id", keep={
        "size": text_bytes() + 1,
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    })
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark text, how much of it and of which items."""
    found = decontamination.find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    learned = language_id.training_rows(docs)
    model = language_id.train(docs.where(learned))
    found = language_id.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (~learned).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    docs = read(spark, folder, "documents")
    return license_scan.scan(docs, license_scan.train(docs))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 2048."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", text_bytes().alias("n_bytes"),
                          token_counts.token_count(spark, tokenizer_file(WORD_TOKENIZER)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    found = simhash_dedup.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sampled segmentations of every document, for training with subword regularisation."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", segmentation.sample_segmentations(
        spark, tokenizer_file(PIECE_MODEL), "text", "doc_id").alias("segmentations"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding, and which one of each group to keep."""
    return embedding_dedup.near_vectors(read(spark, folder, "embeddings"))
