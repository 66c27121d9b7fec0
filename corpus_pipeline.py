"""Clean a document table for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) with the
table so far and returns the next one. ``run`` applies them to the folder's
documents and stores every stage's result, so a later failure repeats only its
own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brigade.llm import decontamination, language_id, segmentation, simhash_dedup, substring_dedup
from brigade.llm.queries import PIECE_MODEL, read, tokenizer_file
from brigade.llm.storage import stored


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language."""
    return language_id.drop_unidentified(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that stand in an earlier document."""
    return substring_dedup.drop_repeated_passages(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def segmented(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add sampled segmentations, ready for training."""
    return docs.withColumn("segmentations", segmentation.sample_segmentations(spark, tokenizer_file(PIECE_MODEL), "text", "doc_id"))


STAGES = [
    ("language ID", identified_language),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_text),
    ("SentencePiece encoding", segmented),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
