"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir): a session, the documents its predecessor kept, and the
folder with the other tables.  All stages but the last return documents with the same columns.
`run` writes what a stage returns as Parquet and hands the reread table to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.llm import contamination, near_dedup, packing, personal_data, quality
from tickmill.llm.common import materialise, read_table
from tickmill.llm.queries import quality_model


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more."""
    model = quality_model(docs, spark, sf_dir)
    return docs.where(quality.quality_score(model) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest doc_id.

    Documents without a doc_id stay when their group has no other; of repeated rows with that
    doc_id one stays.
    """
    return near_dedup.keep_first(docs, shingle_words=4, radius=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without 10 consecutive words of any benchmark item."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    found = contamination.contaminated_words(rows, read_table(spark, sf_dir, "benchmark"), 10)
    return found.where(F.size("hit_words") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = docs.withColumn("text", personal_data.masked_text(personal_data.train(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens that keep the mixture of sources."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
