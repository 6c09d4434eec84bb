"""Cleans a document table for training and writes it as vocabulary pieces.

STAGES lists the steps in order; each takes (spark, docs, data_dir) and returns the table
for the next one.  ``data_dir`` holds what a step needs besides the documents: quality
labels and benchmark items.  All steps but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressurewatch.llm import decontamination, line_dedup, ngram_join, piece_nbest, quality_cnn
from pressurewatch.llm.jobs import tokenizer_file
from pressurewatch.llm.shared import read_corpus, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality_cnn.fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.withColumn("__quality", quality_cnn.quality(F.col("text"), model))
    return scored.filter(F.col("__quality") >= 0.5).drop("__quality")


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves lines that are common on their source in one document; copies stay whole for the next stage."""
    cleaned = line_dedup.drop_boilerplate(docs, host="source", leave_one="doc_id")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each class of near-duplicates."""
    return ngram_join.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes each text as the ids of its best segmentation, with the next best ones, and decodes it again."""
    return piece_nbest.segment_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``; each stage's result is written and read again."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
