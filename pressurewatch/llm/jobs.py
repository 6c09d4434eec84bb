"""Jobs that apply the text operators to the tables of a landing folder.

Each takes (spark, data_dir) and returns its result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressurewatch.llm import decontamination, language_id, line_dedup, near_copies, ngram_join, piece_nbest, quality_cnn, toxicity
from pressurewatch.llm.shared import read_corpus

#: Name of the SentencePiece vocabulary in the folder of tokenizer files.
PIECES = "piece_bpe_32k.model"


def not_held_out(id_column: str, parts: int, held_out: int) -> F.Column:
    """Whether a document may teach a classifier: one in ``parts``, by its hashed id, is held out."""
    return F.crc32(F.col(id_column).cast("string")) % parts != held_out


def tokenizer_file(name: str = PIECES) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, copies and number of similar texts of every document."""
    return ngram_join.near_duplicates(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four documents in five."""
    documents, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    taught = not_held_out("doc_id", 5, 0)
    model = toxicity.fit_toxicity(documents, labels.filter(taught))
    found = documents.select("doc_id", (~taught).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.passages", "found.worst_start", "found.worst_end")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three documents in four."""
    documents = read_corpus(spark, data_dir, "documents")
    taught = not_held_out("doc_id", 4, 2)
    model = language_id.fit_language_model(documents.filter(taught))
    found = documents.select("doc_id", (~taught).alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are common on its source, and how many those were."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(documents, host="source", dropped="lines_dropped")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two documents in three."""
    documents, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    taught = not_held_out("doc_id", 3, 1)
    model = quality_cnn.fit_quality(documents, labels.filter(taught))
    scored = documents.select("doc_id", (~taught).alias("held_out"), quality_cnn.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def best_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The best segmentation of every document into vocabulary pieces, the next best ones, and whether it decodes to the text."""
    return piece_nbest.segment_documents(read_corpus(spark, data_dir, "documents"), model_file or tokenizer_file())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.hit_words(F.col("spans")).alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one to keep."""
    found = near_copies.near_copies(read_corpus(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
