"""Token counts of the documents in flat token files.

A flat token file is nothing but token ids of a fixed width; an end-of-document id
closes each document, and no index says where.  Files are read in blocks by many
tasks, each of which finds the separators of its block with one vectorised
comparison.  A prefix scan over one short row per block then tells every block where the
document that reaches into it began; the separators themselves stay where they were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressurewatch.llm.shared import staged

WIDTHS = {"uint16": 2, "uint32": 4}


def _read_block(path: str, offset: int, length: int) -> bytes:
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        return file.read_at(length, offset)


def separators(spark: SparkSession, path: str, separator: int, token_type: str = "uint16",
               block_tokens: int = 4_000_000) -> DataFrame:
    """For each block of the files below ``path``: file, first (token position), tokens, ends.

    ``ends`` holds the positions of the separators in the file.  Bytes after the last whole
    token of a file are ignored.
    """
    width = WIDTHS[token_type]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first, tokens in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "tokens"))):
                ids = np.frombuffer(_read_block(file, first * width, tokens * width), np.dtype(token_type).newbyteorder("<"))
                ends = np.flatnonzero(ids == separator) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([first], pa.int64()), pa.array([tokens], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], ["file", "first", "tokens", "ends"])

    files = spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size")).filter("size > 0")
    blocks = files.select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))).alias("first"))
    blocks = blocks.select("file", F.col("first").cast("long"), F.least(F.lit(block_tokens), F.col("size") - F.col("first")).cast("long").alias("tokens"))
    return blocks.repartition("file", "first").mapInArrow(scan, "file string, first long, tokens long, ends array<long>")


def document_tokens(spark: SparkSession, path: str, separator: int, token_type: str = "uint16",
                    block_tokens: int = 4_000_000) -> DataFrame:
    """One row per document: file, document (number in its file), start, tokens, closed.

    ``tokens`` leaves the separator out, so two separators in a row enclose a document of 0
    tokens.  Tokens after a file's last separator are a document that isn't ``closed``.  A
    document may span any number of blocks.  Empty files have no documents.
    """
    blocks = separators(spark, path, separator, token_type, block_tokens).withColumns(
        {"closing": F.size("ends"), "last": F.try_element_at("ends", F.lit(-1))})
    blocks = staged(blocks, "separators")
    in_file = Window.partitionBy("file").orderBy("first")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    reached = blocks.select(
        "file", "first",
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        F.coalesce(F.sum("closing").over(before), F.lit(0)).alias("earlier"),
        F.when(F.lead("first").over(in_file).isNull(), F.col("first") + F.col("tokens")).alias("file_end"))
    stitched = blocks.select("file", "first", "ends").join(reached, ["file", "first"]).withColumn("begins", F.concat(F.array("open"), F.transform("ends", lambda end: end + 1)))
    begins = F.col("begins")
    closed = F.transform("ends", lambda end, i: F.struct(
        (F.col("earlier") + i).alias("document"), F.get(begins, i).alias("start"),
        (end - F.get(begins, i)).alias("tokens"), F.lit(True).alias("closed")))
    rest = F.element_at(begins, -1)
    unclosed = F.when(F.col("file_end") > rest, F.array(F.struct(
        (F.col("earlier") + F.size("ends")).alias("document"), rest.alias("start"),
        (F.col("file_end") - rest).alias("tokens"), F.lit(False).alias("closed"))))
    rows = F.concat(closed, F.coalesce(unclosed, F.slice(closed, 1, 0)))
    return stitched.select("file", F.inline(rows))


def write_token_files(tokens: DataFrame, column: str, separator: int, path: str) -> None:
    """Write binary token runs (little-endian uint16) as flat files, each run closed by ``separator``.

    Every partition becomes one file, through Spark's own writer, on any file system it knows.
    """
    mark = int(separator).to_bytes(2, "little").decode("latin-1")
    (tokens.select(F.col(column).cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", mark).option("compression", "none").text(path))
