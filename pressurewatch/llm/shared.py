"""What the text operators share: staged tables, sorted runs and labelled samples."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressurewatch.sources.tables import table_path
from pressurewatch.workspace import shared_root


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stage_folder(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table, reachable from every executor."""
    return f"{shared_root(spark)}/pressurewatch/llm/{name}-{uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and continue from the written table.

    This cuts the lineage: later stages survive the loss of any executor without
    computing ``df`` again.
    """
    path = stage_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal, non-null ``key`` values in batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if held and keys[begin] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.Table.from_batches(held)


def sample_per_class(rows: DataFrame, id_column: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label (never more than twice as many in all), chosen by hashed id.

    Rows with a null label are left out.  Only one count per label reaches the driver.
    """
    rows = rows.filter(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not sizes:
        return rows.limit(0)
    share = F.lit(None)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / size)).otherwise(share)
    spread = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1_000_003)) / 1_000_003
    return rows.filter(spread < share).limit(2 * per_class * len(sizes))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and integer ``label`` of a bounded sample of labelled documents.

    Labels other than 0 and 1 and documents without text are left out.  The
    sampled labels are broadcast: ``per_class`` bounds their number.
    """
    known = labels.select(F.col(id_column).alias("sample_id"), F.col(label).cast("int").alias("label"))
    picked = sample_per_class(known.filter(F.col("label").isin(0, 1)), "sample_id", "label", per_class)
    texts = documents.select(F.col(id_column).alias("own_id"), F.col(text).alias("text")).filter(F.col("text").isNotNull())
    return texts.join(F.broadcast(picked), F.col("own_id") == F.col("sample_id")).select("text", "label")
