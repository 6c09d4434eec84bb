"""Keeping published monitor tables current without rebuilding everything.

Stored monitor tables are partitioned by an area bucket, a hash of the
observation area code.  New data touches a set of areas; their buckets are
recomputed from all clean data of the areas in them and written with dynamic
partition overwrite, so untouched buckets are never rewritten.  A bucket that
ends up with no rows is overwritten with an empty file, so areas whose rows all
disappear are cleared too.  Rewriting a bucket is idempotent: replaying a merge
gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

BUCKET = "area_bucket"
#: Column of the stored files that names the write they come from; readers leave it out.
WRITE = "write_id"
DEFAULT_BUCKETS = 64


def area_bucket(code_col: str = "code", buckets: int = DEFAULT_BUCKETS):
    """Bucket of an observation area code."""
    return F.pmod(F.xxhash64(F.col(code_col)), F.lit(buckets)).cast("int")


def with_bucket(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BUCKET, IntegerType(), True)])


def write_buckets(rows: DataFrame, path: str, touched: list[int], schema: StructType) -> None:
    """Replace the partitions ``touched`` of the bucketed table at ``path`` with ``rows``.

    ``rows`` must hold every row of those buckets and the ``area_bucket`` column.  It is computed once
    and must not be derived from ``path`` itself.  Rows are brought together by bucket, so that not every task
    leaves a file in every bucket.
    """
    spark = rows.sparkSession
    cols = [f.name for f in schema.fields] + [BUCKET]
    write = uuid.uuid4().hex  # tells the new rows from those of buckets that end up without any
    rows.select(*cols, F.lit(write).alias(WRITE)).hint("rebalance", BUCKET).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    stored = read_buckets(spark, path, StructType([StructField(WRITE, StringType(), True)]))
    present = {r[BUCKET] for r in stored.filter(F.col(WRITE) == write).select(BUCKET).distinct().collect()}
    empty = spark.createDataFrame([], schema)
    for bucket in sorted(set(touched) - present):
        empty.write.mode("overwrite").parquet(f"{path}/{BUCKET}={bucket}")


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(with_bucket(schema)).option("basePath", path).parquet(path)


def touched_buckets(codes: DataFrame, code_col: str = "iso2c", buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Distinct buckets of the given area codes (at most ``buckets`` values)."""
    rows = codes.select(area_bucket(code_col, buckets).alias(BUCKET)).distinct().collect()
    return sorted(r[BUCKET] for r in rows if r[BUCKET] is not None)
