"""Writing tables.

Every write replaces the target folder as a whole (save mode overwrite), so a
rerun after a failure or stop produces the same table and never duplicates
rows.  Tables are read back with their declared schema: the caller continues
from the written data, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def publish(df: DataFrame, path: str, schema: StructType | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back."""
    schema = schema or df.schema
    write_table(df.select(*[f.name for f in schema.fields]) if not partition_by else df, path, partition_by)
    return read_back(df.sparkSession, path, schema)


def panel_snapshot(panel: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Save the panel to a Parquet folder, replacing an earlier snapshot, and reload it."""
    return publish(panel, path, schema)


def export_csv(table: DataFrame, path: str, labels: dict[str, str]) -> None:
    """Write a display table as CSV with one header row of display labels.

    Nulls are written as empty fields; fields holding commas or quotes are quoted
    (and quotes escaped by doubling), so they read back unchanged.
    """
    renamed = table.select(*[table[f"`{c}`"].alias(labels.get(c, c)) for c in table.columns])
    (
        renamed.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, labels: dict[str, str]) -> DataFrame:
    """Read an exported CSV folder back as text, mapping the display labels to column names."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )
    back = {label: name for name, label in labels.items()}
    return raw.select(*[raw[f"`{c}`"].alias(back.get(c, c)) for c in raw.columns])


def path_exists(spark: SparkSession, path: str, marker: str | None = None) -> bool:
    """Whether ``path`` (or ``path/marker``) exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{marker}" if marker else path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target))
