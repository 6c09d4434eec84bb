"""Readers for the landed tables, always with a declared schema.

Each table is a Parquet file or folder named after it inside a landing folder:
``observations``, ``areas``, ``indicator_catalog`` and ``scenarios``.  A table may also be
CSV, as ``<name>.csv``.  Reading with the declared schema keeps text as text (the area code
'NA' stays a code) and lets filters and column pruning reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressurewatch import schemas
from pressurewatch.functions import period_year
from pressurewatch.sources.panel import normalize_panel
from pressurewatch.sources.sinks import path_exists

_SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "areas": schemas.AREAS,
    "indicator_catalog": schemas.INDICATOR_CATALOG,
    "scenarios": schemas.SCENARIOS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``<data_dir>/<name>.parquet``, ``<name>.csv`` or ``<name>``."""
    folder = f"{data_dir.rstrip('/')}/{name}"
    return next((f"{folder}{end}" for end in (".parquet", ".csv") if path_exists(SparkSession.active(), f"{folder}{end}")), folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, _SCHEMAS[name])
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV files with a header row; without a schema, all columns are text.

    Empty fields are null and spaces are kept.  A quote inside a quoted field is doubled.  All files
    must have the same header.  No field may hold a line break, so that many tasks can share a large file.
    """
    reader = spark.read.options(header=True, escape='"', nullValue="", enforceSchema=False,
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return (reader.schema(schema) if schema else reader).csv(path)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_catalog")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def scan_observations(spark: SparkSession, data_dir: str, indicators: Sequence[str] | None = None,
                      areas: Sequence[str] | None = None, first_year: int | None = None,
                      last_year: int | None = None, freq: str | None = "M") -> DataFrame:
    """Landed observations restricted to indicators, area codes, a frequency and years.

    The indicator, area and frequency conditions are plain comparisons on stored
    columns, so they reach the Parquet scan; the year range is read from the
    first four characters of the period text.
    """
    df = read_observations(spark, data_dir)
    if freq is not None:
        df = df.filter(F.col("freq") == freq)
    if indicators is not None:
        df = df.filter(F.col("indicator").isin(list(indicators)))
    return _chosen(df, areas, first_year, last_year)


def _chosen(rows: DataFrame, areas: Sequence[str] | None, first_year: int | None, last_year: int | None) -> DataFrame:
    if areas is not None:
        rows = rows.filter(F.col("iso2c").isin(list(areas)))
    year = period_year(F.col("year_month"))
    if first_year is not None:
        rows = rows.filter(year >= first_year)
    if last_year is not None:
        rows = rows.filter(year <= last_year)
    return rows


def read_download(spark: SparkSession, path: str, e_code: str, fx_code: str, areas: Sequence[str] | None = None,
                  first_year: int | None = 1950, last_year: int | None = None) -> DataFrame:
    """The panel ``code, year, month, e, fx`` from a wide CSV download.

    The files have the columns ``iso2c``, ``year_month`` and one per indicator code, of which ``e_code``
    and ``fx_code`` are read.  Both years are inclusive.  Rows without an area code or a valid month are
    left out, missing values are null, and text in place of a number is an error.
    """
    wide = read_csv(spark, path)
    missing = {"iso2c", "year_month", e_code, fx_code} - set(wide.columns)
    if missing:
        raise ValueError(f"the download has no column {', '.join(sorted(missing))}")
    return normalize_panel(_chosen(wide.filter("iso2c <> ''"), areas, first_year, last_year), e_code, fx_code)
