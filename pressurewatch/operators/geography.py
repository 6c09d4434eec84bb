"""Area codes and geography.

Detector output is keyed by the observation area code (ISO-2 style).  Publishing
drops the placeholder code 'AN', keeps rows whose code has an area row, replaces
the code with the area's alternative (ISO-3 style) code and attaches country,
region and continent.  Unknown codes, such as aggregates, disappear.

The area table grows with the data, so the join carries no broadcast hint:
Spark's size check (``spark.sql.autoBroadcastJoinThreshold``, re-evaluated at
run time by adaptive execution) broadcasts it while it is small and falls back
to a shuffle join beyond that.  Either way the detector side, already
partitioned by area code, is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressurewatch.functions import month_start

EXCLUDED_CODES = ("AN",)


def exclude_codes(df: DataFrame, codes: Iterable[str] = EXCLUDED_CODES, col: str = "code") -> DataFrame:
    """Drop the given codes (and null codes with them)."""
    return df.filter(~F.col(col).isin(list(codes)))


def attach_areas(df: DataFrame, areas: DataFrame, col: str = "code") -> DataFrame:
    """Inner join on ``col = areas.iso2c``; ``col`` becomes the area's iso3c.

    Adds country, region and continent.  A plain (not null-safe) equi-join, so
    null codes never match.
    """
    dim = areas.select(
        F.col("iso2c").alias("_area_key"),
        F.col("iso3c").alias("_area_code"),
        "country",
        "region",
        "continent",
    )
    joined = df.join(dim, df[col] == dim["_area_key"], "inner")
    return joined.withColumn(col, F.col("_area_code")).drop("_area_key", "_area_code")


def with_month_start(df: DataFrame, name: str = "date") -> DataFrame:
    return df.withColumn(name, month_start(F.col("year"), F.col("month")))


def filter_year_range(df: DataFrame, lo, hi) -> DataFrame:
    """Keep display years within [lo, hi]; a None limit is open.  Runs after all windows.

    The limits may also be Columns holding per-row limits, where null is open.
    """
    if isinstance(lo, Column) or isinstance(hi, Column):
        lo_ok = F.lit(True) if lo is None else (lo.isNull() | (F.col("year") >= lo))
        hi_ok = F.lit(True) if hi is None else (hi.isNull() | (F.col("year") <= hi))
        return df.filter(lo_ok & hi_ok)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("year") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("year") <= F.lit(hi))
    return df.filter(cond) if (lo is not None or hi is not None) else df


def filter_country(df: DataFrame, name: str) -> DataFrame:
    """Rows of one country, matched exactly (case, accents and spaces count)."""
    return df.filter(F.col("country") == F.lit(name))
