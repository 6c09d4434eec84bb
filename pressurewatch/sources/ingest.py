"""Validation, quarantine and newest-vintage selection of landed observations.

Only monthly rows (freq 'M') feed the detector.  A monthly row is bad when its
area code is null or empty ('missing_code') or its period does not give a valid
year and month ('bad_period').  Bad rows go to a quarantine and never win.  Among
good rows with the same (iso2c, year, month, indicator) the highest revision wins,
whatever its landing time; exact repeated rows count once and NaN becomes null.

Newest-vintage selection is a single hash aggregation with ``max_by``: partial
aggregation collapses repeated vintages on the map side before the shuffle, so an
area that holds a large share of all rows through many overlapping deliveries
does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressurewatch.functions import nan_to_null, period_month, period_year

OBSERVATION_COLUMNS = ["iso2c", "year_month", "indicator", "freq", "value", "revision", "loaded_at"]
SERIES_KEY = ["iso2c", "year", "month", "indicator"]


def monthly(observations: DataFrame) -> DataFrame:
    return observations.filter(F.col("freq") == "M")


def rejection_reason(iso2c: Column, year: Column, month: Column) -> Column:
    """'missing_code', 'bad_period' or null for a good row."""
    return F.when(iso2c.isNull() | (iso2c == ""), F.lit("missing_code")).when(
        year.isNull() | month.isNull(), F.lit("bad_period")
    )


def with_period(observations: DataFrame) -> DataFrame:
    """Add parsed ``year``, ``month`` and the rejection ``reason``."""
    ym = F.col("year_month")
    return observations.withColumns({"year": period_year(ym), "month": period_month(ym)}).withColumn(
        "reason", rejection_reason(F.col("iso2c"), F.col("year"), F.col("month"))
    )


def quarantine(observations: DataFrame) -> DataFrame:
    """Every bad monthly row, unchanged (NaN included), with its reason; repeats kept."""
    return (
        with_period(monthly(observations))
        .filter(F.col("reason").isNotNull())
        .select(*OBSERVATION_COLUMNS, "reason")
    )


def good_monthly(observations: DataFrame) -> DataFrame:
    """Good monthly rows with parsed year and month (all vintages, repeats kept)."""
    return with_period(monthly(observations)).filter(F.col("reason").isNull()).drop("reason")


def newest_vintage(good: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key with the highest revision's value, revision and landing time.

    A null newest value still wins over older values (``max_by`` keeps it).
    """
    keys = keys or SERIES_KEY
    return good.groupBy(*keys).agg(
        nan_to_null(F.max_by("value", "revision")).alias("value"),
        F.max("revision").alias("revision"),
        F.max_by("loaded_at", "revision").alias("loaded_at"),
    )


def clean_observations(observations: DataFrame) -> DataFrame:
    """The clean table: newest good vintage of every monthly (iso2c, year, month, indicator)."""
    return newest_vintage(good_monthly(observations)).select(*SERIES_KEY, "value", "revision", "loaded_at")
