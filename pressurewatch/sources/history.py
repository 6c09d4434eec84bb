"""What landed when: validity spans of observed values, and reports on delivery batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressurewatch.functions import nan_to_null
from pressurewatch.sources.ingest import SERIES_KEY, good_monthly, monthly, with_period


def observation_validity(observations: DataFrame) -> DataFrame:
    """Every good monthly value with the time span in which it was the newest one.

    A value is valid from its landing until one of a higher revision lands; values that never were the
    newest are left out.  Copies count once.  The history as of a moment t are the rows with
    ``valid_from`` <= t and a null or later ``valid_to``.
    """
    values = good_monthly(observations).groupBy(*SERIES_KEY, "year_month", "revision").agg(
        nan_to_null(F.min("value")).alias("value"), F.min("loaded_at").alias("valid_from"))
    newer = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("revision")).rangeBetween(Window.unboundedPreceding, -1)
    spans = values.withColumn("valid_to", F.min("valid_from").over(newer))
    return spans.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        "iso2c", "year_month", "year", "month", "indicator", "revision", "value", "valid_from", "valid_to")


def as_of(history: DataFrame, moment) -> DataFrame:
    """The rows of an ``observation_validity`` table that were valid at a moment."""
    at = F.lit(moment)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def delivery_report(observations: DataFrame) -> DataFrame:
    """What every delivery batch (revision) brought: added, changed and repeated values, and rejected rows.

    A value is compared with that of the next lower revision of the same area, month and indicator.
    """
    rows = with_period(monthly(observations))
    batches = rows.groupBy("revision").agg(F.min("loaded_at").alias("first_loaded"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    values = rows.filter(F.col("reason").isNull()).groupBy(*SERIES_KEY, "revision").agg(nan_to_null(F.min_by("value", "year_month")).alias("value"))
    last = F.lag(F.struct("value")).over(Window.partitionBy(*SERIES_KEY).orderBy("revision"))
    compared = values.withColumn("last", last)
    added, same = F.col("last").isNull(), F.col("value").eqNullSafe(F.col("last.value"))
    by_area = compared.groupBy("revision", "iso2c").agg(
        F.count_if(added).alias("added"), F.count_if(~added & ~same).alias("changed"), F.count_if(~added & same).alias("repeated"))
    counts = by_area.groupBy("revision").agg(F.count(F.lit(1)).alias("areas"), *[F.sum(c).alias(c) for c in ("added", "changed", "repeated")])
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("areas", "added", "changed", "repeated")]
    return batches.join(counts, "revision", "left").select("revision", "first_loaded", *zero, "rejected")
