"""Stages of the currency-crisis detector.

Per series (default key ``code``) in period order:

1. keep years after ``start``;
2. trailing mean and sample sd of the levels ``e`` and ``fx`` over ``sd_w`` rows;
3. changes against the previous row, then drop rows missing either change;
4. pressure index ``erpi = e_chg - (e_sd / fx_sd) * fx_chg``;
5. trigger ``mean + eta * sd`` of erpi over ``erpi_w`` surviving rows;
6. candidates: erpi above the trigger and above the floor ``delta``;
7. cooldown: a candidate is a crisis only after ``acc_stress`` quiet rows;
8. running crisis count and chart markers.

Every window shares one partition and order, so the whole chain is one shuffle
by series key and one sort; the row filter between stages keeps that layout.
Missing and undefined values (NaN, division by a zero sd) become null and never
flag a crisis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressurewatch.functions import change_ratio, flag_or_zero, nan_to_null, safe_ratio
from pressurewatch.operators import windows as W
from pressurewatch.params import DetectorParams

KEYS = ("code",)
ORDER = ("year", "month")


def as_column(value) -> Column:
    """A parameter given as a number, or as a Column holding a per-row value (sweeps)."""
    return value if isinstance(value, Column) else F.lit(float(value) if isinstance(value, float) else value)


def filter_start_year(df: DataFrame, start: int | Column) -> DataFrame:
    """Keep years strictly after ``start``; runs before any window."""
    return df.filter(F.col("year") > as_column(start))


def level_statistics(df: DataFrame, sd_w: int, keys: Sequence[str] = KEYS, order: Sequence[str] = ORDER,
                     with_means: bool = True) -> DataFrame:
    """Rolling means and sds of e and fx, and their changes against the previous row."""
    df = df.withColumns({"e": nan_to_null(F.col("e")), "fx": nan_to_null(F.col("fx"))})
    cols = {}
    if with_means:
        cols["e_mean"] = W.rolling_mean("e", sd_w, keys, order)
        cols["fx_mean"] = W.rolling_mean("fx", sd_w, keys, order)
    cols["e_sd"] = W.rolling_sd("e", sd_w, keys, order)
    cols["fx_sd"] = W.rolling_sd("fx", sd_w, keys, order)
    cols["_e_prev"] = W.lag_value("e", keys, order)
    cols["_fx_prev"] = W.lag_value("fx", keys, order)
    df = df.withColumns(cols)
    df = df.withColumns(
        {
            "e_chg": change_ratio(F.col("e"), F.col("_e_prev")),
            "fx_chg": change_ratio(F.col("fx"), F.col("_fx_prev")),
        }
    )
    return df.drop("_e_prev", "_fx_prev")


def drop_missing_changes(df: DataFrame) -> DataFrame:
    return df.filter(F.col("e_chg").isNotNull() & F.col("fx_chg").isNotNull())


def pressure_index(panel: DataFrame, sd_w: int, start: int | Column, keys: Sequence[str] = KEYS,
                   order: Sequence[str] = ORDER, with_means: bool = True) -> DataFrame:
    """Panel -> rows with level statistics, changes and ``erpi``.

    erpi is null when an operand is null, when fx_sd is 0 (flat reserves) or when
    the arithmetic is undefined (for example an infinite change times a zero sd).
    """
    df = level_statistics(filter_start_year(panel, start), sd_w, keys, order, with_means)
    return drop_missing_changes(df).withColumn("erpi", pressure_of())


def pressure_of() -> Column:
    """The pressure index from the changes and the sds of the levels."""
    weight = safe_ratio(F.col("e_sd"), F.col("fx_sd"))
    return nan_to_null(F.col("e_chg") - weight * F.col("fx_chg"))


def erpi_statistics(df: DataFrame, erpi_w: int, keys: Sequence[str] = KEYS,
                    order: Sequence[str] = ORDER) -> DataFrame:
    """Rolling mean and sample sd of erpi over ``erpi_w`` surviving rows.

    Infinite values make the sd undefined (null); the mean stays infinite when all
    infinite values in the window share a sign and is null otherwise.
    """
    return df.withColumns(
        {
            "erpi_mean": W.rolling_mean("erpi", erpi_w, keys, order),
            "erpi_sd": W.rolling_sd("erpi", erpi_w, keys, order),
        }
    )


def trigger_level(df: DataFrame, eta: float | Column) -> DataFrame:
    """``trigger = erpi_mean + eta * erpi_sd``, null when either is null."""
    eta_col = eta if isinstance(eta, Column) else F.lit(float(eta))
    return df.withColumn("trigger", nan_to_null(F.col("erpi_mean") + eta_col * F.col("erpi_sd")))


def crisis_trigger(df: DataFrame, erpi_w: int, eta: float | Column, keys: Sequence[str] = KEYS,
                   order: Sequence[str] = ORDER) -> DataFrame:
    """Rolling statistics of erpi over ``erpi_w`` rows and ``trigger = mean + eta * sd``."""
    return trigger_level(erpi_statistics(df, erpi_w, keys, order), eta)


def crisis_candidates(df: DataFrame, delta: float | Column) -> DataFrame:
    """``above_trigger`` (null when unknown) and ``candidate`` (unknown counts as 0)."""
    above = F.col("erpi") > F.col("trigger")
    return df.withColumns(
        {
            "above_trigger": above.cast("int"),
            "candidate": flag_or_zero(above & (F.col("erpi") > as_column(delta))),
        }
    )


def crisis_cooldown(df: DataFrame, acc_stress: int, keys: Sequence[str] = KEYS,
                    order: Sequence[str] = ORDER) -> DataFrame:
    """Keep a candidate only when the ``acc_stress`` rows before it hold no candidate.

    The quiet period looks at candidates, not at accepted crises, so a suppressed
    candidate still blocks later ones; the first row of a series never fires.
    ``acc_above_cc`` is the candidate count over the current and ``acc_stress - 1``
    earlier rows; the quiet-period count is the candidate sum over the ``acc_stress``
    rows before the current one (null, so not quiet, on a series' first row).
    """
    before = W.series_window(keys, order).rowsBetween(-acc_stress, -1)
    df = df.withColumns(
        {
            "acc_above_cc": W.rolling_count_sum("candidate", acc_stress, keys, order),
            "_quiet": F.sum("candidate").over(before) == 0,
        }
    )
    df = df.withColumn("cc", flag_or_zero((F.col("candidate") == 1) & F.col("_quiet"))).drop("_quiet")
    return df.withColumn("acc_cc", W.cumulative_sum("cc", keys, order).cast("bigint"))


def crisis_markers(df: DataFrame) -> DataFrame:
    """Marker height ``erpi + 0.01`` and label ``acc_cc`` on crisis rows only."""
    on = F.col("cc") == 1
    return df.withColumns(
        {"cc_plot": F.when(on, F.col("erpi") + F.lit(0.01)), "acc_cc_plot": F.when(on, F.col("acc_cc"))}
    )


def standardized_levels(df: DataFrame) -> DataFrame:
    """``std_e`` and ``std_fx``: levels against their rolling mean and sd."""
    return df.withColumns(
        {
            "std_e": safe_ratio(F.col("e") - F.col("e_mean"), F.col("e_sd")),
            "std_fx": safe_ratio(F.col("fx") - F.col("fx_mean"), F.col("fx_sd")),
        }
    )


def detect(panel: DataFrame, params: DetectorParams, keys: Sequence[str] = KEYS,
           order: Sequence[str] = ORDER) -> DataFrame:
    """The interactive detector over a panel, before geography and display filters."""
    df = pressure_index(panel, params.sd_w, params.start, keys, order)
    df = crisis_trigger(df, params.erpi_w, params.eta, keys, order)
    df = crisis_candidates(df, params.delta)
    df = crisis_cooldown(df, params.acc_stress, keys, order)
    return standardized_levels(crisis_markers(df))


def baseline_cooldown(df: DataFrame, delta: float, acc_stress: int, keys: Sequence[str] = KEYS,
                      order: Sequence[str] = ORDER) -> DataFrame:
    """The start-up detector's cooldown, which counts every trigger breach.

    ``acc_above_trigger`` sums above_trigger (null as 0) over the current and
    ``acc_stress - 1`` earlier rows; a crisis needs erpi > delta, a breach now and
    no breach in the previous row's window, so breaches under the floor also
    suppress later crises.  Its marker is the series' largest erpi plus 0.01,
    blank for a series with any missing erpi.
    """
    breach = F.coalesce(F.col("above_trigger"), F.lit(0))
    before = W.series_window(keys, order).rowsBetween(-acc_stress, -1)
    df = df.withColumns(
        {
            "acc_above_trigger": W.rolling_count_sum(breach, acc_stress, keys, order),
            "_quiet": F.sum(breach).over(before) == 0,
        }
    )
    cc = flag_or_zero((F.col("erpi") > F.lit(float(delta))) & F.col("_quiet") & (F.col("above_trigger") == 1))
    df = df.withColumn("cc", cc).drop("_quiet")
    df = df.withColumn("acc_cc", W.cumulative_sum("cc", keys, order).cast("bigint"))
    on = F.col("cc") == 1
    return df.withColumns(
        {
            "cc_plot": F.when(on, W.series_max("erpi", keys, order) + F.lit(0.01)),
            "acc_cc_plot": F.when(on, F.col("acc_cc")),
        }
    )


def detect_baseline(panel: DataFrame, params: DetectorParams, keys: Sequence[str] = KEYS,
                    order: Sequence[str] = ORDER) -> DataFrame:
    df = pressure_index(panel, params.sd_w, params.start, keys, order, with_means=False)
    df = crisis_trigger(df, params.erpi_w, params.eta, keys, order)
    df = crisis_candidates(df, params.delta).drop("candidate")
    return baseline_cooldown(df, params.delta, params.acc_stress, keys, order)


def accepted_cooldown(df: DataFrame, acc_stress: int, keys: Sequence[str] = KEYS,
                      order: Sequence[str] = ORDER) -> DataFrame:
    """Cooldown against accepted crises: a candidate counts only when no accepted
    crisis lies in the ``acc_stress`` rows before it.

    Each decision depends on earlier decisions, which no window frame expresses.
    Per series, the row numbers of the candidates are gathered (one short array
    per series, bounded by its number of months), a left fold accepts each one
    lying more than ``acc_stress`` rows after the last accepted one, and the
    accepted positions are joined back on the series key.  Both sides are
    partitioned by that key already, so the join adds no shuffle.
    """
    rn = F.row_number().over(W.series_window(keys, order))
    numbered = df.withColumn("_rn", rn)
    positions = numbered.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("candidate") == 1, F.col("_rn")))).alias("_cand")
    )
    start = F.struct(F.lit(-(10**9)).alias("last"), F.array().cast("array<int>").alias("acc"))
    accepted = positions.select(
        *keys,
        F.aggregate(
            "_cand",
            start,
            lambda s, p: F.when(
                p - s["last"] > F.lit(acc_stress),
                F.struct(p.alias("last"), F.array_append(s["acc"], p).alias("acc")),
            ).otherwise(s),
        )["acc"].alias("_accepted"),
    )
    joined = numbered.join(accepted, list(keys), "left")
    acc = F.coalesce(F.col("_accepted"), F.array().cast("array<int>"))
    return joined.withColumns(
        {
            "cc": F.array_contains(acc, F.col("_rn")).cast("int"),
            "acc_cc": F.size(F.filter(acc, lambda p: p <= F.col("_rn"))).cast("bigint"),
        }
    ).drop("_rn", "_accepted")
