"""Reports over the monitor table, the panel and the landed observations.

Aggregations are written so that Spark can combine partial results on the map
side before shuffling (plain ``groupBy``/``agg``, two-level aggregation instead
of several distinct counts), and per-series logic uses the series key as the
only partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressurewatch.functions import is_finite, month_start, nan_to_null
from pressurewatch.sources import ingest

SERIES_KEY = ingest.SERIES_KEY


# ----------------------------------------------------------------------------
# Monitor reports
# ----------------------------------------------------------------------------


def crisis_calendar(monitor: DataFrame) -> DataFrame:
    """Crisis months with the index, the trigger and the crisis's running number."""
    return monitor.filter(F.col("cc") == 1).select("code", "country", "date", "erpi", "trigger", "acc_cc")


def crisis_counts_by_country(monitor: DataFrame) -> DataFrame:
    crisis_date = F.when(F.col("cc") == 1, F.col("date"))
    return monitor.groupBy("code").agg(
        F.first("country").alias("country"),
        F.count(F.lit(1)).alias("months"),
        F.sum("cc").cast("bigint").alias("crises"),
        F.min(crisis_date).alias("first_crisis"),
        F.max(crisis_date).alias("last_crisis"),
    )


def crisis_counts_by_continent_year(monitor: DataFrame) -> DataFrame:
    """Per (continent, year): areas with rows, crisis months and areas in crisis.

    Aggregates per area first, then per group, instead of two distinct counts.
    """
    per_area = monitor.groupBy("continent", "year", "code").agg(F.sum("cc").alias("_crises"))
    return per_area.groupBy("continent", "year").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("_crises").cast("bigint").alias("crises"),
        F.count_if(F.col("_crises") > 0).alias("areas_in_crisis"),
    )


def simultaneous_crises(monitor: DataFrame, k: int = 2) -> DataFrame:
    """(region, date) pairs where at least ``k`` areas of the region enter a crisis."""
    hits = monitor.filter((F.col("cc") == 1) & F.col("region").isNotNull())
    grouped = hits.groupBy("region", "date").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    return grouped.select("region", "date", F.size("codes").cast("bigint").alias("areas"), "codes").filter(
        F.col("areas") >= k
    )


def latest_pressure_status(monitor: DataFrame) -> DataFrame:
    """Each area's latest row with its last crisis and the rows since it.

    ``acc_cc`` only grows and steps up exactly at crisis rows, so the rows sharing
    an area's highest ``acc_cc`` are its last crisis row and every row after it.
    A first aggregation per (area, acc_cc) and a second per area give everything
    without a window.
    """
    latest = F.struct("date", "erpi", "trigger", "above_trigger", "acc_cc", "country")
    by_count = monitor.groupBy("code", "acc_cc").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(latest, F.col("date")).alias("_latest"),
        F.max(F.when(F.col("cc") == 1, F.col("date"))).alias("_last_crisis"),
    )
    top = by_count.groupBy("code").agg(
        F.max_by(F.struct("_rows", "_latest", "acc_cc"), F.col("acc_cc")).alias("_top"),
        F.max("_last_crisis").alias("last_crisis"),
    )
    return top.select(
        "code",
        F.col("_top._latest.country").alias("country"),
        F.col("_top._latest.date").alias("date"),
        F.col("_top._latest.erpi").alias("erpi"),
        F.col("_top._latest.trigger").alias("trigger"),
        F.col("_top._latest.above_trigger").alias("above_trigger"),
        F.col("_top._latest.acc_cc").alias("acc_cc"),
        "last_crisis",
        F.when(F.col("last_crisis").isNotNull(), F.col("_top._rows") - 1).cast("bigint").alias("rows_since_crisis"),
    )


def top_pressure_months(monitor: DataFrame, k: int = 5) -> DataFrame:
    """Each area's ``k`` months of highest pressure (+inf first, ties by earlier date)."""
    w = Window.partitionBy("code").orderBy(F.col("erpi").desc(), F.col("date").asc())
    ranked = monitor.filter(F.col("erpi").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("code", F.col("rank").cast("int"), "date", "erpi", "cc")


def crisis_free_spells(monitor: DataFrame) -> DataFrame:
    """Each area's longest run of consecutive rows without a crisis (earliest on ties).

    Within an area's monitor rows ``acc_cc`` changes exactly at crisis rows, so the
    quiet rows sharing one ``acc_cc`` value form one run.
    """
    runs = monitor.filter(F.col("cc") == 0).groupBy("code", "acc_cc").agg(
        F.count(F.lit(1)).alias("quiet_rows"), F.min("date").alias("spell_start"), F.max("date").alias("spell_end")
    )
    w = Window.partitionBy("code").orderBy(F.col("quiet_rows").desc(), F.col("spell_start").asc())
    best = runs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("code", "quiet_rows", "spell_start", "spell_end")


def year_end_by_continent(monitor: DataFrame) -> DataFrame:
    """Map frames (December rows) summarised per continent and year."""
    frames = monitor.filter(F.col("month") == 12)
    return frames.groupBy("continent", "year").agg(
        F.count(F.lit(1)).alias("areas"),
        F.count_if(F.col("acc_cc") > 0).alias("areas_with_crises"),
        F.avg("acc_cc").alias("mean_crises"),
        F.max("acc_cc").alias("max_crises"),
    )


def country_list(baseline: DataFrame) -> DataFrame:
    """Country names with at least one start-up detector row."""
    return baseline.select("country").distinct()


def erpi_quantiles_approx(monitor: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95% quantiles of finite erpi per continent, in one pass."""
    finite = monitor.filter(is_finite(F.col("erpi")))
    qs = F.percentile_approx("erpi", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    out = finite.groupBy("continent").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select("continent", "n", *[F.col("_q")[i].alias(n) for i, n in
                                          enumerate(["p05", "p25", "p50", "p75", "p95"])])


def country_summary_approx(monitor: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Every area's erpi summary with exact n, missing, min, mean, max and approximate quartiles."""
    qs = F.percentile_approx("erpi", [0.25, 0.5, 0.75], accuracy)
    out = monitor.groupBy("code").agg(
        F.count("erpi").alias("n"),
        F.count_if(F.col("erpi").isNull()).alias("missing"),
        F.min("erpi").alias("min"),
        qs.alias("_q"),
        F.avg("erpi").alias("mean"),
        F.max("erpi").alias("max"),
    )
    return out.filter(F.col("n") > 0).select(
        "code", "n", F.col("missing").cast("bigint"), "min", F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"), "mean", F.col("_q")[2].alias("q3"), "max"
    )


# ----------------------------------------------------------------------------
# Panel reports
# ----------------------------------------------------------------------------


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def _index_to_date(idx):
    return month_start(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Each series' first and last month, rows, calendar gaps and missing values."""
    idx = _month_index()
    stats = panel.groupBy("code").agg(
        F.min(idx).alias("_lo"),
        F.max(idx).alias("_hi"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("e").isNull()).alias("e_missing"),
        F.count_if(F.col("fx").isNull()).alias("fx_missing"),
    )
    return stats.select(
        "code",
        _index_to_date(F.col("_lo")).alias("first_month"),
        _index_to_date(F.col("_hi")).alias("last_month"),
        "months",
        (F.col("_hi") - F.col("_lo") + 1 - F.col("months")).cast("bigint").alias("gaps"),
        F.col("e_missing").cast("bigint"),
        F.col("fx_missing").cast("bigint"),
    )


def calendar_gaps(panel: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each series (one row per month)."""
    idx = _month_index()
    w = Window.partitionBy("code").orderBy("_idx")
    steps = panel.select("code", idx.alias("_idx")).withColumn("_prev", F.lag("_idx").over(w))
    holes = steps.filter(F.col("_idx") - F.col("_prev") > 1)
    missing = holes.select("code", F.explode(F.sequence(F.col("_prev") + 1, F.col("_idx") - 1)).alias("_m"))
    return missing.select("code", F.floor(F.col("_m") / 12).cast("int").alias("year"),
                          (F.col("_m") % 12 + 1).cast("int").alias("month"))


# ----------------------------------------------------------------------------
# Observation reports
# ----------------------------------------------------------------------------


def area_key_problems(areas: DataFrame) -> DataFrame:
    """One row: null and repeated counts of iso2c and iso3c in the area table."""
    return areas.agg(
        F.count_if(F.col("iso2c").isNull()).alias("null_iso2c"),
        (F.count("iso2c") - F.count_distinct("iso2c")).alias("repeated_iso2c"),
        F.count_if(F.col("iso3c").isNull()).alias("null_iso3c"),
        (F.count("iso3c") - F.count_distinct("iso3c")).alias("repeated_iso3c"),
    )


def unknown_area_codes(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Observation codes without an area row, with their row counts.

    Rows are counted per code first (map-side combined), so the anti-join sees
    one row per code rather than every observation.
    """
    counts = observations.filter(F.col("iso2c").isNotNull()).groupBy("iso2c").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.join(areas.select("iso2c"), "iso2c", "left_anti")


def data_quality_report(observations: DataFrame) -> DataFrame:
    """Problem counts per (indicator, freq) of the landed observations.

    One scan: rows are first grouped by their key and revision with a copy count
    (rows equal in these are copies, so partial aggregation collapses them on the
    map side, and the landing time is never read); every counter
    is then a sum over those distinct rows, and the superseded count uses the
    same shuffle output (Spark reuses the exchange).
    """
    copies = observations.groupBy("freq", "indicator", "iso2c", "year_month", "revision").agg(
        F.any_value("value").alias("value"), F.count(F.lit(1)).alias("_n"))
    checked = ingest.with_period(copies)
    is_m = F.col("freq") == "M"
    n = F.col("_n")

    def total(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    totals = checked.groupBy("indicator", "freq").agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        total(F.col("iso2c").isNull() | (F.col("iso2c") == "")).alias("missing_code"),
        total(is_m & (F.col("reason") == "bad_period")).alias("bad_period"),
        total(F.col("value").isNull()).alias("null_values"),
        total(F.isnan("value")).alias("nan_values"),
        total(F.col("value") == 0).alias("zero_values"),
    )
    # The good-row condition sits inside the aggregates rather than in a filter, so
    # this branch reads the same grouped rows as the totals (one scan, one shuffle).
    good = is_m & F.col("reason").isNull()
    per_revision = checked.groupBy("freq", *SERIES_KEY, "revision").agg(
        F.sum(F.when(good, n)).alias("_n"))
    good_rev = F.when(F.col("_n").isNotNull(), F.col("revision"))
    per_key = per_revision.groupBy("freq", *SERIES_KEY).agg(
        (F.sum("_n") - F.max_by("_n", good_rev)).alias("_superseded"))
    superseded = per_key.groupBy("indicator", "freq").agg(
        F.coalesce(F.sum("_superseded"), F.lit(0)).alias("superseded"))
    # Combined with a union and a final aggregation rather than a join: a join would
    # add key filters to one branch and stop Spark from reusing the shared shuffle.
    counters = ["rows", "_distinct", "missing_code", "bad_period", "null_values", "nan_values", "zero_values"]
    zero = F.lit(0).cast("bigint")
    both = totals.select("indicator", "freq", *[F.col(c).cast("bigint") for c in counters],
                         zero.alias("superseded")).unionByName(
        superseded.select("indicator", "freq", *[zero.alias(c) for c in counters],
                          F.col("superseded").cast("bigint")))
    out = both.groupBy("indicator", "freq").agg(*[F.sum(c).alias(c) for c in counters + ["superseded"]])
    return out.select(
        "indicator",
        "freq",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("copies"),
        *[F.col(c).cast("bigint").alias(c) for c in ("missing_code", "bad_period", "null_values", "nan_values",
                                                      "zero_values", "superseded")],
    )


def revision_history(observations: DataFrame) -> DataFrame:
    """Per revised monthly value: vintages, first and newest value, and whether they differ."""
    good = ingest.good_monthly(observations)
    grouped = good.groupBy(*SERIES_KEY).agg(
        F.count_distinct("revision").alias("revisions"),
        nan_to_null(F.min_by("value", "revision")).alias("first_value"),
        nan_to_null(F.max_by("value", "revision")).alias("last_value"),
    )
    same = (F.col("first_value").isNull() & F.col("last_value").isNull()) | F.coalesce(
        F.col("first_value") == F.col("last_value"), F.lit(False))
    return grouped.filter(F.col("revisions") >= 2).select(*SERIES_KEY, "revisions", "first_value", "last_value",
                                                          (~same).alias("changed"))


def active_areas_per_month_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (year, month): exact count of clean non-null values and approximate distinct areas."""
    present = clean.filter(F.col("value").isNotNull())
    return present.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("iso2c", rsd).alias("areas"))


def crisis_episodes(monitor: DataFrame) -> DataFrame:
    """Runs of consecutive monitor rows whose pressure index is above the trigger.

    One row per area and run: first and last month, rows in the run, peak erpi and
    whether the detector declared a crisis inside it.  The run number is the
    difference between an area's row number and its row number among breach
    rows (gaps and islands), so one window over the area's rows suffices.
    """
    w_all = Window.partitionBy("code").orderBy("year", "month")
    w_breach = Window.partitionBy("code", "_breach").orderBy("year", "month")
    marked = monitor.withColumn("_breach", F.coalesce(F.col("above_trigger"), F.lit(0)) == 1)
    numbered = marked.withColumn("_run", F.row_number().over(w_all) - F.row_number().over(w_breach))
    runs = numbered.filter(F.col("_breach")).groupBy("code", "_run").agg(
        F.first("country").alias("country"),
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("months"),
        F.max("erpi").alias("peak_erpi"),
        (F.max("cc") == 1).alias("declared"),
    )
    return runs.select("code", "country", "start", "end", "months", "peak_erpi", "declared")


def regional_pressure(monitor: DataFrame) -> DataFrame:
    """Per (region, month): reporting areas, mean finite pressure index, share above trigger.

    A null region forms its own group.  The share counts areas whose index is
    above the trigger among those where both are known.
    """
    finite = is_finite(F.col("erpi"))
    known = F.col("above_trigger").isNotNull()
    grouped = monitor.groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("areas"),
        F.avg(F.when(finite, F.col("erpi"))).alias("mean_erpi"),
        F.count_if(known).alias("_known"),
        F.count_if(F.col("above_trigger") == 1).alias("_above"),
    )
    return grouped.select(
        "region", "date", "areas", "mean_erpi",
        F.when(F.col("_known") > 0, F.col("_above") / F.col("_known")).alias("share_above_trigger"),
    )
