"""Entry points: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is the landing folder holding the tables ``observations``,
``areas``, ``indicator_catalog`` and ``scenarios`` as Parquet.  Optional
keyword arguments carry detector parameters, a country name or an output
folder.  Jobs that publish tables write them below ``spark.checkpoint.dir``
(see ``workspace``) unless an output folder is given, replacing earlier
versions whole, and return what they published.

Example::

    from pressurewatch import jobs, DetectorParams
    monitor = jobs.crisis_detection(spark, "s3://bucket/landing",
                                    params=DetectorParams(eta=2.5))
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pressurewatch import schemas, workspace
from pressurewatch.functions import period_month, period_year
from pressurewatch.operators import detect, geography, windows
from pressurewatch.params import BASELINE_PARAMS, DEFAULT_PARAMS, DetectorParams, scenario_checks
from pressurewatch.plans import monitor as monitor_plans
from pressurewatch.plans import events, maintenance, reports, spread, views
from pressurewatch.plans import sweep as sweep_plans
from pressurewatch.sources import history, ingest, sinks, tables
from pressurewatch.sources import panel as panel_src
from pressurewatch.streaming import monitor_stream, panel_stream

_log = logging.getLogger(__name__)


# ----------------------------------------------------------------------------
# Ingestion and the panel
# ----------------------------------------------------------------------------


def ingest_observations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate landed observations, quarantine bad rows and keep the newest vintage.

    Writes the quarantine and the clean table; returns the clean table.
    """
    obs = tables.read_observations(spark, data_dir)
    out = output or workspace.output_path(spark, data_dir, "clean_observations")
    sinks.write_table(ingest.quarantine(obs), _sibling(out, "quarantine"))
    return sinks.publish(ingest.clean_observations(obs), out, schemas.CLEAN_OBSERVATIONS)


def observation_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The monthly rows ingestion rejects, each with its reason, kept as a written table."""
    obs = tables.read_observations(spark, data_dir)
    out = output or workspace.output_path(spark, data_dir, "quarantine")
    return sinks.publish(ingest.quarantine(obs), out, schemas.QUARANTINE)


def observation_validity(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write and return the history table: each landed value and the time span in which it was the newest."""
    out = output or workspace.output_path(spark, data_dir, "observation_history")
    return sinks.publish(history.observation_validity(tables.read_observations(spark, data_dir)), out)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every delivery batch brought: added, changed and repeated values, and rejected rows."""
    return history.delivery_report(tables.read_observations(spark, data_dir))


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct period text with its year, month and validity."""
    texts = tables.read_observations(spark, data_dir).select("year_month").filter(
        F.col("year_month").isNotNull()).distinct()
    ym = F.col("year_month")
    parsed = texts.select("year_month", period_year(ym).alias("year"), period_month(ym).alias("month"))
    return parsed.withColumn("valid", F.col("year").isNotNull() & F.col("month").isNotNull())


def indicator_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog codes of the exchange-rate ('e') and reserves ('fx') indicators."""
    return panel_src.indicator_lookup(tables.read_catalog(spark, data_dir))


def panel(spark: SparkSession, data_dir: str, areas: Sequence[str] | None = None, first_year: int | None = None,
          last_year: int | None = None) -> DataFrame:
    """The monthly panel ``code, year, month, e, fx`` (lazy, not written), of all or of chosen area codes and years."""
    chosen = tables.scan_observations(spark, data_dir, areas=areas, first_year=first_year, last_year=last_year)
    return panel_src.build_panel(chosen, tables.read_catalog(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str, output: str | None = None, areas: Sequence[str] | None = None,
                first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Build the panel from landed observations and write it for later jobs."""
    out = output or workspace.output_path(spark, data_dir, "panel")
    return sinks.publish(panel(spark, data_dir, areas, first_year, last_year), out, schemas.PANEL)


def import_download(spark: SparkSession, download: str, output: str, e_code: str, fx_code: str, areas: Sequence[str] | None = None,
                    first_year: int | None = 1950, last_year: int | None = None) -> DataFrame:
    """Write the panel from a wide CSV download, for chosen indicators, area codes and years."""
    return sinks.publish(tables.read_download(spark, download, e_code, fx_code, areas, first_year, last_year), output, schemas.PANEL)


def panel_snapshot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save the panel to a Parquet folder (replacing an earlier snapshot) and reload it."""
    out = output or workspace.output_path(spark, data_dir, "panel_snapshot")
    return sinks.panel_snapshot(panel(spark, data_dir), out, schemas.PANEL)


# ----------------------------------------------------------------------------
# Detector stages (observation codes, default parameters)
# ----------------------------------------------------------------------------


def pressure_index(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Level statistics, monthly changes and the exchange rate pressure index per area and month."""
    df = detect.pressure_index(panel(spark, data_dir), params.sd_w, params.start)
    return df.select("code", "year", "month", "e", "fx", "e_mean", "fx_mean", "e_sd", "fx_sd",
                     "e_chg", "fx_chg", "erpi")


def _triggered(spark, data_dir, params):
    df = detect.pressure_index(panel(spark, data_dir), params.sd_w, params.start)
    return detect.crisis_trigger(df, params.erpi_w, params.eta)


def crisis_trigger(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Rolling mean and sd of the pressure index and the crisis trigger (mean + eta sd)."""
    return _triggered(spark, data_dir, params).select("code", "year", "month", "erpi", "erpi_mean", "erpi_sd",
                                                      "trigger")


def crisis_candidates(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Months whose pressure index breaks both the trigger and the floor delta."""
    df = detect.crisis_candidates(_triggered(spark, data_dir, params), params.delta)
    return df.select("code", "year", "month", "erpi", "trigger", "above_trigger", "candidate")


def _cooled(spark, data_dir, params):
    df = detect.crisis_candidates(_triggered(spark, data_dir, params), params.delta)
    return detect.crisis_cooldown(df, params.acc_stress)


def crisis_cooldown(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Candidates kept after a quiet period, and the running crisis count per area."""
    return _cooled(spark, data_dir, params).select("code", "year", "month", "candidate", "acc_above_cc", "cc",
                                                   "acc_cc")


def crisis_markers(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Marker height and label of crisis months for the pressure chart."""
    df = detect.crisis_markers(_cooled(spark, data_dir, params))
    return df.select("code", "year", "month", "cc", "cc_plot", "acc_cc_plot")


def accepted_crisis_cooldown(spark: SparkSession, data_dir: str,
                             params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Cooldown against accepted crises rather than candidates."""
    df = detect.crisis_candidates(_triggered(spark, data_dir, params), params.delta)
    return detect.accepted_cooldown(df, params.acc_stress).select("code", "year", "month", "candidate", "cc",
                                                                  "acc_cc")


def undefined_pressure_rows(spark: SparkSession, data_dir: str,
                            params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Detector rows whose pressure index is missing or infinite, with the cause."""
    df = detect.pressure_index(panel(spark, data_dir), params.sd_w, params.start, with_means=False)
    inf = F.lit(float("inf"))
    bad = df.filter(F.col("erpi").isNull() | (F.abs(F.col("erpi")) == inf))
    reason = (
        F.when((F.abs(F.col("e_chg")) == inf) | (F.abs(F.col("fx_chg")) == inf), F.lit("zero_level"))
        .when(F.col("e_sd").isNull() | F.col("fx_sd").isNull(), F.lit("missing_sd"))
        .when(F.col("fx_sd") == 0, F.lit("flat_reserves"))
        .otherwise(F.lit("undefined"))
    )
    return bad.select("code", "year", "month", "e_sd", "fx_sd", "e_chg", "fx_chg", "erpi", reason.alias("reason"))


# ----------------------------------------------------------------------------
# Monitor tables
# ----------------------------------------------------------------------------


def detection(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """The monitor table for ``params`` as a lazy plan (nothing written)."""
    params.validate()
    return monitor_plans.crisis_detection(panel(spark, data_dir), tables.read_areas(spark, data_dir), params)


def crisis_detection(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS,
                     output: str | None = None) -> DataFrame:
    """Flagship: validate parameters, build the panel, detect crises, write the monitor table."""
    params.validate()
    out = output or workspace.output_path(spark, data_dir, "monitor")
    return sinks.publish(detection(spark, data_dir, params), out, schemas.MONITOR)


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start-up detector's table as a lazy plan."""
    return monitor_plans.baseline_detection(panel(spark, data_dir), tables.read_areas(spark, data_dir),
                                            BASELINE_PARAMS)


def baseline_detection(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the fixed start-up detector over all years and write the baseline table."""
    out = output or workspace.output_path(spark, data_dir, "baseline")
    return sinks.publish(baseline(spark, data_dir), out, schemas.BASELINE)


def detection_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where the default interactive detector and the start-up detector disagree."""
    m = detection(spark, data_dir).select("code", "year", "month", F.col("cc").alias("detection_cc"),
                                          F.col("erpi").alias("detection_erpi"))
    b = baseline(spark, data_dir).select("code", "year", "month", F.col("cc").alias("baseline_cc"),
                                         F.col("erpi").alias("baseline_erpi"))
    joined = m.join(b, ["code", "year", "month"], "inner").filter(F.col("detection_cc") != F.col("baseline_cc"))
    return joined.select("code", "year", "month", "detection_cc", "baseline_cc", "detection_erpi", "baseline_erpi")


def single_country_detection(spark: SparkSession, data_dir: str, country: str | None = None,
                             params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """The monitor of one country, computed from that country's series only."""
    params.validate()
    areas = tables.read_areas(spark, data_dir)
    name = country if country is not None else featured_country(spark, data_dir)
    return monitor_plans.single_country_detection(panel(spark, data_dir), areas, name, params)


def featured_country(spark: SparkSession, data_dir: str) -> str:
    """Default country for single-country views: the published area with the most
    panel rows, ties broken by the smallest name (a single value)."""
    counts = geography.exclude_codes(panel(spark, data_dir)).groupBy("code").count()
    areas = tables.read_areas(spark, data_dir)
    ranked = counts.join(areas, counts["code"] == areas["iso2c"], "inner").orderBy(
        F.col("count").desc(), F.col("country").asc())
    row = ranked.select("country").first()
    return row["country"] if row is not None else ""


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each detector scenario and say which are usable and why not."""
    return scenario_checks(tables.read_scenarios(spark, data_dir))


def _sibling(path: str, name: str) -> str:
    return f"{path.rstrip('/')}_{name}"


# ----------------------------------------------------------------------------
# Views of the monitor
# ----------------------------------------------------------------------------



def world_map_frames(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Each country's accumulated crisis count at every December."""
    return views.world_map_frames(detection(spark, data_dir, params))


def world_table(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """The formatted all-country display table."""
    return views.world_table(detection(spark, data_dir, params))


def _country_monitor(spark, data_dir, country, params):
    return single_country_detection(spark, data_dir, country, params)


def country_table(spark: SparkSession, data_dir: str, country: str | None = None,
                  params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """The formatted display table of one country, without the country column."""
    name = country if country is not None else featured_country(spark, data_dir)
    return views.country_table(_country_monitor(spark, data_dir, name, params), name)


def country_summary(spark: SparkSession, data_dir: str, country: str | None = None,
                    params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Quartile summary of one country's date, rate, reserves, index and crisis count."""
    return views.country_summary(_country_monitor(spark, data_dir, country, params))


def pressure_series(spark: SparkSession, data_dir: str, country: str | None = None,
                    params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """One country's pressure index, trigger and crisis markers over time."""
    return views.pressure_series(_country_monitor(spark, data_dir, country, params))


def exchange_rate_series(spark: SparkSession, data_dir: str, country: str | None = None,
                         params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """One country's exchange rate over the months that survive the detector."""
    return views.exchange_rate_series(_country_monitor(spark, data_dir, country, params))


def reserves_series(spark: SparkSession, data_dir: str, country: str | None = None,
                    params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """One country's international reserves over the months that survive the detector."""
    return views.reserves_series(_country_monitor(spark, data_dir, country, params))


def browse_table(spark: SparkSession, data_dir: str, search: str = "", sort: str = "country",
                 ascending: bool = True, page: int = 1, size: int = 10,
                 params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """One page of the searched and sorted display table."""
    return views.browse_table(detection(spark, data_dir, params), search, sort, ascending, page, size)


def export_world_table_csv(spark: SparkSession, data_dir: str, country: str | None = None,
                           output: str | None = None, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Write the display table (one country's when a name is given) as CSV with
    display-label headers, replacing earlier content; return the folder read back."""
    if country is None:
        table = world_table(spark, data_dir, params)
    else:
        table = country_table(spark, data_dir, country, params)
    out = output or workspace.output_path(spark, data_dir, "world_table_csv")
    sinks.export_csv(table, out, views.DISPLAY_LABELS)
    return sinks.read_csv_export(spark, out, views.DISPLAY_LABELS)


def crisis_calendar(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """In which months did each country have a currency crisis."""
    return reports.crisis_calendar(detection(spark, data_dir, params))


def crisis_counts_by_country(spark: SparkSession, data_dir: str,
                             params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Per area: monitor rows, crises in the displayed years, first and last crisis."""
    return reports.crisis_counts_by_country(detection(spark, data_dir, params))


def crisis_counts_by_continent_year(spark: SparkSession, data_dir: str,
                                    params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Per continent and year: areas, crisis months and areas in crisis."""
    return reports.crisis_counts_by_continent_year(detection(spark, data_dir, params))


def simultaneous_crises(spark: SparkSession, data_dir: str, k: int = 2,
                        params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Months in which at least ``k`` areas of one region enter a crisis together."""
    return reports.simultaneous_crises(detection(spark, data_dir, params), k)


def latest_pressure_status(spark: SparkSession, data_dir: str,
                           params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Each country's latest month; the display-year limit does not apply."""
    return reports.latest_pressure_status(detection(spark, data_dir, params.with_display(None, None)))


def top_pressure_months(spark: SparkSession, data_dir: str, k: int = 5,
                        params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Each area's ``k`` months of highest pressure."""
    return reports.top_pressure_months(detection(spark, data_dir, params), k)


def crisis_free_spells(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Each area's longest run of consecutive monitor rows without a crisis."""
    return reports.crisis_free_spells(detection(spark, data_dir, params))


def year_end_by_continent(spark: SparkSession, data_dir: str,
                          params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """December map frames summarised per continent and year."""
    return reports.year_end_by_continent(detection(spark, data_dir, params))


def erpi_quantiles_approx(spark: SparkSession, data_dir: str,
                          params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate quantiles of the finite pressure index per continent."""
    return reports.erpi_quantiles_approx(detection(spark, data_dir, params))


def country_summary_approx(spark: SparkSession, data_dir: str,
                           params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Every area's pressure index summary with approximate quartiles, in one pass."""
    return reports.country_summary_approx(detection(spark, data_dir, params))


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names offered for selection: those with a start-up detector row."""
    return reports.country_list(baseline(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel series' span, calendar gaps and missing values."""
    return reports.panel_coverage(panel(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months missing inside each panel series."""
    return reports.calendar_gaps(panel(spark, data_dir))


def area_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation codes without an area row.

    Fails first when the area table has a null or repeated iso2c or iso3c: the
    problem is logged and no rows are returned.
    """
    areas = tables.read_areas(spark, data_dir)
    problems = reports.area_key_problems(areas).first()
    unknown = reports.unknown_area_codes(tables.read_observations(spark, data_dir), areas)
    if any(problems[c] for c in problems.asDict()):
        _log.error("area table has bad keys: %s", problems.asDict())
        return unknown.filter(F.lit(False))
    return unknown


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem counts per indicator and frequency of the landed observations."""
    return reports.data_quality_report(tables.read_observations(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revised monthly value: vintages and whether first and newest differ."""
    return reports.revision_history(tables.read_observations(spark, data_dir))


def active_areas_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: clean non-null values (exact) and reporting areas (approximate)."""
    clean = ingest.clean_observations(tables.read_observations(spark, data_dir))
    return reports.active_areas_per_month_approx(clean)


# ----------------------------------------------------------------------------
# Rolling statistics of every clean indicator series
# ----------------------------------------------------------------------------


INDICATOR_SERIES = ("iso2c", "indicator")


def _clean(spark, data_dir):
    return ingest.clean_observations(tables.read_observations(spark, data_dir)).select(
        "iso2c", "indicator", "year", "month", "value")


def rolling_mean(spark: SparkSession, data_dir: str, width: int = 12) -> DataFrame:
    """Trailing mean over ``width`` rows of every clean indicator series."""
    return _clean(spark, data_dir).withColumn("rolling_mean",
                                              windows.rolling_mean("value", width, INDICATOR_SERIES))


def rolling_sd(spark: SparkSession, data_dir: str, width: int = 12) -> DataFrame:
    """Trailing sample standard deviation over ``width`` rows of every clean indicator series."""
    return _clean(spark, data_dir).withColumn("rolling_sd", windows.rolling_sd("value", width, INDICATOR_SERIES))


def rolling_sum(spark: SparkSession, data_dir: str, width: int = 6) -> DataFrame:
    """Trailing sum over ``width`` rows of every clean indicator series (0 when all missing)."""
    return _clean(spark, data_dir).withColumn("rolling_sum", windows.rolling_sum("value", width, INDICATOR_SERIES))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every clean indicator series against its previous row."""
    return windows.pct_change(_clean(spark, data_dir), "value", "pct_change", INDICATOR_SERIES)


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of every clean indicator series."""
    return _clean(spark, data_dir).withColumn("running_sum", windows.cumulative_sum("value", INDICATOR_SERIES))


def series_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series maximum of every clean indicator series, blank if any value is missing."""
    return _clean(spark, data_dir).withColumn("series_max", windows.series_max("value", INDICATOR_SERIES))


def rolling_zscore(spark: SparkSession, data_dir: str, width: int = 12) -> DataFrame:
    """Every clean indicator value against its trailing mean and sd over ``width`` rows."""
    return _clean(spark, data_dir).withColumn("zscore", windows.rolling_zscore("value", width, INDICATOR_SERIES))


def rolling_apply(spark: SparkSession, data_dir: str, width: int = 12, fn=None,
                  output: str = "rolling_median") -> DataFrame:
    """Apply ``fn`` (default: the exact, interpolated median) to each trailing window of every series."""
    fn = fn or _window_median
    return windows.rolling_apply(_clean(spark, data_dir), "value", width, fn, output, INDICATOR_SERIES)


def _window_median(c):
    return F.percentile(c, F.lit(0.5))


# ----------------------------------------------------------------------------
# Parameter sweeps
# ----------------------------------------------------------------------------

SWEEP_SCHEMA = StructType(schemas.MONITOR.fields + [StructField("scenario", StringType(), True)])


#: Parts of the sweep that one task writes one after the other, so that it doesn't leave a small file of each.
PARTS_PER_WRITER = 24
#: A writer keeps the files of this many scenarios open; beyond that it sorts.
OPEN_SCENARIOS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def _sweep_inputs(spark: SparkSession, data_dir: str, stages: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A written panel, the areas and the valid scenarios."""
    written = sinks.publish(panel(spark, data_dir), f"{stages}/panel", schemas.PANEL)
    return written, tables.read_areas(spark, data_dir), sweep_plans.valid_scenarios(tables.read_scenarios(spark, data_dir))


def _sweep_rows(spark: SparkSession, data_dir: str, stages: str) -> DataFrame:
    """The sweep over a written panel, itself still lazy: callers pay only for the columns they use."""
    return sweep_plans.parameter_sweep(*_sweep_inputs(spark, data_dir, stages))


def parameter_sweep(spark: SparkSession, data_dir: str, output: str | None = None, files_per_scenario: int | None = None) -> DataFrame:
    """Run the detector once per valid scenario in one job; invalid scenarios are counted in
    the log, written beside the sweep with their reasons, and skipped.  The sweep table is
    written partitioned by scenario, with at most ``files_per_scenario`` files for each.  Rows are
    written where they are computed, so this is also the number of tasks; by default, it follows the size of the sweep."""
    out = output or workspace.output_path(spark, data_dir, "sweep")
    invalid = sweep_plans.invalid_scenarios(tables.read_scenarios(spark, data_dir))
    sinks.write_table(invalid, _sibling(out, "invalid_scenarios"))
    _log.warning("skipping %d invalid scenarios, listed in %s", invalid.count(), _sibling(out, "invalid_scenarios"))
    rows, areas, grid = _sweep_inputs(spark, data_dir, _sibling(out, "stages"))
    writers = files_per_scenario or max(spark.sparkContext.defaultParallelism, sweep_plans.partitions(rows, grid) // PARTS_PER_WRITER)
    with workspace.session_settings(spark, OPEN_SCENARIOS):
        sinks.write_table(sweep_plans.parameter_sweep(rows, areas, grid).coalesce(writers), out, partition_by=["scenario"])
    back = spark.read.schema(SWEEP_SCHEMA).parquet(out)
    return back.select("scenario", *[f.name for f in schemas.MONITOR.fields])


def _valid_names(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = scenario_checks(tables.read_scenarios(spark, data_dir))
    return checked.filter(F.col("valid")).select("scenario")


def sweep_crisis_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Crises and affected countries found by each valid scenario."""
    out = output or workspace.output_path(spark, data_dir, "sweep_for_counts")
    rows = _sweep_rows(spark, data_dir, _sibling(out, "stages"))
    return sweep_plans.sweep_crisis_counts(rows, _valid_names(spark, data_dir))


def sweep_agreement(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How many scenarios flag each crisis month, out of those that hold it."""
    out = output or workspace.output_path(spark, data_dir, "sweep_for_agreement")
    return sweep_plans.sweep_agreement(_sweep_rows(spark, data_dir, _sibling(out, "stages")))


def scenario_sensitivity(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Which share of the valid scenarios flags a crisis in each area and year."""
    out = output or workspace.output_path(spark, data_dir, "sweep_for_sensitivity")
    return sweep_plans.scenario_sensitivity(_sweep_rows(spark, data_dir, _sibling(out, "stages")))


# ----------------------------------------------------------------------------
# Revisions and incremental maintenance
# ----------------------------------------------------------------------------


def revision_impact(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Crisis flags from first-published values against the newest ones, where they differ."""
    params.validate()
    obs = tables.read_observations(spark, data_dir)
    codes = panel_src.resolve_indicator_codes(tables.read_catalog(spark, data_dir))
    good = panel_src.scoped_good_rows(obs, codes)
    areas = tables.read_areas(spark, data_dir)
    key = ["code", "year", "month"]
    both = panel_src.panel_both_vintages(good, codes)
    both = sinks.publish(both, workspace.output_path(spark, data_dir, "revision_panels"))  # one scan for both detectors
    latest = monitor_plans.crisis_detection(both.select(*key, "e", "fx"), areas, params)
    first_panel = both.select(*key, F.col("e_first").alias("e"), F.col("fx_first").alias("fx"))
    first = monitor_plans.crisis_detection(first_panel, areas, params)
    joined = first.select(*key, F.col("cc").alias("cc_first")).join(
        latest.select(*key, F.col("cc").alias("cc_latest")), key, "full_outer")
    return joined.filter(~F.col("cc_first").eqNullSafe(F.col("cc_latest"))).select(*key, "cc_first", "cc_latest")


def _bucketed_detection(spark, observations, catalog, areas, params, buckets):
    codes = panel_src.resolve_indicator_codes(catalog)
    p = panel_src.panel_from_good_rows(panel_src.scoped_good_rows(observations, codes), codes)
    p = p.withColumn(maintenance.BUCKET, maintenance.area_bucket("code", buckets))
    return monitor_plans.crisis_detection(p, areas, params, keep=(maintenance.BUCKET,))


def merge_into_monitor(spark: SparkSession, path: str, observations: DataFrame, new_rows: DataFrame,
                       catalog: DataFrame, areas: DataFrame, params: DetectorParams = DEFAULT_PARAMS,
                       buckets: int = maintenance.DEFAULT_BUCKETS) -> list[int]:
    """Replace, in the bucketed monitor table at ``path``, every bucket holding an area
    with a row in ``new_rows``, recomputed from all of ``observations``.

    Returns the buckets rewritten.  Other buckets are not touched.
    """
    codes = panel_src.resolve_indicator_codes(catalog)
    relevant = panel_src.scoped_good_rows(new_rows, codes)
    touched = maintenance.touched_buckets(relevant.select("iso2c"), "iso2c", buckets)
    if not touched:
        return []
    scoped = observations.filter(maintenance.area_bucket("iso2c", buckets).isin(touched))
    rows = _bucketed_detection(spark, scoped, catalog, areas, params, buckets)
    staging = f"{path.rstrip('/')}_merge_staging"
    sinks.write_table(rows, staging)
    staged = sinks.read_back(spark, staging, maintenance.with_bucket(schemas.MONITOR))
    maintenance.write_buckets(staged, path, touched, schemas.MONITOR)
    return touched


def detection_upsert(spark: SparkSession, data_dir: str, split_at: str = "2026-07-01T00:00:00",
                     output: str | None = None, params: DetectorParams = DEFAULT_PARAMS,
                     buckets: int = maintenance.DEFAULT_BUCKETS) -> DataFrame:
    """Build the stored monitor from rows landed before ``split_at`` (UTC), then merge
    every later row by replacing the buckets of the areas it touches."""
    params.validate()
    cutoff_us = _utc_micros(split_at)
    obs = tables.read_observations(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    areas = tables.read_areas(spark, data_dir)
    cutoff = F.timestamp_micros(F.lit(cutoff_us))  # compared with the stored column, so the scan can skip row groups
    out = output or workspace.output_path(spark, data_dir, "monitor_upsert")
    initial = _bucketed_detection(spark, obs.filter(F.col("loaded_at") < cutoff), catalog, areas, params, buckets)
    initial.write.mode("overwrite").partitionBy(maintenance.BUCKET).parquet(out)
    merge_into_monitor(spark, out, obs, obs.filter(F.col("loaded_at") >= cutoff), catalog, areas, params, buckets)
    return maintenance.read_buckets(spark, out, schemas.MONITOR).drop(maintenance.BUCKET)


def _utc_micros(text: str) -> int:
    stamp = dt.datetime.fromisoformat(text)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return int(stamp.timestamp() * 1_000_000)


# ----------------------------------------------------------------------------
# Refresh jobs
# ----------------------------------------------------------------------------


def check_area_keys(areas: DataFrame) -> None:
    """Raise ValueError when the area table has a null or repeated iso2c or iso3c."""
    problems = reports.area_key_problems(areas).first().asDict()
    if any(problems.values()):
        raise ValueError(f"area table has bad keys: {problems}")


def startup_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Landed files to the country selector.

    Writes the clean observations, the quarantine, the panel, the start-up
    (baseline) table and the country list, each replacing its previous version;
    later steps read what earlier steps wrote.  Returns the country list.
    """
    root = output or workspace.output_path(spark, data_dir, "startup")
    areas = tables.read_areas(spark, data_dir)
    check_area_keys(areas)
    obs = tables.read_observations(spark, data_dir)
    sinks.write_table(ingest.quarantine(obs), f"{root}/quarantine")
    clean = sinks.publish(ingest.clean_observations(obs), f"{root}/clean_observations", schemas.CLEAN_OBSERVATIONS)
    codes = panel_src.resolve_indicator_codes(tables.read_catalog(spark, data_dir))
    built = sinks.publish(panel_src.panel_from_clean(clean, codes), f"{root}/panel", schemas.PANEL)
    base = sinks.publish(monitor_plans.baseline_detection(built, areas), f"{root}/baseline", schemas.BASELINE)
    return sinks.publish(reports.country_list(base), f"{root}/country_list", schemas.COUNTRY_LIST)


def dashboard_refresh(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS,
                      output: str | None = None) -> DataFrame:
    """Recompute the detector for ``params`` (validated before anything is written) and
    publish the detection table, the map frames, the display table and its CSV, all
    from the same written detection rows.  Returns the detection rows."""
    params.validate()
    root = output or workspace.output_path(spark, data_dir, "dashboard")
    monitor = sinks.publish(detection(spark, data_dir, params), f"{root}/detection", schemas.MONITOR)
    sinks.write_table(views.world_map_frames(monitor), f"{root}/world_map_frames")
    table = views.world_table(monitor)
    sinks.write_table(table, f"{root}/world_table")
    sinks.export_csv(table, f"{root}/world_table_csv", views.DISPLAY_LABELS)
    return monitor


# ----------------------------------------------------------------------------
# Streaming
# ----------------------------------------------------------------------------


def _stream_root(spark: SparkSession, data_dir: str, output: str | None, job: str = "stream") -> str:
    """Default state folder of a stream job: one per application and job, so jobs never
    share a checkpoint; pass the same ``output`` to resume a stream across runs."""
    return output or workspace.output_path(spark, data_dir, f"{job}-{spark.sparkContext.applicationId}")


def run_monitor_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       params: DetectorParams = DEFAULT_PARAMS, max_files_per_trigger: int | None = None,
                       source: str | None = None, job: str = "stream", detect_crises: bool = True) -> str:
    """Process every observation landed so far as a stream and return the state folder.

    ``source`` defaults to the landing folder's observations; a rerun with the same
    ``output`` resumes from its checkpoint.
    """
    root = _stream_root(spark, data_dir, output, job)
    monitor_stream.run(
        spark,
        source or tables.table_path(data_dir, "observations"),
        root,
        tables.read_catalog(spark, data_dir),
        tables.read_areas(spark, data_dir),
        params,
        max_files_per_trigger,
        detect_crises=detect_crises,
    )
    return root


def streaming_refresh(spark: SparkSession, data_dir: str, output: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monitor table current from the observation stream; returns the table."""
    root = run_monitor_stream(spark, data_dir, output, max_files_per_trigger=max_files_per_trigger,
                              job="streaming_refresh")
    return monitor_stream.monitor_table(spark, root)


def streaming_latest_panel(spark: SparkSession, data_dir: str, output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest-vintage panel maintained from the stream by upserting the months that each batch changes."""
    root = _stream_root(spark, data_dir, output, "streaming_latest_panel")
    panel_stream.run(spark, tables.table_path(data_dir, "observations"), root, tables.read_catalog(spark, data_dir), max_files_per_trigger)
    return panel_stream.latest_panel(spark, root)


def streaming_quarantine(spark: SparkSession, data_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bad observation rows diverted from the stream, each exactly once."""
    root = run_monitor_stream(spark, data_dir, output, max_files_per_trigger=max_files_per_trigger,
                              job="streaming_quarantine", detect_crises=False)
    return monitor_stream.quarantine_table(spark, root)


def streaming_crisis_alerts(spark: SparkSession, data_dir: str, output: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for months a stream batch made a new crisis or retracted, with the batch id."""
    root = run_monitor_stream(spark, data_dir, output, max_files_per_trigger=max_files_per_trigger,
                              job="streaming_crisis_alerts")
    return monitor_stream.alerts_table(spark, root)


def landing_volume_daily(spark: SparkSession, data_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows and distinct areas per UTC landing day and indicator, from the stream."""
    root = run_monitor_stream(spark, data_dir, output, max_files_per_trigger=max_files_per_trigger,
                              job="landing_volume_daily", detect_crises=False)
    return monitor_stream.landing_volume(spark, root)


def streaming_world_map(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The December map frames kept current while observations stream in."""
    root = run_monitor_stream(spark, data_dir, output, max_files_per_trigger=max_files_per_trigger,
                              job="streaming_world_map")
    return monitor_stream.world_map_table(spark, root)


def crisis_episodes(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Episodes of consecutive months above the trigger, with span, peak and whether a crisis was declared."""
    return reports.crisis_episodes(detection(spark, data_dir, params))


def regional_pressure(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Per region and month: reporting areas, mean finite pressure index and share above the trigger."""
    return reports.regional_pressure(detection(spark, data_dir, params))


# ----------------------------------------------------------------------------
# Around crises and ahead of them
# ----------------------------------------------------------------------------


def _all_years(spark: SparkSession, data_dir: str, params: DetectorParams) -> DataFrame:
    return detection(spark, data_dir, params.with_display(None, None))


def crisis_durations(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """How long the pressure index stays above its trigger after each crisis."""
    return events.crisis_durations(_all_years(spark, data_dir, params))


def crisis_event_study(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """The typical path of rate, reserves and pressure index around a crisis."""
    return events.crisis_event_study(_all_years(spark, data_dir, params))


def crisis_waves(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Crises of a region that follow each other closely, with start, end and areas hit."""
    return spread.crisis_waves(_all_years(spark, data_dir, params))


def crisis_contagion(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Whether the risk of a crisis is higher after a recent one elsewhere in the region."""
    # Written once: the counts need the rows themselves and their sums by region.
    rows = sinks.publish(_all_years(spark, data_dir, params), workspace.output_path(spark, data_dir, "contagion_monitor"), schemas.MONITOR)
    return spread.crisis_contagion(rows)


def crisis_eta_curve(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS,
                     etas: tuple[float, ...] = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)) -> DataFrame:
    """How many crises every country has at each value of eta."""
    return spread.crisis_eta_curve(panel(spark, data_dir), tables.read_areas(spark, data_dir), params, etas)


def exchange_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of pegged and of floating exchange rate in every area's history."""
    return spread.exchange_regimes(panel(spark, data_dir))


def early_warning_signals(spark: SparkSession, data_dir: str, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Noise-to-signal ratio of every landed indicator's unusual yearly changes."""
    clean = ingest.clean_observations(tables.read_observations(spark, data_dir))
    return events.early_warning_signals(_all_years(spark, data_dir, params), clean, tables.read_areas(spark, data_dir))


def early_warning_model(spark: SparkSession, data_dir: str, output: str | None = None,
                        params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Each area's current chance of a crisis within its next 12 rows.

    The fitted model is written to ``output`` for later scoring.  Without a row to learn from,
    there is no model and the result is empty.
    """
    out = output or workspace.output_path(spark, data_dir, "warning_model")
    rows = events.warning_rows(_all_years(spark, data_dir, params))
    rows = sinks.publish(rows, _sibling(out, "rows"))  # the fit reads them many times
    if rows.filter("complete").isEmpty():
        return rows.limit(0).select("code", "country", "date", F.lit(0.0).alias("probability"))
    model = events.fit_warning_model(rows)
    model.write().overwrite().save(out)
    return events.latest_warnings(rows, model)


#: Editions repeat most of the monitor every month, so they are worth a stronger compression.
EDITION_FILES = {"spark.sql.parquet.compression.codec": "zstd"}


def crisis_publication_history(spark: SparkSession, data_dir: str, output: str | None = None,
                               params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """When each crisis first appeared in the monthly editions of the monitor, and whether it was withdrawn.

    An edition is the monitor from all rows landed by the end of a UTC month.  Each is written whole
    to its own folder below ``output``, so a rerun replaces it.  The detector runs only for areas with
    a new value in the month; the others keep their rows of the edition before.
    """
    out = output or workspace.output_path(spark, data_dir, "editions")
    obs, catalog, areas = (read(spark, data_dir) for read in (tables.read_observations, tables.read_catalog, tables.read_areas))
    months = sorted(r[0] for r in obs.select(_landing_month("loaded_at")).distinct().collect() if r[0] is not None)  # bounded by the calendar
    codes = panel_src.resolve_indicator_codes(catalog)
    values = history.observation_validity(obs.filter(F.col("indicator").isin(codes["e"] + codes["fx"])))
    values = sinks.publish(values, _sibling(out, "edition_values"))
    edition = published = spark.createDataFrame([], schemas.MONITOR).withColumn("edition", F.col("date"))
    for month in months:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        last_moment = F.timestamp_micros(F.lit(_utc_micros(f"{following}T00:00:00") - 1))
        # Sent to every task: area codes are few against the histories and editions, which stay where they are.
        changed = F.broadcast(values.filter(_landing_month("valid_from") == F.lit(month)).select("iso2c").distinct())
        known = history.as_of(values, last_moment).join(changed, "iso2c", "left_semi")
        renewed = monitor_plans.crisis_detection(panel_src.panel_from_good_rows(known, codes), areas, params)
        same = edition.drop("edition").join(F.broadcast(areas.join(changed, "iso2c", "left_semi").select(F.col("iso3c").alias("code"))), "code", "left_anti")
        with workspace.session_settings(spark, EDITION_FILES):
            edition = sinks.publish(renewed.unionByName(same), f"{out}/{month:%Y-%m}", schemas.MONITOR).withColumn("edition", F.lit(month))
        published = published.unionByName(edition)
    return events.publication_history(published, F.lit(months[-1] if months else None).cast("date"))


def _landing_month(column: str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(monitor_stream.landing_day(column), "month")
