"""Jobs against the reference SQL over the landed tables."""

import pytest

from pressurewatch import jobs
from pressurewatch.plans import events_sql
from pressurewatch.plans import reference_sql as plan_sql
from pressurewatch.sources import history_sql
from pressurewatch.sources import reference_sql as source_sql
from tests.helpers import assert_matches_sql

CASES = [
    ("ingest_observations", jobs.ingest_observations, source_sql.CLEAN_OBSERVATIONS_SQL),
    ("observation_quarantine", jobs.observation_quarantine, source_sql.OBSERVATION_QUARANTINE_SQL),
    ("parse_period", jobs.parse_period, source_sql.PARSE_PERIOD_SQL),
    ("indicator_lookup", jobs.indicator_lookup, source_sql.INDICATOR_LOOKUP_SQL),
    ("build_panel", jobs.build_panel, source_sql.BUILD_PANEL_SQL),
    ("pressure_index", jobs.pressure_index, plan_sql.PRESSURE_INDEX_SQL),
    ("crisis_trigger", jobs.crisis_trigger, plan_sql.CRISIS_TRIGGER_SQL),
    ("crisis_cooldown", jobs.crisis_cooldown, plan_sql.CRISIS_COOLDOWN_SQL),
    ("crisis_detection", jobs.crisis_detection, plan_sql.CRISIS_DETECTION_SQL),
    ("baseline_detection", jobs.baseline_detection, plan_sql.BASELINE_DETECTION_SQL),
    ("undefined_pressure_rows", jobs.undefined_pressure_rows, plan_sql.UNDEFINED_PRESSURE_ROWS_SQL),
    ("scenario_validation", jobs.scenario_validation, plan_sql.SCENARIO_VALIDATION_SQL),
    ("world_table", jobs.world_table, plan_sql.WORLD_TABLE_SQL),
    ("country_summary", jobs.country_summary, plan_sql.COUNTRY_SUMMARY_SQL),
    ("browse_table", jobs.browse_table, plan_sql.BROWSE_TABLE_SQL),
    ("latest_pressure_status", jobs.latest_pressure_status, plan_sql.LATEST_PRESSURE_STATUS_SQL),
    ("crisis_free_spells", jobs.crisis_free_spells, plan_sql.CRISIS_FREE_SPELLS_SQL),
    ("calendar_gaps", jobs.calendar_gaps, plan_sql.CALENDAR_GAPS_SQL),
    ("data_quality_report", jobs.data_quality_report, source_sql.DATA_QUALITY_REPORT_SQL),
    ("revision_history", jobs.revision_history, source_sql.REVISION_HISTORY_SQL),
    ("pct_change", jobs.pct_change, plan_sql.PCT_CHANGE_SQL),
    ("series_max", jobs.series_max, plan_sql.SERIES_MAX_SQL),
    ("revision_impact", jobs.revision_impact, plan_sql.REVISION_IMPACT_SQL),
    ("accepted_crisis_cooldown", jobs.accepted_crisis_cooldown, plan_sql.ACCEPTED_CRISIS_COOLDOWN_SQL),
    ("crisis_episodes", jobs.crisis_episodes, plan_sql.CRISIS_EPISODES_SQL),
    ("world_map_frames", jobs.world_map_frames, plan_sql.WORLD_MAP_FRAMES_SQL),
    ("export_world_table_csv", jobs.export_world_table_csv, plan_sql.WORLD_TABLE_SQL),
    ("country_table", jobs.country_table, plan_sql.COUNTRY_TABLE_SQL),
    ("pressure_series", jobs.pressure_series, plan_sql.PRESSURE_SERIES_SQL),
    ("crisis_calendar", jobs.crisis_calendar, plan_sql.CRISIS_CALENDAR_SQL),
    ("crisis_counts_by_country", jobs.crisis_counts_by_country, plan_sql.CRISIS_COUNTS_BY_COUNTRY_SQL),
    ("crisis_counts_by_continent_year", jobs.crisis_counts_by_continent_year,
     plan_sql.CRISIS_COUNTS_BY_CONTINENT_YEAR_SQL),
    ("simultaneous_crises", jobs.simultaneous_crises, plan_sql.SIMULTANEOUS_CRISES_SQL),
    ("top_pressure_months", jobs.top_pressure_months, plan_sql.TOP_PRESSURE_MONTHS_SQL),
    ("year_end_by_continent", jobs.year_end_by_continent, plan_sql.YEAR_END_BY_CONTINENT_SQL),
    ("panel_coverage", jobs.panel_coverage, plan_sql.PANEL_COVERAGE_SQL),
    ("area_dimension_check", jobs.area_dimension_check, source_sql.AREA_DIMENSION_CHECK_SQL),
    ("rolling_zscore", jobs.rolling_zscore, plan_sql.ROLLING_ZSCORE_SQL),
    ("rolling_apply", jobs.rolling_apply, plan_sql.ROLLING_APPLY_SQL),
    ("crisis_candidates", jobs.crisis_candidates, plan_sql.CRISIS_CANDIDATES_SQL),
    ("crisis_markers", jobs.crisis_markers, plan_sql.CRISIS_MARKERS_SQL),
    ("detection_vs_baseline", jobs.detection_vs_baseline, plan_sql.DETECTION_VS_BASELINE_SQL),
    ("exchange_rate_series", jobs.exchange_rate_series, plan_sql.EXCHANGE_RATE_SERIES_SQL),
    ("reserves_series", jobs.reserves_series, plan_sql.RESERVES_SERIES_SQL),
    ("country_list", jobs.country_list, plan_sql.COUNTRY_LIST_SQL),
    ("rolling_mean", jobs.rolling_mean, plan_sql.ROLLING_MEAN_SQL),
    ("rolling_sd", jobs.rolling_sd, plan_sql.ROLLING_SD_SQL),
    ("rolling_sum", jobs.rolling_sum, plan_sql.ROLLING_SUM_SQL),
    ("cumulative_sum", jobs.cumulative_sum, plan_sql.CUMULATIVE_SUM_SQL),
    ("observation_validity", jobs.observation_validity, history_sql.OBSERVATION_VALIDITY_SQL),
    ("delivery_report", jobs.delivery_report, history_sql.DELIVERY_REPORT_SQL),
    ("crisis_waves", jobs.crisis_waves, events_sql.CRISIS_WAVES_SQL),
    ("crisis_contagion", jobs.crisis_contagion, events_sql.CRISIS_CONTAGION_SQL),
    ("regional_pressure", jobs.regional_pressure, plan_sql.REGIONAL_PRESSURE_SQL),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, medium_dir, name, job, sql):
    assert_matches_sql(job(spark, medium_dir), medium_dir, sql)


def test_odd_tables(spark, data_root):
    """The copy with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    assert_matches_sql(jobs.detection(spark, odd), odd, plan_sql.CRISIS_DETECTION_SQL)
    assert_matches_sql(jobs.observation_quarantine(spark, odd), odd, source_sql.OBSERVATION_QUARANTINE_SQL)
    assert_matches_sql(jobs.data_quality_report(spark, odd), odd, source_sql.DATA_QUALITY_REPORT_SQL)
    assert_matches_sql(jobs.observation_validity(spark, odd), odd, history_sql.OBSERVATION_VALIDITY_SQL)
    assert_matches_sql(jobs.delivery_report(spark, odd), odd, history_sql.DELIVERY_REPORT_SQL)
    assert_matches_sql(jobs.crisis_waves(spark, odd), odd, events_sql.CRISIS_WAVES_SQL)


def test_approximate_quantiles_within_bounds(spark, medium_dir):
    import math

    from pyspark.sql import functions as F

    exact = jobs.detection(spark, medium_dir).filter(
        F.col("erpi").isNotNull() & (F.abs(F.col("erpi")) != float("inf")))
    values = {}
    for r in exact.select("continent", "erpi").collect():
        values.setdefault(r["continent"], []).append(r["erpi"])
    for row in jobs.erpi_quantiles_approx(spark, medium_dir).collect():
        vals = sorted(values[row["continent"]])
        n = len(vals)
        assert row["n"] == n
        for p, col in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
