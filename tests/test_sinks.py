"""Written outputs: snapshots, CSV export, incremental merges and the sweep."""

import os

from pyspark.sql import functions as F

from pressurewatch import jobs, schemas
from pressurewatch.plans import reference_sql as plan_sql
from pressurewatch.plans.views import DISPLAY_LABELS
from pressurewatch.sources import reference_sql as source_sql
from pressurewatch.sources import sinks
from tests.helpers import assert_matches_sql, assert_rows_match


def test_panel_snapshot_replaces_earlier_content(spark, small_dir, scratch):
    out = os.path.join(scratch, "snapshot")
    first = jobs.panel_snapshot(spark, small_dir, output=out).count()
    again = jobs.panel_snapshot(spark, small_dir, output=out)
    assert again.count() == first
    assert again.schema == schemas.PANEL
    assert_matches_sql(again, small_dir, source_sql.BUILD_PANEL_SQL)


def test_csv_round_trip_keeps_commas_and_quotes(spark, scratch):
    # made-up display rows for the test
    rows = [('Land, "North"', "2001", "1", "1 000.00", "$1,000.00", "0.100", None, "0"),
            (" Land\nSouth ", "2001", "2", "1 000.00", "$1,000.00", "0.100", None, "0")]
    table = spark.createDataFrame(rows, schemas.DISPLAY_TABLE)
    out = os.path.join(scratch, "csv")
    sinks.export_csv(table, out, DISPLAY_LABELS)
    sinks.export_csv(table, out, DISPLAY_LABELS)
    back = sinks.read_csv_export(spark, out, DISPLAY_LABELS)
    assert back.columns == list(DISPLAY_LABELS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    header = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).readline()
    assert header.startswith("Country,Year,Month,Exchange Rate (LCU/USD)")


def test_upsert_equals_full_detection_and_is_repeatable(spark, small_dir, scratch):
    out = os.path.join(scratch, "upsert")
    merged = jobs.detection_upsert(spark, small_dir, output=out)
    assert_matches_sql(merged, small_dir, plan_sql.CRISIS_DETECTION_SQL)
    obs = jobs.tables.read_observations(spark, small_dir)
    late = obs.filter(F.unix_micros("loaded_at") >= jobs._utc_micros("2026-07-01T00:00:00"))
    jobs.merge_into_monitor(spark, out, obs, late, jobs.tables.read_catalog(spark, small_dir),
                            jobs.tables.read_areas(spark, small_dir))
    again = jobs.maintenance.read_buckets(spark, out, schemas.MONITOR).drop("area_bucket")
    assert_rows_match([tuple(r) for r in again.collect()], [tuple(r) for r in merged.collect()])


def test_startup_and_dashboard_refresh(spark, small_dir, scratch):
    countries = jobs.startup_refresh(spark, small_dir, output=os.path.join(scratch, "startup"))
    assert_matches_sql(countries, small_dir, plan_sql.COUNTRY_LIST_SQL)
    root = os.path.join(scratch, "dashboard")
    detection = jobs.dashboard_refresh(spark, small_dir, output=root)
    assert_matches_sql(detection, small_dir, plan_sql.CRISIS_DETECTION_SQL)
    frames = spark.read.parquet(f"{root}/world_map_frames")
    assert_matches_sql(frames, small_dir, plan_sql.WORLD_MAP_FRAMES_SQL)


def test_area_check_fails_on_repeated_keys(spark, small_dir, scratch):
    import shutil

    # made-up landing folder: the small tables plus an area table with a repeated code
    landing = os.path.join(scratch, "bad_areas")
    os.makedirs(landing, exist_ok=True)
    for name in ("observations", "indicator_catalog", "scenarios"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    areas = jobs.tables.read_areas(spark, small_dir)
    areas.unionByName(areas.limit(1)).toPandas().to_parquet(os.path.join(landing, "areas.parquet"))
    assert jobs.area_dimension_check(spark, landing).count() == 0
    assert not jobs.area_dimension_check(spark, small_dir).isEmpty()


def test_scan_and_wide_panel(spark, small_dir):
    scanned = jobs.tables.scan_observations(spark, small_dir, indicators=["RAFA_G_USD"], first_year=2000,
                                            last_year=2001)
    years = {r["year_month"][:4] for r in scanned.select("year_month").collect()}
    assert years <= {"2000", "2001"}
    assert {r["indicator"] for r in scanned.select("indicator").distinct().collect()} <= {"RAFA_G_USD"}
    # made-up wide rows for the test
    wide = spark.createDataFrame(
        [("NA", "2001-03", 1.5, float("nan")), ("AE", "2001-Q1", 2.0, 3.0), ("AE", "2001M04", 2.0, 3.0)],
        "iso2c string, year_month string, ENDE_XDC_USD_RATE double, RAFA_G_USD double")
    rows = sorted(tuple(r) for r in jobs.panel_src.normalize_panel(wide).collect())
    assert rows == [("AE", 2001, 4, 2.0, 3.0), ("NA", 2001, 3, 1.5, None)]


def test_sweep_matches_reference_sql(spark, small_dir):
    assert_matches_sql(jobs.parameter_sweep(spark, small_dir), small_dir, plan_sql.PARAMETER_SWEEP_SQL)
    assert_matches_sql(jobs.sweep_agreement(spark, small_dir), small_dir, plan_sql.SWEEP_AGREEMENT_SQL)


def test_sweep_is_written_where_it_is_computed(spark, small_dir, scratch):
    """One task writes all scenarios: no second shuffle deals the much larger result by scenario."""
    out = os.path.join(scratch, "sweep_in_place")
    jobs.parameter_sweep(spark, small_dir, output=out, files_per_scenario=1)
    files = [name for _, _, names in os.walk(out) for name in names if name.endswith(".parquet")]
    assert len(files) > 50 and {name[:10] for name in files} == {"part-00000"}
