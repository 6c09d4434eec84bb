"""Reports around and ahead of crises: against reference SQL, and by their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pressurewatch import jobs
from pressurewatch.plans import events, events_sql
from tests.helpers import assert_matches_sql, assert_rows_match

CASES = [
    ("crisis_durations", jobs.crisis_durations, events_sql.CRISIS_DURATIONS_SQL),
    ("crisis_event_study", jobs.crisis_event_study, events_sql.CRISIS_EVENT_STUDY_SQL),
    ("early_warning_signals", jobs.early_warning_signals, events_sql.EARLY_WARNING_SIGNALS_SQL),
    ("scenario_sensitivity", jobs.scenario_sensitivity, events_sql.SCENARIO_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_durations_end_at_the_first_calm_row(spark):
    flags = [(1, 1), (0, 1), (0, 1), (0, None), (0, 1), (1, 1), (0, 1)]  # (cc, above_trigger) by month
    rows = [("AAA", "Land", 2000, m, dt.date(2000, m, 1), cc, above) for m, (cc, above) in enumerate(flags, 1)]
    monitor = spark.createDataFrame(rows, "code string, country string, year int, month int, date date, cc int, above_trigger int")
    assert sorted((r["date"].month, r["rows_above"]) for r in events.crisis_durations(monitor).collect()) == [(1, 2), (6, 1)]


def test_warning_model_is_calibrated_on_its_training_rows(spark, small_dir):
    rows = events.warning_rows(jobs.detection(spark, small_dir, jobs.DEFAULT_PARAMS.with_display(None, None))).cache()
    scored = events.fit_warning_model(rows).transform(rows.filter("complete"))
    mean, share = scored.agg(F.avg(events.vector_to_array("probability")[1]), F.avg("label")).first()
    assert 0 < share < 1 and mean == pytest.approx(share, abs=1e-6)
    latest = jobs.early_warning_model(spark, small_dir)
    assert latest.count() == rows.select("code").distinct().count() and latest.filter("probability BETWEEN 0 AND 1").count() == latest.count()


def test_crises_not_withdrawn_are_those_of_the_calendar(spark, small_dir):
    history = jobs.crisis_publication_history(spark, small_dir)
    kept = {(r["code"], r["date"]) for r in history.filter("NOT withdrawn").collect()}
    assert kept == {(r["code"], r["date"]) for r in jobs.crisis_calendar(spark, small_dir).collect()}
    assert history.filter("first_edition > last_edition OR editions < 1").isEmpty()


def test_editions_equal_the_monitor_of_what_had_landed(spark, small_dir, tmp_path):
    jobs.crisis_publication_history(spark, small_dir, output=f"{tmp_path}/editions")
    observations, catalog, areas = (read(spark, small_dir) for read in (jobs.tables.read_observations, jobs.tables.read_catalog, jobs.tables.read_areas))
    months = sorted(p.name for p in (tmp_path / "editions").iterdir())
    assert len(months) > 3
    for month, following in [(months[1], months[2]), (months[-2], months[-1])]:
        known = observations.filter(F.unix_micros("loaded_at") < jobs._utc_micros(f"{following}-01T00:00:00"))
        expected = jobs.monitor_plans.crisis_detection(jobs.panel_src.build_panel(known, catalog), areas)
        found = spark.read.parquet(f"{tmp_path}/editions/{month}")
        assert_rows_match([tuple(r) for r in found.collect()], [tuple(r) for r in expected.select(*found.columns).collect()])


def test_an_edition_keeps_unchanged_rows_in_place(spark, small_dir, tmp_path, monkeypatch):
    plans, publish = [], jobs.sinks.publish
    monkeypatch.setattr(jobs.sinks, "publish", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()) or publish(df, *rest))
    with jobs.workspace.session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs.crisis_publication_history(spark, small_dir, output=f"{tmp_path}/editions")
    joins = [line for line in plans[-1].splitlines() if "LeftAnti" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
