"""The stream jobs end equal to the batch jobs, whatever the batch division,
and survive a restart and a replayed batch."""

import os
import shutil

import pyarrow.parquet as pq

from pressurewatch import jobs, schemas
from pressurewatch.plans import reference_sql as plan_sql
from pressurewatch.sources import reference_sql as source_sql
from pressurewatch.streaming import monitor_stream, panel_stream
from tests.helpers import assert_matches_sql


def _split(src: str, folder: str, parts: int) -> None:
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_in_batches_with_restart(spark, small_dir, scratch):
    source = os.path.join(scratch, "landing")
    _split(os.path.join(small_dir, "observations.parquet"), source, 3)
    root = os.path.join(scratch, "stream")
    catalog = jobs.tables.read_catalog(spark, small_dir)
    areas = jobs.tables.read_areas(spark, small_dir)
    # first run sees one file, then the job stops; the restart resumes from the checkpoint
    monitor_stream.run(spark, os.path.join(source, "part-000.parquet"), root, catalog, areas)
    monitor_stream.run(spark, source, root, catalog, areas, max_files_per_trigger=1)
    assert_matches_sql(monitor_stream.monitor_table(spark, root), small_dir, plan_sql.CRISIS_DETECTION_SQL)
    assert_matches_sql(monitor_stream.panel_table(spark, root), small_dir, source_sql.BUILD_PANEL_SQL)
    assert_matches_sql(monitor_stream.quarantine_table(spark, root), small_dir,
                       source_sql.OBSERVATION_QUARANTINE_SQL)
    assert_matches_sql(monitor_stream.world_map_table(spark, root), small_dir, plan_sql.WORLD_MAP_FRAMES_SQL)
    assert_matches_sql(monitor_stream.landing_volume(spark, root), small_dir, plan_sql.LANDING_VOLUME_DAILY_SQL)

    # replaying the last batch changes nothing
    handler = monitor_stream.MonitorStream(root, catalog, areas)
    last = spark.read.schema(schemas.OBSERVATIONS).parquet(os.path.join(source, "part-002.parquet"))
    alerts_before = monitor_stream.alerts_table(spark, root).count()
    handler(last, 2)
    assert_matches_sql(monitor_stream.monitor_table(spark, root), small_dir, plan_sql.CRISIS_DETECTION_SQL)
    assert_matches_sql(monitor_stream.quarantine_table(spark, root), small_dir,
                       source_sql.OBSERVATION_QUARANTINE_SQL)
    assert monitor_stream.alerts_table(spark, root).count() == alerts_before


def test_alerts_net_to_final_crises(spark, small_dir, scratch):
    source = os.path.join(scratch, "landing_alerts")
    _split(os.path.join(small_dir, "observations.parquet"), source, 4)
    root = os.path.join(scratch, "stream_alerts")
    monitor_stream.run(spark, source, root, jobs.tables.read_catalog(spark, small_dir),
                       jobs.tables.read_areas(spark, small_dir), max_files_per_trigger=1)
    net = {}
    for r in sorted(monitor_stream.alerts_table(spark, root).collect(), key=lambda r: r["batch_id"]):
        key = (r["code"], r["date"])
        net[key] = net.get(key, 0) + (1 if r["alert"] == "new" else -1)
        assert 0 <= net[key] <= 1, "a month is announced twice or retracted before announced"
    final = {(r["code"], r["date"]) for r in monitor_stream.monitor_table(spark, root).filter("cc = 1").collect()}
    assert {k for k, v in net.items() if v == 1} == final


def test_replay_after_a_stop_while_replacing_clean_buckets(spark, small_dir, scratch):
    source = os.path.join(scratch, "landing_stop")
    _split(os.path.join(small_dir, "observations.parquet"), source, 2)
    catalog, areas = jobs.tables.read_catalog(spark, small_dir), jobs.tables.read_areas(spark, small_dir)
    batches = [spark.read.schema(schemas.OBSERVATIONS).parquet(os.path.join(source, f"part-00{i}.parquet")) for i in (0, 1)]
    root, stopped = os.path.join(scratch, "whole_state"), os.path.join(scratch, "stopped_state")
    handler = monitor_stream.MonitorStream(root, catalog, areas)
    for i, batch in enumerate(batches):
        handler(batch, i)
    bucket = monitor_stream.maintenance.read_buckets(spark, f"{root}/monitor", schemas.MONITOR).first()["area_bucket"]
    shutil.copytree(root, stopped, ignore=lambda folder, names: [
        n for n in names if n == f"area_bucket={bucket}" and folder.endswith("/clean") and "staging" not in folder])
    assert not os.path.exists(f"{stopped}/clean/area_bucket={bucket}")
    monitor_stream.MonitorStream(stopped, catalog, areas)(batches[1], 1)
    assert_matches_sql(monitor_stream.monitor_table(spark, stopped), small_dir, plan_sql.CRISIS_DETECTION_SQL)


def test_panel_stream_keeps_the_newest_revision_over_a_restart(spark, small_dir, scratch):
    source, root = os.path.join(scratch, "landing_panel"), os.path.join(scratch, "stream_panel")
    _split(os.path.join(small_dir, "observations.parquet"), source, 3)
    catalog = jobs.tables.read_catalog(spark, small_dir)
    assert panel_stream.latest_panel(spark, root).isEmpty()
    panel_stream.run(spark, os.path.join(source, "part-001.parquet"), root, catalog)
    panel_stream.run(spark, source, root, catalog, max_files_per_trigger=1)
    panel_stream.run(spark, source, root, catalog)
    assert len([n for n in os.listdir(f"{root}/changes") if n.startswith("batch_id=")]) >= 3
    assert_matches_sql(panel_stream.latest_panel(spark, root), small_dir, source_sql.BUILD_PANEL_SQL)


def test_a_batch_writes_few_files_and_each_table_once(spark, medium_dir, scratch):
    root = os.path.join(scratch, "stream_files")
    handler = monitor_stream.MonitorStream(root, jobs.tables.read_catalog(spark, medium_dir), jobs.tables.read_areas(spark, medium_dir))
    handler(jobs.tables.read_observations(spark, medium_dir).repartition(8), 0)
    for name in ("clean", "panel", "monitor", "world_map"):
        files = [f for _, _, names in os.walk(f"{root}/{name}") for f in names if f.endswith(".parquet")]
        assert len(files) <= handler.buckets
    assert not os.path.exists(f"{root}/staging")


def test_replay_after_a_stop_before_the_alerts(spark, small_dir, scratch):
    root = os.path.join(scratch, "stream_before_alerts")
    handler = monitor_stream.MonitorStream(root, jobs.tables.read_catalog(spark, small_dir), jobs.tables.read_areas(spark, small_dir))
    landed = jobs.tables.read_observations(spark, small_dir)
    handler(landed, 0)
    crises = monitor_stream.monitor_table(spark, root).filter("cc = 1").count()
    stopped = f"{root}_stopped"
    shutil.copytree(root, stopped, ignore=lambda folder, names: [n for n in names if n in ("alerts", "world_map")])
    monitor_stream.MonitorStream(stopped, jobs.tables.read_catalog(spark, small_dir), handler.areas)(landed, 0)
    assert crises > 0 and monitor_stream.alerts_table(spark, stopped).count() == crises


def test_tables_not_yet_written_are_read_without_a_task(spark, tmp_path):
    catalog = spark.createDataFrame([("A", "Something else")], "codes string, description string")
    handler = monitor_stream.MonitorStream(str(tmp_path), catalog, catalog)
    missing = handler._read_buckets(spark, "clean", monitor_stream.CLEAN_ROWS, [1, 2])
    assert missing.collect() == [] and "ExistingRDD" not in missing._jdf.queryExecution().executedPlan().toString()
