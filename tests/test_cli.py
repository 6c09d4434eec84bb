import os

import pytest

from pressurewatch import jobs
from pressurewatch.__main__ import available_jobs, main


def test_cli_runs_a_job_with_parameters(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli_result")
    assert main(["crisis_calendar", small_dir, "--params", '{"eta": 2.5}', "--result", out]) == 0
    written = spark.read.parquet(out).count()
    expected = jobs.crisis_calendar(spark, small_dir, params=jobs.DetectorParams(eta=2.5)).count()
    assert written == expected


def test_cli_lists_jobs_and_rejects_bad_options():
    names = available_jobs()
    assert "crisis_detection" in names and "streaming_refresh" in names
    assert "featured_country" not in names
    with pytest.raises(SystemExit):
        main(["scenario_validation", "/nowhere", "--params", '{"eta": 2}'])
