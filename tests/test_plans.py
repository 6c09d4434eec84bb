"""Physical plan shape: pushdown, one shuffle for the detector, no Python in the hot path."""

from pressurewatch import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plan_shape(spark, small_dir):
    plan = _plan(jobs.pressure_index(spark, small_dir).select("code", "erpi"))
    assert "PushedFilters: [IsNotNull(freq), EqualTo(freq,M)" in plan or "EqualTo(freq,M)" in plan
    assert "In(indicator" in plan
    assert plan.count("Exchange hashpartitioning(code") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_detection_prunes_observation_columns(spark, small_dir):
    plan = _plan(jobs.detection(spark, small_dir))
    scan = [line for line in plan.splitlines() if "observations" in line and "ReadSchema" in line]
    assert scan and "loaded_at" not in scan[0]


def test_single_country_filters_before_aggregation(spark, small_dir):
    name = jobs.featured_country(spark, small_dir)
    lines = _plan(jobs.single_country_detection(spark, small_dir, country=name)).splitlines()
    semi = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    partial = [i for i, line in enumerate(lines) if "partial_max_by" in line]
    assert semi and partial and min(semi) > max(partial), "the country restriction must precede the aggregation"
