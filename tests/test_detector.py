"""Detector rules on small series built here."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pressurewatch.operators import detect
from pressurewatch.params import DetectorParams
from pressurewatch.plans import monitor as monitor_plans

GOLDEN = DetectorParams(sd_w=3, erpi_w=4, eta=1.0, acc_stress=2, delta=0.1, start=1990,
                        range_from=None, range_to=None)
GOLDEN_E = [1, 1, 1, 1, 1.5, 1.5, 3, 3, None, 3, 3, 3, 3, 6]
GOLDEN_FX = [100, 102, 101, 103, 80, 82, 60, 61, 62, 63, 64, 63, 65, 40]
# t: (erpi, trigger, candidate, cc, acc_cc)
GOLDEN_EXPECTED = {
    2: (0.0, None, 0, 0, 0),
    3: (0.0, 0.0, 0, 0, 0),
    4: (0.0, 0.0, 0, 0, 0),
    5: (0.505059, 0.378795, 1, 1, 1),
    6: (-0.000566, 0.378747, 0, 0, 1),
    7: (1.019099, 0.868516, 1, 0, 1),
    8: (-0.001162, 0.868529, 0, 0, 1),
    11: (0.0, 0.764180, 0, 0, 1),
    12: (0.0, 0.764228, 0, 0, 1),
    13: (0.0, 0.000290, 0, 0, 1),
    14: (1.047952, 0.785964, 1, 1, 2),
}


def series(spark, e, fx, code="AE", start_year=2000, drop=()):
    rows = []
    for t, (ev, fv) in enumerate(zip(e, fx), start=1):
        if t in drop:
            continue
        y, m = start_year + (t - 1) // 12, (t - 1) % 12 + 1
        rows.append((code, y, m, None if ev is None else float(ev), None if fv is None else float(fv)))
    return spark.createDataFrame(rows, "code string, year int, month int, e double, fx double")


def by_t(df, start_year=2000):
    out = {}
    for r in df.collect():
        out[(r["year"] - start_year) * 12 + r["month"]] = r
    return out


def test_golden_series(spark):
    got = by_t(detect.detect(series(spark, GOLDEN_E, GOLDEN_FX), GOLDEN))
    assert sorted(got) == sorted(GOLDEN_EXPECTED)
    for t, (erpi, trigger, cand, cc, acc) in GOLDEN_EXPECTED.items():
        r = got[t]
        assert r["erpi"] == pytest.approx(erpi, abs=1e-6)
        if trigger is None:
            assert r["trigger"] is None
        else:
            assert r["trigger"] == pytest.approx(trigger, abs=1e-6)
        assert (r["candidate"], r["cc"], r["acc_cc"]) == (cand, cc, acc)


def test_nan_level_behaves_like_null(spark):
    e = list(GOLDEN_E)
    e[8] = float("nan")
    with_nan = by_t(detect.detect(series(spark, e, GOLDEN_FX), GOLDEN))
    with_null = by_t(detect.detect(series(spark, GOLDEN_E, GOLDEN_FX), GOLDEN))
    assert sorted(with_nan) == sorted(with_null)
    for t in with_null:
        assert with_nan[t]["cc"] == with_null[t]["cc"]


def test_calendar_gap_is_skipped(spark):
    got = by_t(detect.detect(series(spark, GOLDEN_E, GOLDEN_FX, drop=(9,)), GOLDEN))
    assert 10 in got
    assert got[10]["e_chg"] == pytest.approx(0.0)
    assert got[10]["fx_chg"] == pytest.approx(63 / 61 - 1)


def alternating(n):
    return [100 if i % 2 == 0 else 101 for i in range(n)]


def test_earliest_crisis_and_one_month_too_early(spark):
    defaults = DetectorParams(start=1990)
    got = by_t(detect.detect(series(spark, [1] * 11 + [2], alternating(12)), defaults))
    assert got[12]["erpi"] == pytest.approx(0.994472, abs=1e-6)
    assert got[12]["trigger"] == pytest.approx(0.989941, abs=1e-6)
    assert got[12]["cc"] == 1
    early = by_t(detect.detect(series(spark, [1] * 10 + [2], alternating(11)), defaults))
    assert early[11]["erpi"] == pytest.approx(1.005716, abs=1e-6)
    assert early[11]["trigger"] == pytest.approx(1.054678, abs=1e-6)
    assert early[11]["cc"] == 0


def test_flat_reserves_give_missing_index(spark):
    got = by_t(detect.detect(series(spark, [1] * 13 + [2], [100] * 14), DetectorParams(start=1990)))
    assert len(got) == 13
    assert all(r["erpi"] is None and r["cc"] == 0 for r in got.values())


def test_zero_reserves_give_infinite_index(spark):
    e = [1, 1.1, 1.2, 1.3, 1.4, 1.5, 3, 3.1, 3.2]
    fx = [100, 101, 0, 50, 51, 52, 40, 41, 42]
    got = by_t(detect.detect(series(spark, e, fx), GOLDEN))
    assert got[4]["erpi"] == -math.inf
    assert all(got[t]["trigger"] is None for t in (4, 5, 6, 7))
    assert all(r["cc"] == 0 for r in got.values())


def test_detector_and_baseline_differ(spark):
    e = [1] * 20 + [1.05] * 3 + [2.1]
    fx = alternating(24)
    panel = series(spark, e, fx)
    app = by_t(detect.detect(panel, DetectorParams(start=1990)))
    base = by_t(detect.detect_baseline(panel, DetectorParams(start=1990)))
    assert app[24]["cc"] == 1
    assert all(r["cc"] == 0 for r in base.values())


def _cooldown_frame(spark, candidates):
    rows = [("AE", 2000, t, c) for t, c in enumerate(candidates, start=1)]
    return spark.createDataFrame(rows, "code string, year int, month int, candidate int")


def test_chained_cooldown(spark):
    cands = [0, 1, 0, 1, 0, 1, 0, 0, 1]
    got = detect.crisis_cooldown(_cooldown_frame(spark, cands), 2).orderBy("month").collect()
    assert [r["cc"] for r in got] == [0, 1, 0, 0, 0, 0, 0, 0, 1]


def _accepted_brute_force(cands, acc):
    out, last = [], None
    for i, c in enumerate(cands):
        ok = c == 1 and (last is None or i - last > acc)
        out.append(1 if ok else 0)
        if ok:
            last = i
    return out


@pytest.mark.parametrize("acc", [1, 2, 3, 6])
def test_accepted_cooldown_matches_brute_force(spark, acc):
    cands = [1, 1, 0, 1, 1, 1, 0, 0, 1, 1, 0, 1, 1, 1, 1, 0, 1]
    got = detect.accepted_cooldown(_cooldown_frame(spark, cands), acc).orderBy("month").collect()
    expected = _accepted_brute_force(cands, acc)
    assert [r["cc"] for r in got] == expected
    running = [sum(expected[: i + 1]) for i in range(len(expected))]
    assert [r["acc_cc"] for r in got] == running
    window = detect.crisis_cooldown(_cooldown_frame(spark, cands), acc).orderBy("month").collect()
    assert all(w <= a for w, a in zip([r["cc"] for r in window], expected))


def test_start_boundary_and_display_range(spark):
    e = [1] * 3 + GOLDEN_E
    fx = [100] * 3 + GOLDEN_FX
    panel = series(spark, e, fx, start_year=1970)
    first = detect.detect(panel, DetectorParams(start=1970)).orderBy("year", "month").first()
    assert (first["year"], first["month"]) == (1971, 2)
    golden = series(spark, GOLDEN_E, GOLDEN_FX, start_year=2000)
    areas = spark.createDataFrame([("AE", "AEX", "Testland", "R", "C")],
                                  "iso2c string, iso3c string, country string, region string, continent string")
    shown = monitor_plans.crisis_detection(golden, areas, GOLDEN.with_display(2001, 2001)).collect()
    assert sorted((r["month"], r["acc_cc"]) for r in shown) == [(1, 1), (2, 2)]


def test_code_rules(spark):
    rows = []
    for code in ["AN", None, "ZZ", "NA"]:
        for t in range(1, 15):
            rows.append((code, 2000 + (t - 1) // 12, (t - 1) % 12 + 1, float(t), float(100 + t % 2)))
    panel = spark.createDataFrame(rows, "code string, year int, month int, e double, fx double")
    # made-up area rows for the test
    areas = spark.createDataFrame([("NA", "NAM", "Namland", "R", "C"), ("AN", "ANT", "Antland", "R", "C")],
                                  "iso2c string, iso3c string, country string, region string, continent string")
    out = monitor_plans.crisis_detection(panel, areas, DetectorParams(start=1990, range_from=None, range_to=None))
    assert {r["code"] for r in out.select("code").distinct().collect()} == {"NAM"}


def test_no_december_means_no_frame(spark):
    from pressurewatch.plans.views import world_map_frames

    panel = series(spark, [1 + (t % 3) for t in range(23)], alternating(23))
    areas = spark.createDataFrame([("AE", "AEX", "Testland", "R", "C")],
                                  "iso2c string, iso3c string, country string, region string, continent string")
    out = monitor_plans.crisis_detection(panel, areas, DetectorParams(start=1990, range_from=None, range_to=None))
    frames = world_map_frames(out).collect()
    assert [r["year"] for r in frames] == [2000]


def test_cooldown_laws_on_landed_data(spark, medium_dir):
    from pressurewatch import jobs

    df = jobs.crisis_cooldown(spark, medium_dir).filter(F.col("cc") > F.col("candidate"))
    assert df.count() == 0
    series = Window.partitionBy("code").orderBy("year", "month")
    crises = jobs.crisis_cooldown(spark, medium_dir).withColumn("place", F.row_number().over(series)).filter("cc = 1")
    gaps = crises.select((F.col("place") - F.lag("place").over(series)).alias("gap")).filter("gap IS NOT NULL")
    assert gaps.agg(F.min("gap")).first()[0] > jobs.DEFAULT_PARAMS.acc_stress
