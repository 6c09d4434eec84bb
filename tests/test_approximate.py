"""Approximate reports against exact brute-force answers computed here."""

import math

from pyspark.sql import functions as F

from pressurewatch import jobs
from pressurewatch.sources import ingest, tables


def _within_rank(vals, estimate, p):
    n = len(vals)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_country_summary_approx(spark, medium_dir):
    rows = jobs.detection(spark, medium_dir).select("code", "erpi").collect()
    by_code = {}
    for r in rows:
        by_code.setdefault(r["code"], []).append(r["erpi"])
    out = {r["code"]: r for r in jobs.country_summary_approx(spark, medium_dir).collect()}
    expected_codes = {c for c, v in by_code.items() if any(x is not None for x in v)}
    assert set(out) == expected_codes
    for code, row in out.items():
        vals = sorted(x for x in by_code[code] if x is not None)
        assert row["n"] == len(vals)
        assert row["missing"] == len(by_code[code]) - len(vals)
        assert row["min"] == vals[0] and row["max"] == vals[-1]
        finite = all(math.isfinite(v) for v in vals)
        if finite:
            assert math.isclose(row["mean"], sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-12)
        for p, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert _within_rank(vals, row[col], p)


def test_active_areas_per_month_approx(spark, medium_dir):
    clean = ingest.clean_observations(tables.read_observations(spark, medium_dir)).filter(
        F.col("value").isNotNull())
    exact = {(r["year"], r["month"]): (r["rows"], r["areas"]) for r in clean.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("iso2c").alias("areas")).collect()}
    approx = {(r["year"], r["month"]): (r["rows"], r["areas"])
              for r in jobs.active_areas_per_month_approx(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for key, (rows, areas) in approx.items():
        assert rows == exact[key][0]
        assert abs(areas - exact[key][1]) <= max(1, 0.05 * exact[key][1])
