"""Exchange-rate regimes against all labellings, the eta curve against single detector runs, and history laws."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from pressurewatch import jobs
from pressurewatch.plans import spread
from pressurewatch.sources import history, ingest, tables


def _cheapest(moves):
    """The labelling of least cost; 'pegged' first among equal ones."""
    def cost(labels):
        wrong = sum(moving == (label == "pegged") for moving, label in zip(moves, labels))
        return wrong + 6 * sum(a != b for a, b in itertools.pairwise(labels))

    return min(itertools.product(("pegged", "floating"), repeat=len(moves)), key=cost)


def test_regimes_equal_the_cheapest_of_all_labellings(spark):
    rng, rows, expected = random.Random(2), [], set()
    for area in range(120):
        moves = [m for _ in range(4) for m in [rng.random() < 0.5] * rng.randint(0, 3) + [rng.random() < 0.5] * rng.choice((0, 1, 4))][:14]
        e = 100.0
        rows.append((f"a{area}", 1999, 12, e, None))
        for i, moving in enumerate(moves):
            e = e * 1.5 if moving else e
            rows.append((f"a{area}", 2000 + i // 12, 1 + i % 12, e, None))
        at = 0
        for label, run in itertools.groupby(_cheapest(moves)) if moves else ():
            n = len(list(run))
            expected.add((f"a{area}", label, dt.date(2000 + at // 12, 1 + at % 12, 1), dt.date(2000 + (at + n - 1) // 12, 1 + (at + n - 1) % 12, 1), n))
            at += n
    rows.append(("a0", 2030, 1, None, 5.0))  # a month without a rate
    panel = spark.createDataFrame(rows, "code string, year int, month int, e double, fx double")
    assert {tuple(r) for r in spread.exchange_regimes(panel).collect()} == expected


def test_regimes_alternate(spark, small_dir):
    found = jobs.exchange_regimes(spark, small_dir).orderBy("code", "first_month").collect()
    assert {r["regime"] for r in found} == {"pegged", "floating"}
    assert all(a["code"] != b["code"] or a["regime"] != b["regime"] for a, b in itertools.pairwise(found))


def test_eta_curve_equals_single_runs(spark, small_dir):
    for params in (jobs.DEFAULT_PARAMS, jobs.DetectorParams(sd_w=3, erpi_w=24, acc_stress=2, delta=0.0, start=1980)):
        curve = {(r["code"], r["eta"]): (r["country"], r["crises"]) for r in jobs.crisis_eta_curve(spark, small_dir, params).collect()}
        assert len(curve) % 7 == 0 and sum(n for _, n in curve.values()) > 0
        for eta in (1.0, 2.5, 3.0, 4.0):
            run = jobs.detection(spark, small_dir, jobs.DetectorParams(**{**params.__dict__, "eta": eta})).groupBy("code").agg(F.first("country"), F.sum("cc"))
            assert {k[0]: v for k, v in curve.items() if k[1] == eta} == {r[0]: (r[1], r[2]) for r in run.collect()}


def test_history_gives_the_clean_table_of_any_moment(spark, small_dir):
    observations = tables.read_observations(spark, small_dir)
    spans = history.observation_validity(observations).cache()
    key = ["iso2c", "year", "month", "indicator", "revision", "value"]
    for moment in (dt.datetime(2026, 3, 1), dt.datetime(2026, 7, 15), dt.datetime(2030, 1, 1)):
        known = ingest.clean_observations(observations.filter(F.col("loaded_at") <= F.lit(moment))).select(key)
        valid = history.as_of(spans, moment).select(key)
        assert known.count() > 0 and known.exceptAll(valid).isEmpty() and valid.exceptAll(known).isEmpty()
