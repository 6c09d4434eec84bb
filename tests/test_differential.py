"""The Spark detector against a plain row-by-row model on random series.

The series are generated here with calendar gaps, missing levels, zero levels,
flat runs and jumps; all of them run through one Spark job.
"""

import math
import random

import pytest

from pressurewatch.operators import detect
from pressurewatch.params import DetectorParams


def _clean(xs):
    return [x for x in xs if x is not None]


def _exact_mean(xs):
    m = math.fsum(xs) / len(xs)
    return m + math.fsum(x - m for x in xs) / len(xs)


def _mean(xs):
    xs = _clean(xs)
    if not xs:
        return None
    if any(math.isinf(x) for x in xs):
        m = sum(xs)
        return None if math.isnan(m) else m
    return _exact_mean(xs)


def _sd(xs):
    xs = _clean(xs)
    if len(xs) < 2 or any(math.isinf(x) for x in xs):
        return None
    m = _exact_mean(xs)
    return math.sqrt(math.fsum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def _change(cur, prev):
    if cur is None or prev is None:
        return None
    if prev == 0:
        return math.inf if cur > 0 else (-math.inf if cur < 0 else None)
    return cur / prev - 1


def model(e, fx, p):
    n = len(e)
    rows = []
    for i in range(n):
        lo = max(0, i - p.sd_w + 1)
        e_sd, fx_sd = _sd(e[lo:i + 1]), _sd(fx[lo:i + 1])
        e_chg = _change(e[i], e[i - 1] if i else None)
        fx_chg = _change(fx[i], fx[i - 1] if i else None)
        if e_chg is None or fx_chg is None:
            continue
        erpi = None
        if e_sd is not None and fx_sd is not None and fx_sd != 0:
            erpi = e_chg - (e_sd / fx_sd) * fx_chg
            if math.isnan(erpi):
                erpi = None
        rows.append({"t": i, "erpi": erpi})
    out = []
    for j, r in enumerate(rows):
        window = [x["erpi"] for x in rows[max(0, j - p.erpi_w + 1): j + 1]]
        m, s = _mean(window), _sd(window)
        trigger = m + p.eta * s if m is not None and s is not None else None
        if trigger is not None and math.isnan(trigger):
            trigger = None
        known = r["erpi"] is not None and trigger is not None
        cand = 1 if known and r["erpi"] > trigger and r["erpi"] > p.delta else 0
        out.append({"t": r["t"], "erpi": r["erpi"], "trigger": trigger, "candidate": cand})
    acc = 0
    for j, r in enumerate(out):
        quiet = j > 0 and sum(x["candidate"] for x in out[max(0, j - p.acc_stress): j]) == 0
        r["cc"] = 1 if r["candidate"] == 1 and quiet else 0
        acc += r["cc"]
        r["acc_cc"] = acc
    return out


def _series(rng):
    n = rng.randint(1, 40)
    e, fx, level_e, level_fx = [], [], rng.uniform(0.5, 50), rng.uniform(10, 1000)
    for _ in range(n):
        roll = rng.random()
        if roll < 0.08:
            e.append(None)
        elif roll < 0.12:
            e.append(0.0)
        else:
            if rng.random() < 0.1:
                level_e *= rng.uniform(1.5, 4)
            elif rng.random() < 0.5:
                level_e *= rng.uniform(0.97, 1.05)
            e.append(round(level_e, 4))
        roll = rng.random()
        if roll < 0.05:
            fx.append(None)
        elif roll < 0.08:
            fx.append(0.0)
        elif roll < 0.3 and fx and fx[-1] is not None:
            fx.append(fx[-1])
        else:
            level_fx *= rng.uniform(0.8, 1.1)
            fx.append(round(level_fx, 2))
    return e, fx


@pytest.mark.parametrize("params", [
    DetectorParams(sd_w=3, erpi_w=4, eta=1.0, acc_stress=2, delta=0.1, start=1900),
    DetectorParams(sd_w=2, erpi_w=6, eta=1.5, acc_stress=1, delta=0.0, start=1900),
])
def test_detector_matches_row_model(spark, params):
    rng = random.Random(7)
    series, rows = {}, []
    for k in range(60):
        code = f"S{k:02d}"
        e, fx = _series(rng)
        months = sorted(rng.sample(range(1, 120), len(e)))
        series[code] = (e, fx, months)
        for m, ev, fv in zip(months, e, fx):
            rows.append((code, 2000 + (m - 1) // 12, (m - 1) % 12 + 1, ev, fv))
    panel = spark.createDataFrame(rows, "code string, year int, month int, e double, fx double")
    got = {}
    for r in detect.detect(panel, params).collect():
        got[(r["code"], r["year"], r["month"])] = r
    compared = 0
    for code, (e, fx, months) in series.items():
        expected = model(e, fx, params)
        keys = {(code, 2000 + (months[x["t"]] - 1) // 12, (months[x["t"]] - 1) % 12 + 1) for x in expected}
        assert keys == {k for k in got if k[0] == code}
        for x in expected:
            m = months[x["t"]]
            r = got[(code, 2000 + (m - 1) // 12, (m - 1) % 12 + 1)]
            for name in ("erpi", "trigger"):
                a, b = r[name], x[name]
                assert (a is None) == (b is None), (code, m, name, a, b)
                if a is not None:
                    assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (code, m, name, a, b)
            assert (r["candidate"], r["cc"], r["acc_cc"]) == (x["candidate"], x["cc"], x["acc_cc"]), (code, m)
            compared += 1
    assert compared > 500
