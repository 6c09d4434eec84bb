"""Rolling operators on a small keyed series built here, against plain Python."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pressurewatch.operators import windows

KEYS = ("k",)
ORDER = ("t",)


def _frame(spark):
    values = [1.0, None, 4.0, 2.0, float("nan"), 8.0, 0.0, 3.0]
    rows = [("a", t, v) for t, v in enumerate(values)] + [("b", 0, 5.0), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    return df.withColumn("v", F.nanvl("v", F.lit(None).cast("double"))), values


def _trailing(values, i, width):
    window = [v for v in values[max(0, i - width + 1): i + 1] if v is not None and not math.isnan(v)]
    return window


def test_rolling_mean_sd_sum_against_python(spark):
    df, values = _frame(spark)
    out = df.select(
        "k", "t",
        windows.rolling_mean("v", 3, KEYS, ORDER).alias("mean"),
        windows.rolling_sd("v", 3, KEYS, ORDER).alias("sd"),
        windows.rolling_sum("v", 3, KEYS, ORDER).alias("sum"),
        windows.cumulative_sum("v", KEYS, ORDER).alias("running"),
        windows.series_max("v", KEYS, ORDER).alias("smax"),
    ).filter(F.col("k") == "a").orderBy("t").collect()
    for i, row in enumerate(out):
        w = _trailing(values, i, 3)
        assert (row["mean"] is None) == (not w)
        if w:
            assert math.isclose(row["mean"], sum(w) / len(w))
        if len(w) >= 2:
            m = sum(w) / len(w)
            assert math.isclose(row["sd"], math.sqrt(sum((x - m) ** 2 for x in w) / (len(w) - 1)))
        else:
            assert row["sd"] is None
        assert row["sum"] == (sum(w) if w else 0.0)
        assert row["smax"] is None  # the series holds missing values
    assert out[-1]["running"] == 18.0


def test_rolling_apply_with_builtin_and_pandas_function(spark):
    df, _ = _frame(spark)

    @pandas_udf("double")
    def window_max(v: pd.Series) -> float:
        return float(v.max()) if v.notna().any() else None

    built_in = windows.rolling_apply(df, "v", 3, F.max, "m", KEYS, ORDER)
    vectorised = windows.rolling_apply(df, "v", 3, window_max, "m", KEYS, ORDER)
    a = sorted(tuple(r) for r in built_in.collect())
    b = sorted(tuple(r) for r in vectorised.collect())
    assert a == b


@pytest.mark.parametrize("width", [1, 2, 3, 7, 12, 60, 500])
def test_rolling_moments_equal_sliding_windows(spark, width):
    rng = random.Random(width)
    rows = []
    for code in ("a", "b", "flat", "short"):
        for i in range(3 if code == "short" else 150):
            x = 3.7 if code == "flat" or 40 < i < 80 else rng.choice((None, float("nan"), rng.uniform(1, 9), 1e6 + rng.random(), float("inf") if i > 120 else 0.0))
            rows.append((code, 2000 + i // 12, 1 + i % 12, x, width))
    df = spark.createDataFrame(rows, "code string, year int, month int, x double, width int").withColumn("x", F.nanvl("x", F.lit(None)))
    df = df.withColumns({"mean": windows.rolling_mean("x", width), "sd": windows.rolling_sd("x", width)})
    found = windows.rolling_moments(windows.numbered(df, "row"), ["x"], F.col("width"), "row").collect()
    assert len(found) == len(rows)
    for r in found:
        for new, old in ((r["x_mean"], r["mean"]), (r["x_sd"], r["sd"])):
            assert (new is None) == (old is None) and (new is None or new == old or math.isclose(new, old, rel_tol=1e-8)), r
        if r["code"] == "flat" and width > 1 and r["row"]:
            assert r["x_sd"] == 0
