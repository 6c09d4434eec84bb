import math

import pytest
from pyspark.sql import functions as F

from pressurewatch.functions import change_ratio, format_fixed, period_month, period_year
from pressurewatch.plans.views import country_summary


@pytest.mark.parametrize(
    "text, year, month",
    [
        ("2001-03", 2001, 3),
        ("2001-3", 2001, 3),
        ("2001-3\n", 2001, None),
        ("2001M03", 2001, 3),
        ("2001/03", 2001, 3),
        ("2001-03-01", 2001, 3),
        ("03-2001", None, 1),
        ("2001-Q1", 2001, None),
        ("2001", 2001, None),
        ("2001-13", 2001, None),
        ("2001-00", 2001, None),
        ("2001- 3", 2001, None),
        ("+001-03", None, 3),
        ("", None, None),
    ],
)
def test_period_parsing(spark, text, year, month):
    row = spark.createDataFrame([(text,)], "t string").select(
        period_year(F.col("t")).alias("y"), period_month(F.col("t")).alias("m")).first()
    assert (row["y"], row["m"]) == (year, month)


def test_change_ratio_rules(spark):
    rows = [(2.0, 1.0), (None, 1.0), (1.0, None), (3.0, 0.0), (-3.0, 0.0), (0.0, 0.0), (0.0, 2.0)]
    df = spark.createDataFrame(rows, "cur double, prev double")
    got = [r[0] for r in df.select(change_ratio(F.col("cur"), F.col("prev"))).collect()]
    assert got[0] == 1.0
    assert got[1] is None and got[2] is None
    assert got[3] == math.inf and got[4] == -math.inf
    assert got[5] is None
    assert got[6] == -1.0


def test_display_formatting(spark):
    df = spark.createDataFrame([(14250.5,), (-0.0001,), (None,), (2.675,), (float("-inf"),)], "x double")
    got = df.select(
        format_fixed(F.col("x"), 0.01, 2, " ").alias("space"),
        format_fixed(F.col("x"), 0.01, 2, ",", "$").alias("dollar"),
        format_fixed(F.col("x"), 0.001, 3, " ").alias("three"),
    ).collect()
    assert got[0]["space"] == "14 250.50"
    assert got[0]["dollar"] == "$14,250.50"
    assert got[1]["three"] == "0.000"
    assert got[2]["space"] is None
    assert got[3]["space"] == "2.68"  # 2.675 / 0.01 is exactly 267.5 in double precision
    assert got[4]["three"] == "-inf"


def test_summary_quartiles_interpolate(spark):
    monitor = spark.createDataFrame(
        [(d, float(v), 1.0, 0.5, 1) for d, v in zip(["2000-01-01", "2000-02-01", "2000-03-01", "2000-04-01"],
                                                    [1, 2, 3, 10])],
        "date string, e double, fx double, erpi double, acc_cc long",
    ).withColumn("date", F.to_date("date"))
    rows = {r["variable"]: r for r in country_summary(monitor).collect()}
    rate = rows["Exchange Rate (LCU/USD)"]
    assert (rate["q1"], rate["median"], rate["q3"]) == (1.75, 2.5, 4.75)
    assert rate["min"] == 1 and rate["max"] == 10 and rate["mean"] == 4 and rate["missing"] == 0
    assert len(rows) == 5


def test_months_are_all_unsigned_numbers_from_1_to_12(spark):
    parts = ["", *"0123456789 -+.a\n", *(a + b for a in "0123456789 -+.a" for b in "0123456789 -+.a\n")]
    rows = spark.createDataFrame([(p,) for p in parts], "p string").select("p", period_month(F.concat(F.lit("2001-"), "p")).alias("m")).collect()
    assert {r["p"]: r["m"] for r in rows} == {p: int(p) if p.isdecimal() and 1 <= int(p) <= 12 else None for p in parts}
