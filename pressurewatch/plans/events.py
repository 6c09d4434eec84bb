"""What happens around crises, and what announces them.

All reports read the monitor table without a display-year limit, so that crises
outside the displayed years count too.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pressurewatch.functions import is_finite
from pressurewatch.functions.numeric import safe_ratio


def _in_order() -> WindowSpec:
    return Window.partitionBy("code").orderBy("year", "month")


def crisis_durations(monitor: DataFrame) -> DataFrame:
    """For each crisis, the rows directly after it that stay above their trigger."""
    # Counted from an area's last row backwards, the rows that follow are a running frame.
    backwards = Window.partitionBy("code").orderBy(F.desc("year"), F.desc("month"))
    later = F.row_number().over(backwards) - 1
    marked = monitor.select("code", "country", "year", "month", "date", "cc", "above_trigger", later.alias("later"))
    calm = F.when(F.coalesce("above_trigger", F.lit(0)) != 1, F.col("later") + 1)
    nearest_calm = F.max(calm).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    counted = marked.withColumn("rows_above", (F.col("later") - F.coalesce(nearest_calm, F.lit(0))).cast("bigint"))
    return counted.filter(F.col("cc") == 1).select("code", "country", "date", "rows_above")


def crisis_event_study(monitor: DataFrame, reach: int = 12) -> DataFrame:
    """Median path of exchange rate, reserves and pressure index around a crisis.

    One row for each distance of up to ``reach`` rows before or after; rates and reserves are
    relative to the row before the crisis.  Values that are missing or not finite are left out.
    """
    in_order = _in_order()
    around = in_order.rowsBetween(-reach, reach)
    near = monitor.select(
        "cc", F.collect_list(F.struct("e", "fx", "erpi")).over(around).alias("near"),
        F.least(F.row_number().over(in_order) - 1, F.lit(reach)).alias("earlier"),
        F.lag("e").over(in_order).alias("e_before"), F.lag("fx").over(in_order).alias("fx_before"))
    rows = near.filter(F.col("cc") == 1).select("earlier", "e_before", "fx_before", F.posexplode("near").alias("place", "at"))
    measures = {"crises": F.lit(0.0), "e_ratio": safe_ratio(F.col("at.e"), F.col("e_before")),
                "fx_ratio": safe_ratio(F.col("at.fx"), F.col("fx_before")), "erpi": F.col("at.erpi")}
    values = rows.select((F.col("place") - F.col("earlier")).alias("rows_after"), F.inline(F.array(
        *[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])))
    medians = _medians(values.filter(is_finite(F.col("value"))), ["rows_after", "measure"])
    pick = lambda name, column: F.max(F.when(F.col("measure") == name, F.col(column))).alias(name)
    return medians.groupBy("rows_after").agg(pick("crises", "n"), *[pick(name, "median") for name in measures if name != "crises"])


def _medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median and number of ``value`` per key, by sorting, which can spill to disk."""
    group = Window.partitionBy(*keys)
    ranked = values.withColumns({"n": F.count("value").over(group), "rank": F.row_number().over(group.orderBy("value"))})
    middle = (2 * F.col("rank") - F.col("n")).between(0, 2)  # one row of an odd number, two of an even one
    return ranked.filter(middle).groupBy(*keys).agg(F.avg("value").alias("median"), F.max("n").alias("n"))


def early_warning_signals(monitor: DataFrame, clean: DataFrame, areas: DataFrame, tail: float = 0.1, ahead: int = 24) -> DataFrame:
    """How well unusual yearly changes of each indicator warned of crises within ``ahead`` months.

    A change is unusual below the ``tail`` quantile of its own series or above the opposite one.
    Series are bounded by the calendar, so each is ranked whole; indicators are then summed from
    partial counts.
    """
    month_number = F.col("year") * 12 + F.col("month")
    spans = monitor.groupBy("code").agg(
        F.min(month_number).alias("first_month"), F.max(month_number).alias("last_month"),
        F.collect_list(F.when(F.col("cc") == 1, month_number)).alias("crises"))
    spans = spans.join(areas.select(F.col("iso3c").alias("code"), "iso2c"), "code").drop("code")
    series = Window.partitionBy("iso2c", "indicator")
    year_ago = F.max("value").over(series.orderBy("at").rangeBetween(-12, -12))
    changes = clean.select("iso2c", "indicator", "value", month_number.alias("at")).withColumn(
        "change", safe_ratio(F.col("value"), year_ago) - 1).filter(is_finite(F.col("change")))
    limits = F.percentile("change", F.array(F.lit(tail), F.lit(1 - tail))).over(series)
    judged = changes.withColumn("limits", limits).join(spans, "iso2c").filter(
        F.col("at").between(F.col("first_month"), F.col("last_month") - ahead))
    follows = F.exists("crises", lambda crisis: (crisis > F.col("at")) & (crisis <= F.col("at") + ahead))
    sides = F.array(F.struct(F.lit("low").alias("side"), (F.col("change") < F.col("limits")[0]).alias("signal")),
                    F.struct(F.lit("high").alias("side"), (F.col("change") > F.col("limits")[1]).alias("signal")))
    signal, crisis = F.col("signal"), F.col("follows")
    counts = judged.select("indicator", follows.alias("follows"), F.inline(sides)).groupBy("indicator", "side").agg(
        F.count_if(signal & crisis).alias("hits"), F.count_if(signal & ~crisis).alias("false_alarms"),
        F.count_if(~signal & crisis).alias("misses"), F.count_if(~signal & ~crisis).alias("quiet"))
    noise = F.try_divide(F.col("false_alarms"), F.col("false_alarms") + F.col("quiet"))
    return counts.withColumn("noise_to_signal", F.try_divide(noise, F.try_divide(F.col("hits"), F.col("hits") + F.col("misses"))))


def warning_rows(monitor: DataFrame, ahead: int = 12) -> DataFrame:
    """Rows with all features of the early-warning model: code, country, date, features, label, complete.

    ``label`` tells whether one of the next ``ahead`` rows is a crisis; it is final where ``complete``.
    """
    features = {"erpi": F.col("erpi"), "trigger": F.col("trigger"), "e_level": safe_ratio(F.col("e"), F.col("e_mean")),
                "fx_level": safe_ratio(F.col("fx"), F.col("fx_mean"))}
    in_order = _in_order()
    rows = monitor.select(
        "code", "country", "date", *[value.alias(name) for name, value in features.items()],
        F.coalesce(F.max("cc").over(in_order.rowsBetween(1, ahead)), F.lit(0)).cast("double").alias("label"),
        F.lead("date", ahead).over(in_order).isNotNull().alias("complete"))
    usable: Column = F.lit(True)
    for name in features:
        usable = usable & is_finite(F.col(name))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.filter(usable))


def fit_warning_model(rows: DataFrame, penalty: float = 0.005) -> LogisticRegressionModel:
    """Logistic regression on standardised features; ``penalty`` weighs the squared coefficients."""
    learner = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=True, tol=1e-12, maxIter=500)
    return learner.fit(rows.filter("complete").select("features", "label"))


def latest_warnings(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Each area's chance of a crisis ahead, from its latest row with all features."""
    latest = rows.groupBy("code").agg(F.max_by(F.struct("country", "date", "features"), "date").alias("row")).select("code", "row.*")
    return model.transform(latest).select("code", "country", "date", vector_to_array("probability")[1].alias("probability"))


def publication_history(editions: DataFrame, newest: Column) -> DataFrame:
    """When each crisis was first and last published, in how many editions, and whether it was withdrawn."""
    return editions.filter(F.col("cc") == 1).groupBy("code", "date").agg(
        F.max_by("country", "edition").alias("country"), F.min("edition").alias("first_edition"), F.max("edition").alias("last_edition"),
        F.count(F.lit(1)).alias("editions")).select(
        "code", "country", "date", "first_edition", "last_edition", "editions", (F.col("last_edition") < newest).alias("withdrawn"))
