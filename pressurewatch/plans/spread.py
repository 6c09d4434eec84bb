"""How crises spread and cluster: waves and contagion by region, regimes by area, sensitivity to eta."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressurewatch.functions import nan_to_null
from pressurewatch.operators import detect, geography, windows
from pressurewatch.params import DetectorParams
from pressurewatch.plans.monitor import publishable


def _month_number() -> Column:
    return F.col("year") * 12 + F.col("month")


def crisis_waves(monitor: DataFrame, quiet_months: int = 6) -> DataFrame:
    """Crises of a region, one wave for as long as less than ``quiet_months`` lie between neighbouring ones.

    Crises are summed up by region and month before any sorting, so a region's work is bounded by
    the calendar.  Rows without a region are left out.
    """
    months = monitor.filter((F.col("cc") == 1) & F.col("region").isNotNull()).groupBy("region", "date", _month_number().alias("at")).agg(
        F.count(F.lit(1)).alias("crises"), F.collect_set("code").alias("codes"))
    by_time = Window.partitionBy("region").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(by_time) >= quiet_months, F.lit(True)).cast("int")
    waves = months.withColumn("starts", starts).withColumn("wave", F.sum("starts").over(by_time))
    return waves.groupBy("region", "wave").agg(
        F.min("date").alias("first_month"), F.max("date").alias("last_month"), F.sum("crises").alias("crises"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes")).drop("wave")


def crisis_contagion(monitor: DataFrame, months: int = 6) -> DataFrame:
    """Per region, how often a crisis follows one of another area within ``months``, against all other rows.

    Crises before a row are those of its region less its own, both from running sums over the calendar.
    """
    rows = monitor.filter(F.col("region").isNotNull()).select("region", "code", "cc", _month_number().alias("at"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("at").rangeBetween(-months, -1)
    regional = rows.groupBy("region", "at").agg(F.sum("cc").alias("cc")).select(
        "region", "at", F.coalesce(F.sum("cc").over(before("region")), F.lit(0)).alias("in_region"))
    own = rows.withColumn("own", F.coalesce(F.sum("cc").over(before("region", "code")), F.lit(0)))
    exposed = own.join(regional, ["region", "at"]).withColumn("exposed", F.col("in_region") > F.col("own"))
    counts = exposed.groupBy("region").agg(
        F.count_if("exposed").alias("exposed_rows"), F.count_if(F.col("exposed") & (F.col("cc") == 1)).alias("exposed_crises"),
        F.count_if(~F.col("exposed")).alias("other_rows"), F.count_if(~F.col("exposed") & (F.col("cc") == 1)).alias("other_crises"))
    return counts.withColumn("risk_ratio", F.try_divide(
        F.try_divide("exposed_crises", "exposed_rows"), F.try_divide("other_crises", "other_rows")))


def exchange_regimes(panel: DataFrame, tolerance: float = 0.001, change_cost: int = 6) -> DataFrame:
    """Periods of pegged and floating exchange rate of each area, by the cheapest labelling of its rows.

    A row costs 1 if its label contradicts it (a move of more than ``tolerance`` under a peg, none while
    floating), and each change of label costs ``change_cost``.  Working backwards, all that matters of the
    rows ahead is how much dearer they get if the present row is pegged; a change of label limits that to its own
    cost.  Beyond that limit a row decides its label, within it the label stays as it was.
    """
    series = windows.series_window()
    rates = panel.filter(F.col("e").isNotNull()).select("code", "year", "month", "e", F.lag("e").over(series).alias("last"))
    still = F.abs(F.col("e") - F.col("last")) <= tolerance * F.abs("last")
    # One short array an area: its length is bounded by the calendar.
    rows = rates.filter(F.col("last").isNotNull()).groupBy("code").agg(F.sort_array(F.collect_list(
        F.struct("year", "month", F.when(still, -1).otherwise(1).alias("cost")))).alias("rows"))
    dearer = F.aggregate(F.reverse("rows"), F.array().cast("array<int>"), lambda done, row: F.array_append(
        done, row["cost"] + F.greatest(F.lit(-change_cost), F.least(F.lit(change_cost), F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))))
    placed = rows.select("code", F.posexplode(F.arrays_zip("rows", F.reverse(dearer).alias("dearer"))).alias("n", "row"))
    placed = placed.select("code", "n", "row.rows.year", "row.rows.month", F.col("row.dearer").alias("dearer"))
    limit = F.when(F.col("n") == 0, 0).otherwise(change_cost)
    decided = F.when(F.col("dearer") <= -limit, "pegged").when(F.col("dearer") > limit, "floating")
    labelled = placed.withColumn("decided", decided).withColumn("regime", F.last("decided", ignorenulls=True).over(Window.partitionBy("code").orderBy("n")))
    changed = (F.col("regime") != F.lag("regime").over(Window.partitionBy("code").orderBy("n"))).cast("int")
    runs = labelled.withColumn("changed", F.coalesce(changed, F.lit(0))).withColumn("run", F.sum("changed").over(Window.partitionBy("code").orderBy("n")))
    date = F.make_date("year", "month", F.lit(1))
    return runs.groupBy("code", "run", "regime").agg(
        F.min(date).alias("first_month"), F.max(date).alias("last_month"), F.count(F.lit(1)).alias("months")).drop("run")


def crisis_eta_curve(panel: DataFrame, areas: DataFrame, params: DetectorParams, etas: Sequence[float]) -> DataFrame:
    """Number of crises of every area for each value of ``etas``, from one run of the detector.

    The trigger rises with eta, so a row is a candidate for all values below a critical one.  It
    is a crisis for those among them at which none of the ``acc_stress`` rows before it is a candidate: an interval
    from the highest critical value of these rows up to its own.  Intervals are counted in steps of ``etas``.
    """
    params.validate()
    steps = sorted(set(map(float, etas)))
    rows = detect.erpi_statistics(detect.pressure_index(panel, params.sd_w, params.start), params.erpi_w)

    def reached(eta: float):
        trigger = nan_to_null(F.col("erpi_mean") + eta * F.col("erpi_sd"))
        return F.coalesce(((F.col("erpi") > trigger) & (F.col("erpi") > params.delta)).cast("int"), F.lit(0))

    rows = rows.withColumn("_to", sum((reached(eta) for eta in steps), F.lit(0)))
    rows = rows.withColumn("_from", F.max("_to").over(windows.series_window().rowsBetween(-params.acc_stress, -1)))  # null on a first row: never a crisis
    shown = geography.filter_year_range(publishable(rows, areas), params.range_from, params.range_to)
    counts = shown.groupBy("code").agg(F.first("country").alias("country"), F.array(*[
        F.struct(F.lit(eta).alias("eta"), F.count_if((F.col("_from") <= i) & (F.col("_to") > i)).alias("crises")) for i, eta in enumerate(steps)]).alias("steps"))
    return counts.select("code", "country", F.inline("steps"))
