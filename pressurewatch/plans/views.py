"""Views of the monitor table: the data behind each dashboard chart and table.

All take a monitor table (``plans.monitor.crisis_detection`` output) and return
a DataFrame; none collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressurewatch.functions import format_fixed

# Display labels of the formatted table's columns, in display order.
DISPLAY_LABELS = {
    "country": "Country",
    "year": "Year",
    "month": "Month",
    "exchange_rate": "Exchange Rate (LCU/USD)",
    "reserves": "International Reserves",
    "pressure_index": "Exchange Rate Pressure Index",
    "crisis_trigger": "Crisis Trigger",
    "currency_crisis": "Currency Crisis",
}

# Underlying monitor column of each display column, used for sorting.
SORT_SOURCE = {
    "country": "country",
    "year": "year",
    "month": "month",
    "exchange_rate": "e",
    "reserves": "fx",
    "pressure_index": "erpi",
    "crisis_trigger": "trigger",
    "currency_crisis": "cc",
}

# Variables of the one-country summary: display name and monitor column.
SUMMARY_VARIABLES = [
    ("Date", "date"),
    ("Exchange Rate (LCU/USD)", "e"),
    ("International Reserves", "fx"),
    ("Exchange Rate Pressure Index", "erpi"),
    ("Accumulated Crisis", "acc_cc"),
]


def world_map_frames(monitor: DataFrame) -> DataFrame:
    """One frame row per December monitor row: the crises counted so far.

    A country with no December row in a year has no frame for that year.
    """
    return monitor.filter(F.col("month") == 12).select(
        "code", "country", "year", F.col("acc_cc").alias("Currency_Crisis")
    )


def _display_columns() -> dict:
    return {
        "country": F.col("country"),
        "year": F.col("year").cast("string"),
        "month": F.col("month").cast("string"),
        "exchange_rate": format_fixed(F.col("e"), 0.01, 2, " "),
        "reserves": format_fixed(F.col("fx"), 0.01, 2, ",", "$"),
        "pressure_index": format_fixed(F.col("erpi"), 0.001, 3, " "),
        "crisis_trigger": format_fixed(F.col("trigger"), 0.001, 3, " "),
        "currency_crisis": F.col("cc").cast("string"),
    }


def world_table(monitor: DataFrame) -> DataFrame:
    """The all-country display table, every column as formatted text."""
    cols = _display_columns()
    return monitor.select(*[c.alias(name) for name, c in cols.items()])


def country_table(monitor: DataFrame, country: str) -> DataFrame:
    """The display table of one country name, without the country column."""
    cols = _display_columns()
    rows = monitor.filter(F.col("country") == F.lit(country))
    return rows.select(*[c.alias(name) for name, c in cols.items() if name != "country"])


def pressure_series(monitor: DataFrame) -> DataFrame:
    """Pressure chart data: index, trigger, crisis markers and label height."""
    return monitor.select(
        "date", "erpi", "trigger", "cc_plot", "acc_cc_plot", (F.lit(1.1) * F.col("cc_plot")).alias("label_y")
    )


def exchange_rate_series(monitor: DataFrame) -> DataFrame:
    return monitor.select("date", "e")


def reserves_series(monitor: DataFrame) -> DataFrame:
    return monitor.select("date", "fx")


def country_summary(monitor: DataFrame) -> DataFrame:
    """Min, quartiles, mean, max and missing count of five variables.

    Quartiles are exact and interpolate linearly at position 1 + p(n - 1).  Dates
    are summarised as days since 1970-01-01.
    """
    values = {
        col: (F.unix_date(F.col(col)) if col == "date" else F.col(col)).cast("double")
        for _, col in SUMMARY_VARIABLES
    }
    long = monitor.select(*[values[col].alias(col) for _, col in SUMMARY_VARIABLES]).unpivot(
        [], [col for _, col in SUMMARY_VARIABLES], "column", "value"
    )
    names = None
    for name, col in SUMMARY_VARIABLES:
        cond = F.col("column") == F.lit(col)
        names = F.when(cond, F.lit(name)) if names is None else names.when(cond, F.lit(name))
    q = F.percentile(F.col("value"), [0.25, 0.5, 0.75])
    stats = long.groupBy(names.alias("variable")).agg(
        F.min("value").alias("min"),
        q.alias("_q"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    )
    return stats.select(
        "variable",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        "mean",
        F.col("_q")[2].alias("q3"),
        "max",
        F.col("missing").cast("bigint").alias("missing"),
    )


def browse_table(monitor: DataFrame, search: str = "", sort: str = "country", ascending: bool = True,
                 page: int = 1, size: int = 10) -> DataFrame:
    """Search, sort and page the display table as a table viewer does.

    Rows whose cells contain ``search`` (ignoring case) are ordered by the sort
    column (numbers by value, text by code point), then country, year, month and
    area code, nulls last.  The page is taken with an ordered top-k (offset +
    limit), so only the requested rows leave the executors.
    """
    if sort not in SORT_SOURCE:
        raise ValueError(f"unknown sort column {sort!r}")
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    cols = _display_columns()
    shown = monitor.select(
        *[c.alias(name) for name, c in cols.items()],
        F.col(SORT_SOURCE[sort]).alias("_sort"),
        F.col("year").alias("_year"),
        F.col("month").alias("_month"),
        F.col("code").alias("_code"),
    )
    if search:
        needle = F.lit(search.lower())
        hit = F.lit(False)
        for name in cols:
            hit = hit | F.coalesce(F.lower(F.col(name)).contains(needle), F.lit(False))
        shown = shown.filter(hit)
    primary = F.col("_sort").asc_nulls_last() if ascending else F.col("_sort").desc_nulls_last()
    order = [primary, F.col("country").asc_nulls_last(), F.col("_year").asc(), F.col("_month").asc(),
             F.col("_code").asc()]
    page_rows = shown.orderBy(*order).offset((page - 1) * size).limit(size)
    position = F.row_number().over(Window.orderBy(*order))
    return page_rows.select(position.cast("int").alias("position"), *cols.keys())
