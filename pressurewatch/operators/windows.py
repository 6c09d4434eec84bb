"""Rolling, lagged and cumulative statistics over keyed series.

A series is the rows of one key (for example one area, or one area and
indicator) in period order.  Windows count rows, not calendar months: they are
trailing, include the current row, may be partial at the start of a series, and
an absent month is simply skipped.  Every function here uses the same partition
and order expressions, so any chain of them plans as one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pressurewatch.functions import change_ratio, nan_to_null, safe_ratio

DEFAULT_KEYS = ("code",)
DEFAULT_ORDER = ("year", "month")
#: Values that rolling_moments looks at together.
CELLS_AT_ONCE = 1 << 17


def series_window(keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = DEFAULT_ORDER) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(width: int, keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = DEFAULT_ORDER) -> WindowSpec:
    """The current row and up to ``width - 1`` earlier rows of the series."""
    if width < 1:
        raise ValueError("window width must be at least 1")
    return series_window(keys, order).rowsBetween(-(width - 1), 0)


def whole_series(keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = DEFAULT_ORDER) -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rolling_mean(col: str, width: int, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """Mean of the window's non-null values; null when there are none."""
    return nan_to_null(F.avg(col).over(trailing(width, keys, order)))


def rolling_sd(col: str, width: int, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """Sample standard deviation of the window's non-null values; null below two values."""
    return nan_to_null(F.stddev_samp(col).over(trailing(width, keys, order)))


def rolling_sum(col: str, width: int, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """Sum of the window's non-null values; 0 when all are null."""
    return F.coalesce(F.sum(col).over(trailing(width, keys, order)), F.lit(0.0))


def rolling_count_sum(col: str | Column, width: int, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """Integer rolling sum (for 0/1 flags): a bigint, 0 when the window holds no value."""
    return F.coalesce(F.sum(col).over(trailing(width, keys, order)), F.lit(0).cast("bigint"))


def lag_value(col: str, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """The previous row's value in the series (not the previous calendar month)."""
    return F.lag(col).over(series_window(keys, order))


def pct_change(df: DataFrame, col: str, output: str, keys=DEFAULT_KEYS, order=DEFAULT_ORDER,
               prev: str = "prev_value") -> DataFrame:
    """Add ``prev`` (the previous row's value) and ``output = x / prev - 1`` with the
    zero and null rules of functions.change_ratio; the lag is evaluated once."""
    df = df.withColumn(prev, lag_value(col, keys, order))
    return df.withColumn(output, change_ratio(F.col(col), F.col(prev)))


def cumulative_sum(col: str, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """Running total of the non-null values; null until the first non-null value."""
    running = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(running)


def series_max(col: str, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """The whole series' maximum on every row; null when any value of the series is null."""
    w = whole_series(keys, order)
    return F.when(F.count(col).over(w) == F.count(F.lit(1)).over(w), F.max(col).over(w))


def rolling_zscore(col: str, width: int, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> Column:
    """``(x - rolling mean) / rolling sd`` over the same window; null when the sd is 0 or null."""
    return safe_ratio(F.col(col) - rolling_mean(col, width, keys, order), rolling_sd(col, width, keys, order))


def numbered(df: DataFrame, output: str, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> DataFrame:
    """Add ``output``: each row's number in its series, from 0."""
    return df.withColumn(output, F.row_number().over(series_window(keys, order)) - 1)


def rolling_moments(df: DataFrame, columns: Sequence[str], width: int | Column, row: str) -> DataFrame:
    """Add ``<column>_mean`` and ``<column>_sd``, as ``rolling_mean`` and ``rolling_sd`` give them.

    The width may be a column that is constant in each series, which Spark's window frames don't allow.  ``row`` is
    the row's number in its series, and the rows must come in that order, series after series, as ``numbered`` leaves
    them.  A vectorised function passes over them batch by batch and keeps their order.
    """
    width = width if isinstance(width, Column) else F.lit(width)
    moments = F.arrow_udf(_moments_in_order, "struct<" + ", ".join(f"_{i}: double" for i in range(2 * len(columns))) + ">")
    # Not deterministic: each value depends on the rows before, so no filter may move below it.
    found = moments.asNondeterministic()(F.col(row).cast("int"), width.cast("int"), *[F.col(c).cast("double") for c in columns])
    return df.withColumn("_moments", found).select(
        *df.columns, *[F.col(f"_moments._{2 * i + k}").alias(f"{c}_{part}") for i, c in enumerate(columns) for k, part in enumerate(("mean", "sd"))])


def _moments_in_order(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Takes each row's number in its series, the window width and the values, series after series."""
    before: list[np.ndarray] = []
    for places, widths, *columns in batches:
        spans = np.minimum(places.to_numpy() + 1, widths.to_numpy())
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        if before:
            values = [np.concatenate(pair) for pair in zip(before, values)]
        found = [part for v in values for part in _trailing_moments(v, spans)]
        # Only the last series can go on in the next batch.
        before = [v[len(v) - min(int(widths[-1].as_py()) - 1, len(v)):] for v in values] if len(spans) else before
        yield pa.StructArray.from_arrays([pa.array(part, pa.float64(), from_pandas=True) for part in found], [f"_{i}" for i in range(len(found))])


def _trailing_moments(values: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample sd of the ``spans[i]`` values that end at the i-th of the last ``len(spans)`` ones; NaN is missing."""
    means, sds = np.full(len(spans), np.nan), np.full(len(spans), np.nan)
    ends = np.arange(len(values) - len(spans), len(values)) + 1
    with np.errstate(all="ignore"):
        for span in np.unique(spans).tolist():
            same, windows = np.flatnonzero(spans == span), np.lib.stride_tricks.sliding_window_view(values, span)
            step = max(1, CELLS_AT_ONCE // span)
            for rows in (same[i: i + step] for i in range(0, len(same), step)):
                window = windows[ends[rows] - span]
                known = ~np.isnan(window)
                n = known.sum(axis=1)
                mean = np.where(known, window, 0.0).sum(axis=1) / n
                off = np.where(known, window - mean[:, None], 0.0)
                sd = np.sqrt(np.einsum("ij,ij->i", off, off) / (n - 1))
                low = np.fmin.reduce(window, axis=1)
                sd[(low == np.fmax.reduce(window, axis=1)) & np.isfinite(low)] = 0.0  # exactly, whatever the mean was rounded to
                means[rows], sds[rows] = mean, np.where(n > 1, sd, np.nan)
    return means, sds


def rolling_apply(
    df: DataFrame,
    col: str,
    width: int,
    fn: Callable[[Column], Column] | Callable,
    output: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    order: Sequence[str] = DEFAULT_ORDER,
) -> DataFrame:
    """Apply an aggregate to each trailing window of every series.

    ``fn`` is either a function from a Column to a built-in aggregate Column
    (``F.avg``, ``F.max``, ``lambda c: F.percentile(c, 0.5)``, ...), which stays in
    the JVM, or a Series-to-scalar ``pandas_udf`` for logic Spark lacks, which
    Spark evaluates on Arrow batches per window.
    """
    return df.withColumn(output, fn(F.col(col)).over(trailing(width, keys, order)))
