"""Guarded arithmetic.

Spark compares NaN as larger than every number and lets it poison averages, and in
ANSI mode it raises on division by zero.  Missing or undefined values must instead
stay missing and never flag a crisis, so every derived measure passes through
these helpers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.nanvl(c, _null_double())


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null, never NaN."""
    return nan_to_null(F.try_divide(num, den))


def change_ratio(cur: Column, prev: Column) -> Column:
    """Relative change ``cur / prev - 1``.

    Null when either value is null.  A previous value of 0 gives +inf or -inf by
    the sign of ``cur``, and null when ``cur`` is 0 as well (0/0 is undefined).
    """
    return (
        F.when(cur.isNull() | prev.isNull(), _null_double())
        .when(prev == 0, F.when(cur > 0, F.lit(INF)).when(cur < 0, F.lit(-INF)))
        .otherwise(nan_to_null(F.try_divide(cur, prev) - F.lit(1.0)))
    )


def flag_or_zero(condition: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is unknown."""
    return F.coalesce(condition.cast("int"), F.lit(0))
