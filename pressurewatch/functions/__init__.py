"""Column -> Column helpers; all are built-in Spark expressions (no Python UDFs)."""

from pressurewatch.functions.formatting import format_fixed, round_to_accuracy
from pressurewatch.functions.numeric import change_ratio, flag_or_zero, is_finite, nan_to_null, safe_ratio
from pressurewatch.functions.periods import month_start, period_month, period_year

__all__ = [
    "change_ratio",
    "flag_or_zero",
    "format_fixed",
    "is_finite",
    "month_start",
    "nan_to_null",
    "period_month",
    "period_year",
    "round_to_accuracy",
    "safe_ratio",
]
