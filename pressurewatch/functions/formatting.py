"""Number formatting for display tables.

A value is first rounded half-to-even on ``x / accuracy`` in double precision, then
printed with a fixed number of decimals and a digit-group separator.  Adding 0.0
turns a negative zero into zero, so -0.0001 at accuracy 0.001 prints '0.000'.
Null stays null; infinite values print as 'inf' and '-inf'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_accuracy(x: Column, accuracy: float) -> Column:
    return F.rint(x / F.lit(accuracy)) * F.lit(accuracy) + F.lit(0.0)


def format_fixed(x: Column, accuracy: float, decimals: int, big_mark: str = " ", prefix: str = "") -> Column:
    text = F.format_number(round_to_accuracy(x, accuracy), decimals)
    if big_mark != ",":
        text = F.replace(text, F.lit(","), F.lit(big_mark))
    if prefix:
        text = F.concat(F.lit(prefix), text)
    inf = F.lit(float("inf"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == inf, F.lit("inf"))
        .when(x == -inf, F.lit("-inf"))
        .otherwise(text)
    )
