"""Period text to year and month.

Periods are read by position: characters 1-4 hold the year and characters 6-7 the
month (only character 6 when the text is six long), so '2001-03', '2001-3',
'2001M03', '2001/03' and '2001-03-01' all mean March 2001.  A part that is not an
unsigned integer, or a month outside 1-12, gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED = r"^[0-9]+\z"
#: All texts of one or two characters that name a month.
_MONTHS = [*map(str, range(1, 13)), *(f"0{month}" for month in range(1, 10))]


def period_year(text: Column) -> Column:
    year = F.substring(text, 1, 4)
    return F.when(year.rlike(_UNSIGNED), year.try_cast("int"))


def period_month(text: Column) -> Column:
    month = F.substring(text, 6, 2)
    return F.when(month.isin(_MONTHS), month.try_cast("int"))


def month_start(year: Column, month: Column) -> Column:
    """First day of the month, as a date."""
    return F.make_date(year, month, F.lit(1))
