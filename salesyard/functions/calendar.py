"""Calendar helpers: date keys and month order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order, as the calendar dimension spells them.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def date_key(date_col: str | Column) -> Column:
    """The yyyymmdd integer key of a date; NULL for a NULL date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_start(date_col: str | Column) -> Column:
    """First day of the date's month, as a date (``trunc``, not the timestamp ``date_trunc``)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month")


def month_number(month_name: str | Column) -> Column:
    """Calendar position 1-12 of an English month name; NULL for anything else."""
    m = F.col(month_name) if isinstance(month_name, str) else month_name
    position = F.array_position(F.array(*[F.lit(x) for x in MONTH_NAMES]), m).cast("int")
    return F.when(position > 0, position)
