"""Typed measure expressions.

Money is ``decimal(10,2)``; its totals are ``decimal(20,2)`` and its means ``decimal(14,6)``
rounded half up, exactly as Spark's own ``sum`` and ``avg`` type them.  Partial totals can
be summed again (pre-aggregation before a join), so the final helpers cast back to those
types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
MONEY_MEAN = "decimal(14,6)"


def money_total(column: str | Column) -> Column:
    """Sum of money values; NULLs skipped, NULL when none is present."""
    return F.sum(column).cast(MONEY_TOTAL)


def units_total(column: str | Column) -> Column:
    """Sum of whole units; NULLs skipped, NULL when none is present."""
    return F.sum(column).cast("bigint")


def count_of(column: str | Column) -> Column:
    """Number of non-NULL values, as bigint."""
    return F.count(column).cast("bigint")


def distinct_count(column: str | Column) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(column).cast("bigint")


def mean_half_up(total: str, count: str) -> Column:
    """Mean of money values from their exact ``total`` and ``count`` columns.

    The quotient is taken in whole millionths with integer division, so it is rounded
    once, half up (away from zero), to 6 decimals.  NULL when ``count`` is 0 or NULL.
    """
    t, n = f"`{total}`", f"`{count}`"
    millionths = F.expr(f"(abs({t}) * 2000000 + {n}) div ({n} * 2)")
    signed = F.when(F.col(total) < 0, -millionths).otherwise(millionths)
    mean = (signed.cast("decimal(20,0)") / F.lit(1000000)).cast(MONEY_MEAN)
    return F.when(F.col(count) > 0, mean)
