"""Text helpers for member names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """``first last`` with one space; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))
