"""Data-quality operators: repeated keys, orphans, unmatched references and profiles.

Keys declared primary or foreign are not enforced when data lands; these checks find the
rows that break them.  Each check reads only the columns it needs and aggregates before
it shuffles, so a key that holds a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import missing_from


def duplicate_keys(df: DataFrame, key: str, count_col: str = "count_occurrences") -> DataFrame:
    """Each non-NULL ``key`` value found in more than one row, with its row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
            .where(F.col(count_col) > 1))


def duplicate_keys_detail(df: DataFrame, key: str) -> DataFrame:
    """Repeated non-NULL keys with ``count_occurrences`` and ``differing``: whether the
    rows sharing the key differ in any column (identical reloads versus conflicts)."""
    repeated = duplicate_keys(df, key)
    # Only rows of repeated keys are compared column by column; the key count above is a
    # partial aggregate over the key alone.
    rows = df.join(repeated.select(key), key, "left_semi")
    versions = (rows.groupBy(key)
                .agg(F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("_versions")))
    return (repeated.join(versions, key)
            .select(key, "count_occurrences", (F.col("_versions") > 1).alias("differing")))


def orphans(fact: DataFrame, key: str, master: DataFrame, master_key: str | None = None) -> DataFrame:
    """Whole fact rows whose ``key`` is NULL or absent from the master (repeats kept)."""
    return missing_from(fact, key, master, master_key or key)


def unmatched_count(fact: DataFrame, key: str, master: DataFrame, master_key: str,
                    out: str) -> DataFrame:
    """One row: ``out`` = fact rows whose ``key`` is NULL or absent from the master.

    The fact is first counted per key value (partial aggregation), so only one row per
    distinct key crosses the shuffle and meets the master's distinct keys.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    missing = missing_from(per_key, key, master, master_key)
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias(out))


def side_by_side(parts: Sequence[DataFrame]) -> DataFrame:
    """One row from one-row, one-column results: the first is the base, the others are
    attached as scalar subqueries."""
    base, *rest = parts
    return base.select("*", *[p.scalar().alias(p.columns[0]) for p in rest])


def unmatched_counts(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """One row with one unmatched count per ``(fact_key, master, master_key, out)``."""
    return side_by_side([unmatched_count(fact, key, master, master_key, out)
                         for key, master, master_key, out in checks])


def profile(fact: DataFrame, distinct_columns: Sequence[tuple[str, str]],
            rows_col: str = "total_sales_records") -> DataFrame:
    """One row: the fact's row count and the exact distinct non-NULL count of each column.

    Each distinct count is its own partial-then-final aggregation over one column, which
    avoids expanding every fact row once per distinct measure.
    """
    parts = [fact.agg(F.count(F.lit(1)).cast("bigint").alias(rows_col))]
    for column, out in distinct_columns:
        parts.append(fact.where(F.col(column).isNotNull()).select(column).distinct()
                     .agg(F.count(F.lit(1)).cast("bigint").alias(out)))
    return side_by_side(parts)
