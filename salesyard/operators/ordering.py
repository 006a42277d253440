"""Global order at scale: dense ids, dense ranks and running totals.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into one task.  These
operators split their input into ranges by the key columns themselves, and save them once, so
that range boundaries can't differ between evaluations.  A row's place is then its place in the
range plus what earlier ranges hold, which is a table of one row per range.  Ids and ranks first
reduce the input to its distinct order keys, and Spark chooses the number of their ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_work_dir

_PART = "_range"
# A running total sorts about so many rows in one task.
ROWS_PER_RANGE = 1_000_000


def _sort_expr(column: str, descending: bool) -> Column:
    return F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_first()


def in_ranges(keys: DataFrame, order: Sequence[str], descending: bool = False) -> DataFrame:
    """``keys`` split into ranges of ``order``, numbered in that order in ``_range``."""
    ensure_checkpoint_dir(keys.sparkSession)
    ranged = keys.repartitionByRange(*[_sort_expr(c, descending) for c in order])
    return ranged.withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)


def _before(ranged: DataFrame, total: Column) -> DataFrame:
    """Per range, the sum of ``total`` over all earlier ones (NULL for the first)."""
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.groupBy(_PART).agg(total.alias("_total")).select(_PART, F.sum("_total").over(earlier).alias("_offset"))


def dense_ids(keys: DataFrame, order: Sequence[str], id_col: str, *, descending: bool = False) -> DataFrame:
    """Number the distinct rows of ``keys`` 1, 2, ... in the order of ``order``.

    Ascending order puts NULLs first, descending order puts them last.  Equal rows get one
    id.  Returns the distinct key columns plus ``id_col`` (bigint).
    """
    ranged = in_ranges(keys.select(*order).distinct(), order, descending)
    inside = Window.partitionBy(_PART).orderBy(*[_sort_expr(c, descending) for c in order])
    number = F.coalesce("_offset", F.lit(0)) + F.row_number().over(inside)
    return (ranged.join(F.broadcast(_before(ranged, F.count(F.lit(1)))), _PART)
            .select(*order, number.cast("bigint").alias(id_col)))


def small_dense_ids(keys: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """``dense_ids`` for levels whose size is bounded by construction, not by data volume
    (calendar years, quarters and months; regions).  One small window, no checkpoint."""
    distinct = keys.select(*order).distinct()
    window = Window.orderBy(*[_sort_expr(c, False) for c in order])
    return distinct.select(*order, F.row_number().over(window).cast("bigint").alias(id_col))


def dense_rank_desc(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + number of distinct non-NULL ``value``s greater than this row's.

    A NULL value ranks after every non-NULL value: 1 + the number of distinct non-NULL
    values.  Matches ``dense_rank() OVER (ORDER BY value DESC NULLS LAST)``.
    """
    ranks = dense_ids(df.select(value), [value], rank_col, descending=True)
    return df.join(ranks.withColumnRenamed(value, "_value"), F.col(value).eqNullSafe(F.col("_value"))).select(
        *df.columns, rank_col)


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, value: str, order: Sequence[str], out: str,
                  out_type: str = "decimal(20,2)") -> DataFrame:
    """Add ``out`` = sum of ``value`` over every row whose ``order`` key sorts at or before
    this row's (ascending, NULLs first); rows with equal keys share the value.

    NULL values are skipped; ``out`` is NULL while no value so far is non-NULL.

    The rows themselves are split into ranges of about ``ROWS_PER_RANGE``, so the memory of a task
    doesn't grow with the table.  Rows with equal keys may lie in several ranges: those in
    the earlier ones also get what the later ones add to that key.
    """
    rows = _saved(df, "running-rows")
    ranges = 1 + rows.count() // ROWS_PER_RANGE
    spread = rows.withColumn("_spread", F.monotonically_increasing_id())
    keys = [_sort_expr(c, False) for c in order]
    ranged = _saved(spread.repartitionByRange(ranges, *keys, "_spread").sortWithinPartitions(*keys).drop("_spread")
                    .withColumns({_PART: F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "running-ranges")
    key = F.struct(*order)
    # The lower 33 bits of such an id count the rows of a partition.
    first = ranged.where(F.col("_row") % (1 << 33) == 0).select(_PART, key.alias("_first"))
    # One row per range from here on.
    sums = ranged.join(F.broadcast(first), _PART).groupBy(_PART, "_first").agg(
        F.sum(value).alias("_total"), F.sum(F.when(key.eqNullSafe(F.col("_first")), F.col(value))).alias("_head"))
    by_range, same_first = Window.orderBy(_PART), Window.partitionBy("_first").orderBy(_PART)
    sums = sums.withColumn("_rest", F.sum("_head").over(same_first.rowsBetween(0, Window.unboundedFollowing)))
    around = sums.select(_PART, F.sum("_total").over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
                         F.lead("_first").over(by_range).alias("_next"), F.lead("_rest").over(by_range).alias("_more"))
    inside = Window.partitionBy(_PART).orderBy(*keys)
    local = ranged.repartition(ranges, _PART).withColumn("_local", F.sum(value).over(inside))
    parts = [F.col("_local"), F.col("_offset"), F.when(key.eqNullSafe(F.col("_next")), F.col("_more"))]
    total = F.when(F.coalesce(*parts).isNotNull(), sum(F.coalesce(p, F.lit(0)) for p in parts))
    return local.join(F.broadcast(around), _PART).select(*df.columns, total.cast(out_type).alias(out))
