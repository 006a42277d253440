"""Contiguous shards of equal size in bytes, from global prefix sums.

Rows lie in partitions that follow each other in a given order.  Each partition's total is
summed first; the totals of earlier partitions plus the running sum inside a partition give
every row its byte offset in the whole table.  Cutting those offsets at equal targets gives
contiguous shards whose sizes differ by about one row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored

ROW_BYTES = 16


def text_bytes(text: str = "text", row_bytes: int = ROW_BYTES) -> Column:
    """UTF-8 bytes of a text, null counting as none, plus a fixed cost per row."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + row_bytes).cast("bigint")


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` range-partitioned by ``order`` and stored, with each row's partition as ``part``."""
    ranged = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    return stored(ranged, "ordered")


def in_read_order(docs: DataFrame) -> DataFrame:
    """``docs`` with its place in the files it is read from: ``__part`` (file) and ``__row``.

    Files sort by the number in their name, which is the order in which Spark wrote them.  Rows that don't come from
    files are ordered by all their columns.
    """
    try:
        path = F.col("_metadata.file_path")
        number = F.lpad(F.regexp_extract(path, r"part-(\d+)[^/]*$", 1), 12, "0")
        return docs.select("*", F.concat(number, path).alias("__part"), F.col("_metadata.row_index").alias("__row"))
    except AnalysisException:
        ordered = in_order(docs.withColumn("__row", F.struct(*docs.columns)), "__row")
        return ordered.withColumnRenamed("part", "__part")


def cut_shards(rows: DataFrame, shards: int, size: str, part: str, *order: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``position`` (gapless from 0 in the whole table).

    ``part`` numbers or names the partitions in their order, and ``order`` sorts the rows of
    one.  A row belongs to the shard in which its middle byte lies, so a row longer than a
    shard leaves its neighbours empty.  Sizes must not be negative; rows that are equal in
    ``order`` take neighbouring places in any order.
    """
    totals = rows.groupBy(part).agg(F.sum(size).alias("__bytes"), F.count("*").alias("__rows"))
    # One row per partition, so one task holds them.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part, F.coalesce(F.sum("__bytes").over(earlier), F.lit(0)).alias("__bytes_before"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_before"),
        F.sum("__bytes").over(Window.partitionBy()).alias("__total"))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("__bytes_before") + F.sum(size).over(inside)
    middle = (2 * end - F.col(size)).cast("decimal(38,0)")
    shard = F.floor(middle * shards / F.greatest(F.lit(1), 2 * F.col("__total")))
    return (rows.join(F.broadcast(offsets), part)
            .withColumn("shard", F.greatest(F.lit(0), F.least(F.lit(shards - 1), shard)).cast("int"))
            .withColumn("position", F.col("__rows_before") + F.count("*").over(inside) - 1)
            .drop("__bytes_before", "__rows_before", "__total"))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, a row's place in its shard, gapless from 0."""
    starts = sharded.groupBy("shard").agg(F.min("position").alias("__start"))
    return sharded.join(F.broadcast(starts), "shard").withColumn("slot", F.col("position") - F.col("__start")).drop("__start")
