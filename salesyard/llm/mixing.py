"""Interleaving sources by target weights with Pfair scheduling.

Each source's documents are cut into blocks.  One period of the mix has as many slots as
the weights add up to, and a source gets its weight in slots.  Its n-th block is released,
and due, when its ideal share reaches n - 1 and n blocks.  Filling each slot with the
released block that is due first keeps every source less than one block from its ideal
share at every slot.

A source that runs out leaves the mix; the others share the later periods by their weights.
Only the periods' patterns are computed slot by slot.  Their number depends on the number of
sources alone, and every document finds its place by arithmetic and one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored

BLOCK_ROWS = 16
PERIOD_SLOTS = 100
# Rows of a source that are numbered together.
RANGE_ROWS = 4096
# Tables with a row per source or slot are broadcast up to this many rows, about 50 MB.
BROADCAST_ROWS = 500_000


def source_weights(docs: DataFrame, source: str = "source", power: float = 0.5,
                   slots: int = PERIOD_SLOTS) -> DataFrame:
    """``source``, ``weight``: slots per period in proportion to each source's rows to the ``power``.

    A power of 1 keeps the corpus's own shares, 0 makes all sources equal.  Each source gets at
    least one slot.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("rows"))
    share = F.pow("rows", F.lit(power)) / F.sum(F.pow("rows", F.lit(power))).over(Window.partitionBy())
    return sizes.select("source", F.greatest(F.lit(1), F.round(share * slots)).cast("int").alias("weight"))


def _period_order(sources: Column) -> Column:
    """The slots of one period: which source has each, and which of its blocks in the period it is.

    ``sources`` is array<struct<source, weight, blocks>>; ``blocks`` is a source's share of
    this period.
    """
    slots = F.aggregate(sources, F.lit(0), lambda n, s: n + s["blocks"])

    def fill(state: Column, slot: Column) -> Column:
        def due(s: Column, i: Column) -> Column:
            taken = F.get(state["taken"], i)
            released = F.floor(taken * slots / s["blocks"]) <= slot
            return F.when((taken < s["blocks"]) & released,
                          F.struct(F.ceil((taken + 1) * slots / s["blocks"]).alias("due"), i.alias("i")))

        pick = F.array_min(F.filter(F.transform(sources, due), lambda c: c.isNotNull()))["i"]
        return F.struct(
            F.transform(state["taken"], lambda n, i: F.when(i == pick, n + 1).otherwise(n)).alias("taken"),
            F.concat(state["order"], F.array(F.struct(
                F.get(sources, pick)["source"].alias("source"), F.get(state["taken"], pick).alias("nth"),
                slot.alias("slot")))).alias("order"))

    start = F.struct(F.transform(sources, lambda s: F.lit(0)).alias("taken"),
                     F.array().cast("array<struct<source:string,nth:int,slot:int>>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), slots - 1), start, fill, lambda state: state["order"])


def period_patterns(blocks: DataFrame) -> DataFrame:
    """Where each block of each source goes, from ``blocks``: ``source``, ``weight``, ``blocks``.

    Returns ``source``, ``nth`` (block within its period), ``first_period`` and
    ``end_period`` (exclusive) of the periods that share the pattern, ``period_slots``,
    ``before`` (slots before ``first_period``) and ``slot``.
    """
    one_row = blocks.agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("sources"))
    full = lambda s: F.floor(s["blocks"] / s["weight"]).cast("bigint")
    # The mix changes where a source has no full period left, and after its last, shorter one.
    cuts = F.array_sort(F.array_distinct(F.flatten(F.concat(
        F.array(F.array(F.lit(0).cast("bigint"))),
        F.transform("sources", lambda s: F.array(full(s), full(s) + 1))))))
    spans = one_row.withColumn("cuts", cuts).select(
        "sources", F.explode(F.arrays_zip(F.slice("cuts", 1, F.size("cuts") - 1).alias("first_period"),
                                          F.slice("cuts", 2, F.size("cuts")).alias("end_period"))).alias("span"))
    share = lambda s: F.greatest(F.lit(0), F.least(
        s["weight"].cast("bigint"), s["blocks"] - F.col("span.first_period") * s["weight"])).cast("int")
    present = F.filter(F.transform("sources", lambda s: F.struct(s["source"].alias("source"),
                                                                 share(s).alias("blocks"))),
                       lambda s: s["blocks"] > 0)
    periods = (spans.select("span.*", present.alias("present")).where(F.size("present") > 0)
               .withColumn("order", _period_order(F.col("present")))
               .withColumn("period_slots", F.size("order").cast("bigint")))
    length = (F.col("end_period") - F.col("first_period")) * F.col("period_slots")
    earlier = Window.orderBy("first_period").rowsBetween(Window.unboundedPreceding, -1)
    return (periods.withColumn("before", F.coalesce(F.sum(length).over(earlier), F.lit(0)))
            .select("first_period", "end_period", "period_slots", "before", F.explode("order").alias("o"))
            .select("o.*", "first_period", "end_period", "period_slots", "before"))


def _small(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast if it is as small as expected."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", key: str = "doc_id",
                block_rows: int = BLOCK_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``mix_block`` (slot in the whole mix) and ``mix_offset`` (place in the block); order by both.

    Every row is placed exactly once.  Within a source, rows follow a fixed shuffle of their
    keys; equal keys come in any order.  A null source is a source of its own.  Sources
    absent from ``weights`` (``source``, ``weight``) get weight 1; weights below 1 count as 1.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("null"))
    given = weights.groupBy(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
                            .alias("__source")).agg(F.max("weight").alias("weight"))
    kept = [c for c in docs.columns if c not in ("mix_block", "mix_offset")]
    hashed = F.xxhash64(F.col(f"`{key}`"))
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], name.alias("__source"), hashed.alias("__shuffle"))
    ranges = stored(rows.groupBy("__source").agg(F.ceil(F.count("*") / range_rows).alias("__ranges")), "sources")
    rows = (rows.join(_small(ranges), "__source")
            .withColumn("__range", F.pmod(F.shiftright("__shuffle", 20), "__ranges")).drop("__ranges"))
    sizes = rows.groupBy("__source", "__range").agg(F.count("*").alias("rows"))
    sizes = stored(sizes, "source-ranges")
    earlier = Window.partitionBy("__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (sizes.groupBy("__source").agg(F.ceil(F.sum("rows") / block_rows).cast("bigint").alias("blocks"))
              .join(given, "__source", "left")
              .select(F.col("__source").alias("source"),
                      F.greatest(F.lit(1), F.coalesce("weight", F.lit(1))).cast("int").alias("weight"), "blocks"))
    patterns = stored(period_patterns(blocks).withColumnRenamed("source", "__source"), "mix-patterns")
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(
        blocks.select(F.col("source").alias("__source"), F.col("weight").cast("bigint").alias("__weight")), "__source")
    inside = Window.partitionBy("__source", "__range").orderBy("__shuffle", F.col(f"`{key}`"))
    row = F.col("__offset") + F.row_number().over(inside) - 1
    numbered = (rows.join(offsets.drop("rows"), ["__source", "__range"])
                .withColumn("__row", row).withColumn("__block", F.floor(F.col("__row") / block_rows))
                .withColumn("nth", (F.col("__block") % F.col("__weight")).cast("int"))
                .withColumn("__period", F.floor(F.col("__block") / F.col("__weight"))))
    in_span = (F.col("__period") >= F.col("first_period")) & (F.col("__period") < F.col("end_period"))
    slot = F.col("before") + (F.col("__period") - F.col("first_period")) * F.col("period_slots") + F.col("slot")
    return (numbered.join(_small(patterns), ["__source", "nth"]).where(in_span)
            .select(*[F.col(f"`{c}`") for c in kept], slot.alias("mix_block"),
                    (F.col("__row") % block_rows).cast("int").alias("mix_offset")))
