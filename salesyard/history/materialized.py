"""A stored aggregate kept equal to a recompute as its base table changes.

The aggregate stores signed rows per group: a money total, a count of rows and a count of
non-NULL amounts.  Each refresh appends what one merge removed (negative) and added
(positive), so it writes in proportion to the change.  A read sums them up: a group whose
rows come to 0 has no row, and one whose amounts are all NULL shows a NULL total, as a
recompute would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import MONEY_TOTAL
from .merge import APPLIED, KEY, SEQ, SMALL_FEED, looked_up, with_applied
from .table import VersionedTable

ROWS = "_rows"
AMOUNTS = "_amounts"


def aggregate_state(rows: DataFrame, keys: Sequence[str], value: str, out: str, sign: int = 1) -> DataFrame:
    """Per group: signed total of ``value`` and signed row and non-NULL counts."""
    s = F.lit(sign)
    return rows.groupBy(*keys).agg(
        (F.coalesce(F.sum(value), F.lit(0)) * s).cast(MONEY_TOTAL).alias(out),
        (F.count(F.lit(1)) * s).cast("bigint").alias(ROWS),
        (F.count(value) * s).cast("bigint").alias(AMOUNTS))


def merge_deltas(target: DataFrame, feed: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """What merging each batch of ``feed`` in turn changes in the aggregate: signed rows per ``batch_id``.

    Equals refreshing batch by batch, but reads ``target`` once for all of them: each change
    replaces the sale's previous image or, the first time, its rows in ``target``.
    """
    columns = [*keys, value]
    current = with_applied(target)
    # One aggregate per column, rather than one of a struct, lets Spark aggregate by hash.
    latest = feed.where(F.col(KEY).isNotNull()).groupBy(KEY, "batch_id").agg(
        F.max(SEQ).alias(SEQ), *[F.max_by(c, SEQ).alias(c) for c in columns])
    images = latest.select(KEY, "batch_id", F.struct(SEQ, *columns).alias("image"))
    few = feed.count() <= SMALL_FEED
    changed = current.join(looked_up(images.select(KEY).distinct(), few), KEY, "left_semi")
    copies = changed.groupBy(KEY).agg(F.count("*").alias("copies"), F.max(APPLIED).alias("applied"))
    before = Window.partitionBy(KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = (images.join(looked_up(copies, few), KEY, "left")
             .where(F.col("applied").isNull() | (F.col(f"image.{SEQ}") > F.col("applied")))
             .withColumn("earlier", F.max("image").over(before))
             .where(F.col("earlier").isNull() | (F.col(f"image.{SEQ}") > F.col(f"earlier.{SEQ}")))
             .withColumn("times", F.coalesce("copies", F.lit(1))))
    fresh = feed.where(F.col(KEY).isNull()).groupBy(SEQ).agg(F.min("batch_id").alias("batch_id"),
                                                             *[F.first(c).alias(c) for c in columns])
    known = current.where(F.col(KEY).isNull() & F.col(APPLIED).isNotNull()).select(F.col(APPLIED).alias(SEQ))
    events = [
        steps.select("batch_id", "times", *[F.col(f"image.{c}").alias(c) for c in columns]),
        steps.where("earlier is not null").select(
            "batch_id", (-F.col("times")).alias("times"), *[F.col(f"earlier.{c}").alias(c) for c in columns]),
        changed.join(looked_up(steps.where("earlier is null").select(KEY, "batch_id"), few), KEY).select(
            "batch_id", F.lit(-1).cast("bigint").alias("times"), *columns),
        fresh.join(known, SEQ, "left_anti").select("batch_id", F.lit(1).cast("bigint").alias("times"), *columns),
    ]
    rows = events[0]
    for more in events[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("batch_id", *keys).agg(
        F.coalesce(F.sum(F.col(value) * F.col("times")), F.lit(0)).cast(MONEY_TOTAL).alias(out),
        F.sum("times").alias(ROWS),
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("times"))), F.lit(0)).alias(AMOUNTS))


def present(state: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """The aggregate as readers see it: NULL total where every amount was NULL."""
    return state.select(*keys, F.when(F.col(AMOUNTS) > 0, F.col(out)).cast(MONEY_TOTAL).alias(out))


class MaterializedAggregate:
    """A money total per group, stored as a versioned table and refreshed by deltas."""

    def __init__(self, table: VersionedTable, keys: Sequence[str], value: str, out: str):
        self.table, self.keys, self.value, self.out = table, list(keys), value, out

    @classmethod
    def create(cls, spark, path: str, base: DataFrame, keys: Sequence[str], value: str,
               out: str) -> "MaterializedAggregate":
        state = aggregate_state(base, keys, value, out)
        return cls(VersionedTable.create(spark, path, state, "materialize"), keys, value, out)

    def refresh(self, removed: DataFrame, added: DataFrame, batch_key: str | None = None) -> int:
        """Apply one merge; a merge whose ``batch_key`` was applied before changes nothing."""
        if batch_key is not None and self.table.has_batch(batch_key):
            return self.table.version()
        delta = (aggregate_state(removed, self.keys, self.value, self.out, -1)
                 .unionByName(aggregate_state(added, self.keys, self.value, self.out, 1)))
        return self.table.append(delta, "refresh", batch_key=batch_key)

    def refresh_each(self, target: DataFrame, feed: DataFrame) -> list[int]:
        """Refresh after every batch of ``feed`` that is merged into ``target``: one version per batch."""
        deltas = merge_deltas(target, feed, self.keys, self.value, self.out)
        # A batch without an effect still gets its version.
        none = feed.select("batch_id").distinct().select("batch_id", *[
            F.lit(0 if c in (self.out, ROWS, AMOUNTS) else None).cast(t).alias(c)
            for c, t in deltas.dtypes if c != "batch_id"])
        return self.table.append_each(deltas.unionByName(none), "batch_id", "refresh")

    def read(self, version: int | None = None) -> DataFrame:
        state = self.table.read(version=version).groupBy(*self.keys).agg(
            *[F.sum(c).alias(c) for c in (self.out, ROWS, AMOUNTS)]).where(F.col(ROWS) > 0)
        return present(state, self.keys, self.out)

    def recompute(self, base: DataFrame) -> DataFrame:
        """What the aggregate must equal for ``base``."""
        return present(aggregate_state(base, self.keys, self.value, self.out), self.keys, self.out)
