"""Upserting a change feed of full row images into the sales table.

Rules:

* Copies of one change (equal change sequence) count once.
* For each non-NULL ``sale_id`` the image with the highest change sequence wins, so the
  order in which changes arrive never matters.
* Every target row with that ``sale_id`` takes the image's values, NULLs included, and
  ``date_id`` is re-derived from the new ``sale_date``.  Repeats in the target are all
  updated; nothing is deleted.
* An image whose ``sale_id`` is not in the target is inserted once.
* Each change with a NULL ``sale_id`` cannot match anything and is inserted once.

The sequence may be of any type that sorts, such as a struct of file and line.

The table keeps the sequence of the change applied to each row in ``_applied_seq``.
A change at or below that sequence is ignored, so a batch that is replayed or landed
twice after newer changes never rolls a row back, and a NULL-key change already inserted
is not inserted again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from ..functions.calendar import date_key
from ..sources.tables import SALES_COLUMNS

KEY = "sale_id"
SEQ = "change_seq"
APPLIED = "_applied_seq"
# Columns a sale image carries; date_id is derived from sale_date.
IMAGE_VALUES = ["customer_id", "product_id", "branch_id", "quantity", "sale_date", "total_amount"]
CHANGE_COLUMNS = [KEY, SEQ, *IMAGE_VALUES]
# A feed of at most so many changes is sent to every task that reads the table.
SMALL_FEED = 100_000
# So many times more sale ids are, since an id alone takes little memory.
IDS_PER_CHANGE = 40


@dataclass
class MergeResult:
    """The merged table and the rows the merge replaced and added."""

    table: DataFrame
    removed: DataFrame
    added: DataFrame


def with_applied(target: DataFrame, seq_type: DataType = LongType()) -> DataFrame:
    """The target with an ``_applied_seq`` column (NULL for rows no change has touched)."""
    if APPLIED in target.columns:
        return target.select(*SALES_COLUMNS, APPLIED)
    return target.select(*SALES_COLUMNS, F.lit(None).cast(seq_type).alias(APPLIED))


def latest_images(changes: DataFrame, values: Sequence[str] = IMAGE_VALUES) -> DataFrame:
    """Per non-NULL key, the image with the highest change sequence.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key before the
    shuffle, so a key changed many times costs one row per task.  One per column, rather
    than one of a struct, lets Spark aggregate by hash.
    """
    return (changes.where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.max(SEQ).alias(SEQ), *[F.max_by(v, SEQ).alias(v) for v in values]))


def keyless_changes(changes: DataFrame, values: Sequence[str] = IMAGE_VALUES) -> DataFrame:
    """Changes with a NULL key, one per change sequence."""
    return changes.where(F.col(KEY).isNull()).select(KEY, SEQ, *values).dropDuplicates([SEQ])


def _as_rows(images: DataFrame, *more: str) -> DataFrame:
    """Images shaped as table rows, with ``date_id`` derived and the change applied."""
    return images.select(
        KEY, "customer_id", "product_id", "branch_id", date_key("sale_date").alias("date_id"),
        "sale_date", "quantity", "total_amount", F.col(SEQ).alias(APPLIED), *more)


def looked_up(sales: DataFrame, few: bool) -> DataFrame:
    """``sales``, one row per key, as the side of a join that tasks hold in memory while the other one streams past.

    Few rows are broadcast, so the other side isn't shuffled.  Otherwise both are shuffled, and a task
    holds its own part.  Sorting both sides instead would take memory for every row of the table.
    """
    return F.broadcast(sales) if few else sales.hint("shuffle_hash")


def of_sales(rows: DataFrame, sales: DataFrame) -> DataFrame:
    """The ``rows`` whose ``sale_id`` is in ``sales``.  Unless those are very many, ``rows`` aren't shuffled."""
    few = sales.count() <= IDS_PER_CHANGE * SMALL_FEED
    return rows.join(looked_up(sales.where(F.col(KEY).isNotNull()).select(KEY).distinct(), few), KEY, "left_semi")


def merge_changes(target: DataFrame, changes: DataFrame, few: bool | None = None) -> MergeResult:
    """Upsert ``changes`` (staging rows) into ``target`` (sales rows); see module rules.

    The table meets the latest images twice, both times as the probe side: a left join
    updates the rows whose key has an image, and a semi join finds which image keys the
    table already holds, so the remaining images are inserted.  When the changes are ``few``
    (counted if not given) the table is never shuffled; otherwise both joins shuffle on ``sale_id``.
    """
    if few is None:
        few = changes.count() <= SMALL_FEED
    current = with_applied(target, changes.schema[SEQ].dataType)
    images = latest_images(changes)
    new = images.select(F.col(KEY).alias("_new_key"),
                        *[F.col(c).alias(f"_new_{c}") for c in [SEQ, *IMAGE_VALUES]])
    joined = current.join(looked_up(new, few), current[KEY] == new["_new_key"], "left")
    applies = F.col("_new_key").isNotNull() & (
        F.col(APPLIED).isNull() | (F.col("_new_change_seq") > F.col(APPLIED)))
    joined = joined.withColumn("_applies", applies)

    def pick(column: str):
        return F.when(F.col("_applies"), F.col(f"_new_{column}")).otherwise(F.col(column)).alias(column)

    updated = joined.select(
        KEY, pick("customer_id"), pick("product_id"), pick("branch_id"),
        F.when(F.col("_applies"), date_key("_new_sale_date")).otherwise(F.col("date_id")).alias("date_id"),
        pick("sale_date"), pick("quantity"), pick("total_amount"),
        F.when(F.col("_applies"), F.col("_new_change_seq")).otherwise(F.col(APPLIED)).alias(APPLIED),
        "_applies")

    held = current.select(KEY).join(looked_up(images.select(KEY), few), KEY, "left_semi").distinct()
    inserted = _as_rows(images.join(looked_up(held, few), KEY, "left_anti"))
    seen_keyless = current.where(F.col(KEY).isNull() & F.col(APPLIED).isNotNull()).select(F.col(APPLIED).alias(SEQ))
    inserted_keyless = _as_rows(keyless_changes(changes).join(seen_keyless, SEQ, "left_anti"))

    columns = [*SALES_COLUMNS, APPLIED]
    new_rows = inserted.select(*columns).unionByName(inserted_keyless.select(*columns))
    table = updated.select(*columns).unionByName(new_rows)
    removed = joined.where(F.col("_applies")).select(*columns)
    added = updated.where(F.col("_applies")).select(*columns).unionByName(new_rows)
    return MergeResult(table, removed, added)


def merged_images(target: DataFrame, changes: DataFrame, by: str | None = None) -> DataFrame:
    """The rows that take the place of all rows of their sale when ``changes`` are merged.

    With ``by``, each of its values is merged in turn, in ascending order.  Reads only keys and
    applied sequences of ``target``, once for all of them.  An image is written as often as the target
    has rows of its sale, once for a new sale, and not at all if a later change of the sale came before.
    """
    batch = [by] if by else []
    current = with_applied(target, changes.schema[SEQ].dataType)
    keyed = changes.where(F.col(KEY).isNotNull())
    images = keyed.groupBy(KEY, *batch).agg(F.max(SEQ).alias(SEQ), *[F.max_by(v, SEQ).alias(v) for v in IMAGE_VALUES])
    held = (of_sales(current, changes).groupBy(KEY)
            .agg(F.count("*").alias("_rows"), F.max(APPLIED).alias("_applied")))
    newest = F.col("_applied")
    if by:
        # A sale has one row per batch at most.
        before = Window.partitionBy(KEY).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        newest = F.greatest(newest, F.max(SEQ).over(before))
    steps = (images.join(held, KEY, "left").withColumn("_newest", newest)
             .where(F.col("_newest").isNull() | (F.col(SEQ) > F.col("_newest")))
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_rows", F.lit(1))))))
    keyless = (changes.where(F.col(KEY).isNull()).groupBy(SEQ)
               .agg(*[F.min(b).alias(b) for b in batch], *[F.first(c).alias(c) for c in (KEY, *IMAGE_VALUES)]))
    known = current.where(F.col(KEY).isNull() & F.col(APPLIED).isNotNull()).select(F.col(APPLIED).alias(SEQ))
    columns = [KEY, SEQ, *batch, *IMAGE_VALUES]
    return _as_rows(steps.select(*columns).unionByName(keyless.join(known, SEQ, "left_anti").select(*columns)), *batch)


def visible(table: DataFrame) -> DataFrame:
    """The sales columns of a merged table, without merge bookkeeping."""
    return table.select(*SALES_COLUMNS)
