"""Reading the staging change feed: pending changes and replays to a point in time.

The feed is an append-only log: every landed row is a change, batches are landing days
(``batch_id`` as yyyymmdd) and ``change_seq`` orders all changes.  Reading it never
consumes it; consumers store the offset they reached (see ``VersionedTable``).  Because
the merge picks the latest image per key by ``change_seq``, the sales table as of any
batch or instant is the merge of the changes landed up to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .merge import merge_changes, visible


def pending_changes(feed: DataFrame, since_batch: int | None) -> DataFrame:
    """Every landed change after the consumed offset ``since_batch`` (all if None)."""
    if since_batch is None:
        return feed
    return feed.where(F.col("batch_id") > F.lit(since_batch))


def changes_up_to_batch(feed: DataFrame, batch: int) -> DataFrame:
    return feed.where(F.col("batch_id") <= F.lit(batch))


def changes_up_to_instant(feed: DataFrame, instant: datetime) -> DataFrame:
    """Changes landed at or before ``instant`` (an aware datetime, or naive UTC)."""
    return feed.where(F.col("landed_at") <= F.lit(instant))


def sales_as_of_batch(sales: DataFrame, feed: DataFrame, batch: int) -> DataFrame:
    """The sales table right after batch ``batch`` of the feed was merged."""
    return visible(merge_changes(sales, changes_up_to_batch(feed, batch)).table)


def sales_as_of_instant(sales: DataFrame, feed: DataFrame, instant: datetime) -> DataFrame:
    """The sales table at ``instant``: every change counts from its landing time."""
    return visible(merge_changes(sales, changes_up_to_instant(feed, instant)).table)
