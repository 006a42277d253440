"""Upserts, versioned tables, time travel, clones and materialized aggregates on small
rows built here."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesyard.history import materialized, merge, table
from salesyard.history.feed import pending_changes, sales_as_of_batch
from salesyard.history.materialized import MaterializedAggregate, merge_deltas
from salesyard.history.merge import merge_changes, visible
from salesyard.history.table import VersionedTable

from .oracle import as_bag

SALES = ("sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, date_id bigint, "
         "sale_date date, quantity bigint, total_amount decimal(10,2)")
STAGING = ("change_seq bigint, batch_id bigint, landed_at timestamp, sale_id bigint, customer_id bigint, "
           "product_id bigint, branch_id bigint, quantity bigint, sale_date date, total_amount decimal(10,2)")
D = dt.date
UTC = dt.timezone.utc


def sales_rows(spark):
    return spark.createDataFrame([
        (1, 10, 100, 1, 20240101, D(2024, 1, 1), 1, Decimal("10.00")),
        (1, 10, 100, 1, 20240101, D(2024, 1, 1), 1, Decimal("10.00")),   # reloaded repeat
        (2, 11, 101, 2, 20240102, D(2024, 1, 2), 2, Decimal("20.00")),
        (3, 12, 102, None, 20240103, D(2024, 1, 3), 3, None),
    ], SALES)


def change(seq, batch, sale_id, amount, customer=10, day=5):
    landed = dt.datetime(2025, 10, batch % 100, 12, tzinfo=UTC)
    value = None if amount is None else Decimal(amount)
    return (seq, batch, landed, sale_id, customer, 100, 1, 1, D(2025, 10, day), value)


def feed(spark, rows):
    return spark.createDataFrame(rows, STAGING)


def bag(df):
    return as_bag(tuple(r) for r in visible(df).collect())


def test_merge_updates_inserts_and_overwrites_with_null(spark):
    changes = feed(spark, [
        change(1, 20251001, 1, "15.00"),
        change(2, 20251002, 1, None, customer=None),      # later change: NULLs overwrite
        change(3, 20251002, 4, "40.00"),                 # new sale
        change(3, 20251002, 4, "40.00"),                 # copy of the same change
        change(4, 20251003, None, "1.00"),               # no key: inserted once
        change(4, 20251003, None, "1.00"),               # copy
        change(5, 20251003, None, "1.00"),               # another change with no key
    ])
    merged = bag(merge_changes(sales_rows(spark), changes).table)
    updated = (1, None, 100, 1, 20251005, D(2025, 10, 5), 1, None)
    assert merged == as_bag([
        updated, updated,
        (2, 11, 101, 2, 20240102, D(2024, 1, 2), 2, Decimal("20.00")),
        (3, 12, 102, None, 20240103, D(2024, 1, 3), 3, None),
        (4, 10, 100, 1, 20251005, D(2025, 10, 5), 1, Decimal("40.00")),
        (None, 10, 100, 1, 20251005, D(2025, 10, 5), 1, Decimal("1.00")),
        (None, 10, 100, 1, 20251005, D(2025, 10, 5), 1, Decimal("1.00")),
    ])


def test_merge_is_idempotent_and_ignores_stale_replays(spark):
    first = feed(spark, [change(1, 20251001, 2, "21.00"), change(2, 20251001, None, "3.00")])
    later = feed(spark, [change(7, 20251004, 2, "22.00")])
    once = merge_changes(sales_rows(spark), first.unionByName(later)).table
    twice = merge_changes(once, first.unionByName(later)).table
    assert bag(once) == bag(twice)
    # The first batch landing again after the later change changes nothing.
    stepwise = merge_changes(merge_changes(sales_rows(spark), first).table, later).table
    replayed = merge_changes(stepwise, first).table
    assert bag(replayed) == bag(once)


def test_merge_reports_replaced_and_added_rows(spark):
    result = merge_changes(sales_rows(spark), feed(spark, [change(1, 20251001, 1, "11.00"),
                                                           change(2, 20251001, 9, "9.00")]))
    assert result.removed.count() == 2
    assert sorted(r["sale_id"] for r in result.added.collect()) == [1, 1, 9]


def test_large_feed_merges_alike_without_sorting_the_table(spark, monkeypatch):
    changes = feed(spark, [change(1, 20251001, 1, "11.00"), change(2, 20251002, 9, "9.00"), change(3, 20251002, 1, None),
                           change(4, 20251002, None, "1.00")])
    few = bag(merge_changes(sales_rows(spark), changes).table)
    monkeypatch.setattr(merge, "SMALL_FEED", 0)
    merged = merge_changes(sales_rows(spark), changes.where("sale_id IS NOT NULL")).table
    joins = merged._jdf.queryExecution().executedPlan().toString()
    assert joins.count("ShuffledHashJoin") >= 3
    assert bag(merge_changes(sales_rows(spark), changes).table) == few


def test_merges_of_large_feeds_end_earlier_rows(spark, scratch, monkeypatch):
    changes = feed(spark, [change(1, 20251001, 1, "11.00"), change(2, 20251002, 9, "9.00"), change(3, 20251002, None, "1.00")])
    later = feed(spark, [change(7, 20251004, 1, "12.00"), change(3, 20251002, None, "1.00"), change(1, 20251001, 9, "0.00")])
    expected = bag(merge_changes(merge_changes(sales_rows(spark), changes).table, later).table)
    for limit in (100_000, 0):
        monkeypatch.setattr(merge, "SMALL_FEED", limit)
        monkeypatch.setattr(table, "SMALL_FEED", limit)
        sales = VersionedTable.create(spark, f"{scratch}/{limit}", sales_rows(spark))
        sales.merge(changes)
        sales.merge(later)
        assert bag(sales.read()) == expected
    joins = sales.read()._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in joins and "SortMergeJoin" not in joins


def test_lifetimes_of_some_sales_leave_out_all_others(spark, scratch, monkeypatch):
    changes = feed(spark, [change(1, 20251001, 1, "11.00"), change(2, 20251002, 9, "9.00"), change(3, 20251002, None, "1.00")])
    sales = VersionedTable.create(spark, os.path.join(scratch, "sales"), sales_rows(spark))
    sales.merge(changes)
    rows = sales.lifetimes().where("sale_id IN (1, 9) OR sale_id IS NULL")
    wanted = changes.where("sale_id = 1").unionByName(changes.where("sale_id = 9"))
    for limit in (100_000, 0):
        monkeypatch.setattr(merge, "SMALL_FEED", limit)
        assert bag(sales.lifetimes(sales=wanted)) == bag(rows)


def test_pending_changes_do_not_consume(spark):
    changes = feed(spark, [change(1, 20251001, 1, "1.00"), change(2, 20251002, 1, "2.00"),
                           change(2, 20251002, 1, "2.00")])
    assert pending_changes(changes, 20251001).count() == 2
    assert pending_changes(changes, 20251001).count() == 2
    assert bag(sales_as_of_batch(sales_rows(spark), changes, 20251001))[0][7] == Decimal("1.00")


def test_versioned_table_delete_restore_and_time_travel(spark, scratch):
    table = VersionedTable.create(spark, os.path.join(scratch, "sales"), sales_rows(spark))
    before = table.version()
    stamp = table.latest().committed_at
    table.delete_where(F.col("branch_id") == 1)
    assert table.read().where("sale_id = 1").count() == 0
    assert table.read().where("sale_id = 3").count() == 1          # NULL predicate keeps the row
    table.restore_rows(before, F.col("sale_id") == 1)
    assert bag(table.read()) == bag(sales_rows(spark))
    assert table.read(version=2).where("sale_id = 1").count() == 0
    assert bag(table.read(as_of=stamp)) == bag(sales_rows(spark))
    assert [c.operation for c in table.history()] == ["create", "delete", "restore"]


def test_clone_writes_stay_apart(spark, scratch):
    source = VersionedTable.create(spark, os.path.join(scratch, "source"), sales_rows(spark))
    clone = source.clone(os.path.join(scratch, "clone"))
    extra = spark.createDataFrame([(99, 1, 101, 1, 20260715, D(2026, 7, 15), 1, Decimal("60000.00"))], SALES)
    clone.append(extra)
    source.delete_where(F.col("sale_id") == 2)
    assert clone.read().count() == 5 and clone.read().where("sale_id = 2").count() == 1
    assert source.read().count() == 3 and source.read().where("sale_id = 99").count() == 0
    with pytest.raises(ValueError):
        source.clone(os.path.join(scratch, "clone"))


def test_materialized_refresh_equals_recompute(spark, scratch):
    base = sales_rows(spark)
    agg = MaterializedAggregate.create(spark, os.path.join(scratch, "agg"), base, ["branch_id"],
                                       "total_amount", "total_revenue")
    current = base
    batches = [
        [change(1, 20251001, 2, None)],        # sale 2 moves to branch 1 unpriced; branch 2 empties
        [change(2, 20251002, 3, "5.00")],      # the NULL-branch group loses its last row
        [change(3, 20251003, 7, "7.00"), change(4, 20251003, None, None)],
    ]
    for rows in batches:
        result = merge_changes(current, feed(spark, rows))
        agg.refresh(result.removed, result.added)
        current = result.table
        assert as_bag(agg.read().collect()) == as_bag(agg.recompute(current).collect())
    totals = {r["branch_id"]: r["total_revenue"] for r in agg.read().collect()}
    assert totals == {1: Decimal("32.00")}


def test_each_batch_refreshes_the_aggregate_to_a_recompute(spark, scratch):
    changes = feed(spark, [
        change(1, 20251001, 1, "15.00"), change(2, 20251001, 8, "8.00"), change(3, 20251001, None, "1.00"),
        change(6, 20251002, 8, None), change(7, 20251002, 2, "2.00"), change(7, 20251002, 2, "2.00"),
        change(5, 20251003, 8, "99.00"),                  # landed late: an older image changes nothing
        change(9, 20251004, 3, "3.00"), change(10, 20251004, 8, "4.00"), change(3, 20251004, None, "1.00"),
    ])
    table = VersionedTable.create(spark, os.path.join(scratch, "sales"), sales_rows(spark))
    before = table.read()
    agg = MaterializedAggregate.create(spark, os.path.join(scratch, "agg"), before, ["branch_id"],
                                       "total_amount", "total_revenue")
    assert table.merge_each(changes) == agg.refresh_each(before, changes) == [20251001, 20251002, 20251003, 20251004]
    for version in range(1, 6):
        stored, merged = agg.read(version), table.read(version)
        assert as_bag(stored.collect()) == as_bag(agg.recompute(merged).collect())
    assert bag(table.read(4)) == bag(sales_as_of_batch(sales_rows(spark), changes, 20251003))


def test_large_feeds_refresh_the_aggregate_alike_without_sorting_to_aggregate(spark, monkeypatch):
    changes = feed(spark, [change(1, 20251001, 1, "11.00"), change(2, 20251002, 1, "12.00"), change(3, 20251002, 9, "9.00"),
                           change(4, 20251002, None, "1.00"), change(4, 20251002, None, "1.00")])
    found = []
    for limit in (100_000, 0):
        monkeypatch.setattr(materialized, "SMALL_FEED", limit)
        deltas = merge_deltas(sales_rows(spark), changes, ["branch_id"], "total_amount", "total_revenue")
        assert "SortAggregate" not in deltas._jdf.queryExecution().executedPlan().toString()
        found.append(as_bag(tuple(r) for r in deltas.collect()))
    assert found[0] == found[1]


def test_adopted_files_are_pinned(spark, scratch):
    folder = os.path.join(scratch, "store_sales")
    sales_rows(spark).write.parquet(folder)
    table = VersionedTable.adopt(spark, os.path.join(scratch, "sales"), folder)
    clone = table.clone(os.path.join(scratch, "clone"))
    time.sleep(0.1)
    sales_rows(spark).write.mode("append").parquet(folder)
    assert spark.read.parquet(folder).count() == 8
    assert table.read().count() == clone.read().count() == 4
