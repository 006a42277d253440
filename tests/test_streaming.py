"""The scheduled incremental load on a small landing folder built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salesyard.history.merge import merge_changes, visible
from salesyard.history.table import VersionedTable
from salesyard.streaming.incremental_load import IncrementalLoad, next_midnight_utc, run_daily

from .oracle import as_bag
from .test_history import STAGING, change, sales_rows


def test_restarts_and_replays_end_at_the_one_shot_merge(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table = VersionedTable.create(spark, os.path.join(scratch, "sales"), sales_rows(spark))
    batches = [
        [change(1, 20251001, 1, "11.00"), change(2, 20251001, 5, "5.00")],
        [change(3, 20251002, 1, "12.00"), change(4, 20251002, None, "1.00")],
        [change(1, 20251001, 1, "11.00"), change(2, 20251001, 5, "5.00")],   # first batch landed again
    ]
    schema = spark.createDataFrame([], STAGING).schema
    checkpoint = os.path.join(scratch, "checkpoint")
    for rows in batches:
        spark.createDataFrame(rows, STAGING).write.mode("append").parquet(landing)
        IncrementalLoad(spark, landing, table, checkpoint, schema).run_once()   # a fresh start each day
    versions = table.version()
    IncrementalLoad(spark, landing, table, checkpoint, schema).run_once()       # nothing pending
    assert table.version() == versions
    everything = spark.createDataFrame([r for b in batches for r in b], STAGING)
    expected = visible(merge_changes(sales_rows(spark), everything).table)
    assert as_bag(visible(table.read()).collect()) == as_bag(expected.collect())
    # A batch Spark replays after its commit was written is not applied again.
    load = IncrementalLoad(spark, landing, table, checkpoint, schema)
    committed = [c.batch_key for c in table.history() if c.batch_key]
    batch_id = int(committed[-1].rsplit("#", 1)[1])
    assert not load.apply_batch(spark.createDataFrame(batches[1], STAGING), batch_id)
    assert table.version() == versions


def test_daily_schedule_runs_at_midnight_utc():
    now = dt.datetime(2025, 10, 1, 23, 59, tzinfo=dt.timezone.utc)
    assert next_midnight_utc(now) == dt.datetime(2025, 10, 2, tzinfo=dt.timezone.utc)
    waits, runs = [], []

    class Recorder:
        def run_once(self):
            runs.append(1)

    run_daily(Recorder(), runs=2, clock=lambda: now, sleep=waits.append)
    assert runs == [1, 1] and waits == [60.0, 60.0]


def test_stream_refreshes_a_materialized_aggregate_per_batch(spark, scratch):
    from salesyard.history.materialized import MaterializedAggregate

    landing = os.path.join(scratch, "landing")
    table = VersionedTable.create(spark, os.path.join(scratch, "sales"), sales_rows(spark))
    aggregate = MaterializedAggregate.create(spark, os.path.join(scratch, "agg"), table.read(),
                                             ["branch_id"], "total_amount", "total_revenue")
    refreshed = []

    def refresh(result, key):
        aggregate.refresh(result.removed, result.added, batch_key=key)
        refreshed.append(key)

    schema = spark.createDataFrame([], STAGING).schema
    checkpoint = os.path.join(scratch, "checkpoint")
    for rows in ([change(1, 20251001, 2, "7.00"), change(2, 20251001, 8, "8.00")],
                 [change(3, 20251002, 3, None), change(4, 20251002, None, "1.50")]):
        spark.createDataFrame(rows, STAGING).write.mode("append").parquet(landing)
        IncrementalLoad(spark, landing, table, checkpoint, schema, on_merge=refresh).run_once()
        assert as_bag(aggregate.read().collect()) == as_bag(aggregate.recompute(table.read()).collect())
    assert len(refreshed) == 2


def test_a_stop_between_merge_and_refresh_is_made_good(spark, scratch):
    from salesyard.history.materialized import MaterializedAggregate

    landing = os.path.join(scratch, "landing")
    table = VersionedTable.create(spark, os.path.join(scratch, "sales"), sales_rows(spark))
    aggregate = MaterializedAggregate.create(spark, os.path.join(scratch, "agg"), table.read(),
                                             ["branch_id"], "total_amount", "total_revenue")

    def stop(result, key):
        raise RuntimeError("stopped")

    def refresh(result, key):
        aggregate.refresh(result.removed, result.added, batch_key=key)

    spark.createDataFrame([change(1, 20251001, 1, "15.00")], STAGING).write.parquet(landing)
    schema = spark.createDataFrame([], STAGING).schema
    checkpoint = os.path.join(scratch, "checkpoint")
    with pytest.raises(Exception, match="stopped"):
        IncrementalLoad(spark, landing, table, checkpoint, schema, on_merge=stop).run_once()
    assert table.version() == 2
    IncrementalLoad(spark, landing, table, checkpoint, schema, on_merge=refresh).run_once()
    assert table.version() == 2
    assert as_bag(aggregate.read().collect()) == as_bag(aggregate.recompute(table.read()).collect())
