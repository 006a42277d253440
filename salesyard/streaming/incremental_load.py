"""The scheduled incremental load: a Structured Streaming job that merges newly landed
staging rows into the versioned sales table.

Each run reads the landing folder as a file stream with ``trigger(availableNow=True)``:
it processes every file that arrived since the last run, in micro-batches, and stops.
A run with nothing new fires no batch and writes nothing.  The stream's checkpoint
records consumed files, so a stopped or restarted job resumes where it left off.

Each micro-batch is merged by ``foreachBatch`` (see ``history.merge``).  The commit it
writes carries the batch's key; if Spark replays a batch whose commit already exists (a
failure between our commit and the stream's own), the replay writes nothing.  Because
the latest image per sale is chosen by change sequence and guarded by the sequence
already applied, rows landed twice change nothing the second time.

``run_daily`` runs the job at 00:00 UTC every day for deployments without a scheduler;
with one (cron, Airflow), schedule ``IncrementalLoad.run_once`` at ``0 0 * * *`` UTC.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..history.merge import MergeResult, merge_changes
from ..history.table import VersionedTable


class IncrementalLoad:
    """Merge a landing folder of staging files into a versioned sales table."""

    def __init__(self, spark: SparkSession, landing_dir: str, table: VersionedTable, checkpoint_dir: str,
                 staging_schema, on_merge: Callable[[MergeResult, str], None] | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.table = table
        self.checkpoint_dir = checkpoint_dir
        self.schema = staging_schema
        self.on_merge = on_merge
        self.max_files_per_trigger = max_files_per_trigger

    def batch_key(self, batch_id: int) -> str:
        return f"{self.checkpoint_dir}#{batch_id}"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one micro-batch; returns whether a version was written.

        ``on_merge`` runs for a replayed batch too, with the same rows as the first time, since
        the job may have stopped between the commit and it.  It decides by the batch's key
        whether its own work is done.
        """
        key = self.batch_key(batch_id)
        merged = next((c for c in self.table.history() if c.batch_key == key), None)
        if merged is not None and self.on_merge is None:
            return False
        # The batch is read up to three times (its offset, the merge, the replaced rows).
        batch = batch.persist()
        try:
            last = batch.agg(F.max("batch_id")).collect()[0][0]
            if last is None:
                return False
            before = merged.version - 1 if merged else self.table.version()
            if merged is None:
                self.table.merge(batch, consumed_offset=int(last), batch_key=key, operation="streaming merge")
            if self.on_merge is not None:
                self.on_merge(merge_changes(self.table.read(version=before), batch), key)
            return merged is None
        finally:
            batch.unpersist()

    def run_once(self) -> None:
        """Process everything landed since the last run, then stop."""
        reader = self.spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        query = (reader.parquet(self.landing_dir).writeStream
                 .foreachBatch(lambda df, batch_id: self.apply_batch(df, batch_id))
                 .option("checkpointLocation", self.checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def next_midnight_utc(now: datetime) -> datetime:
    """The first 00:00 UTC strictly after ``now``."""
    now = now.astimezone(timezone.utc) if now.tzinfo else now.replace(tzinfo=timezone.utc)
    return datetime(now.year, now.month, now.day, tzinfo=timezone.utc) + timedelta(days=1)


def run_daily(load: IncrementalLoad, runs: int | None = None,
              clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
              sleep: Callable[[float], None] = time.sleep) -> None:
    """Run ``load`` at every 00:00 UTC (``runs`` times, or forever)."""
    done = 0
    while runs is None or done < runs:
        wait = (next_midnight_utc(clock()) - clock()).total_seconds()
        sleep(max(0.0, wait))
        load.run_once()
        done += 1
