"""Versioned tables, change feeds, upserts, time travel, clones and materialized aggregates.

Spark's plain Parquet tables have no MERGE, DELETE, time travel or clones, and no table
format is assumed.  These features are built as ordinary DataFrame jobs:

* ``table.VersionedTable`` keeps every state of every sale with the versions between which it
  held; a version of the table is a filter, and a write touches only the sales that change.
* ``merge`` upserts the latest image of each key from a change feed, guarded by the change
  sequence so a replayed or re-landed change never undoes a later one.
* ``feed`` reads pending changes and replays the feed to any batch or instant.
* ``materialized`` keeps an aggregate equal to a recompute by applying signed deltas.
"""
