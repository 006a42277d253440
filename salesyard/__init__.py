"""salesyard: a retail sales warehouse built as Spark DataFrame and Structured Streaming jobs.

The package loads landed CSV files and master tables into typed tables, keeps the sales
fact current with change feeds and upserts, serves earlier versions of a table, builds
star and normalized dimensional models, checks keys and references, and produces revenue,
ranking and trend reports by customer, product, branch and date.

Layout:

* ``sources``    -- reading the stored tables, typed schema loads, landed CSV files.
* ``functions``  -- column-level helpers (money totals, names, calendar keys).
* ``operators``  -- reusable DataFrame operators (pre-aggregation, scalable ranking and
  running totals, null-aware anti joins, surrogate keys, data-quality checks).
* ``plans``      -- the reports and model builds, one function per job.
* ``history``    -- versioned tables, upserts from a change feed, time travel, clones,
  materialized aggregates.
* ``streaming``  -- the scheduled incremental load as a Structured Streaming job.
"""

__version__ = "0.1.0"
