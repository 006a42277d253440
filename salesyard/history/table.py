"""A sales table that keeps every state of every sale.

All changes go to one Parquet table, ``rows``, partitioned by the commit that wrote them.  An entry
adds a row, replaces all earlier rows of its sale, or only ends them.  A row thus holds from the
version that wrote it (``since``) until the next one that replaces or ends its sale (``until``), and
any version of the table is a filter on these two.  Writing touches only the sales that change.

A second small table, ``versions``, has one row per version: what made it and which commit it reads.
It is written after the rows are complete, so rows of an interrupted job belong to no version, and
a replayed job that finds its ``batch_key`` there writes nothing.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import astuple, dataclass, fields
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .merge import APPLIED, KEY, SMALL_FEED, looked_up, merged_images, of_sales

SINCE, UNTIL = "since", "until"
COMMIT, KIND = "_commit", "_kind"
# What an entry does: adds a row, replaces its sale's earlier rows, or only ends them.
ROW, IMAGE, END = "row", "image", "end"
VERSION_FIELDS = ("version long, committed_at timestamp, operation string, commit string, fields string, ends boolean, "
                  "replaces boolean, consumed_offset long, batch_key string, source string, source_version long, "
                  "files_until timestamp")


@dataclass(frozen=True)
class Version:
    """One version.  ``commit`` names its entries, ``fields`` their columns, and ``ends`` says whether
    any of them ends earlier rows; a version that ``replaces`` starts afresh.

    The first version may read rows that are stored elsewhere: the files under ``source`` written
    until ``files_until``, or version ``source_version`` of the table there.
    """

    version: int
    committed_at: datetime  # UTC
    operation: str
    commit: str | None = None
    fields: str | None = None
    ends: bool = False
    replaces: bool = False
    consumed_offset: int | None = None
    batch_key: str | None = None
    source: str | None = None
    source_version: int | None = None
    files_until: datetime | None = None


class VersionedTable:
    """A table whose every version can be read back.  Merging and deleting need a ``sale_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log: list[Version] | None = None
        self._view: str | None = None

    # ---- versions -------------------------------------------------------------------
    def history(self) -> list[Version]:
        """All versions, oldest first; read once per instance and extended by its own commits."""
        if self._log is None:
            names = [f.name for f in fields(Version)]
            times = [F.unix_micros(c).alias(c) if c in ("committed_at", "files_until") else c for c in names]
            try:
                rows = self.spark.read.schema(VERSION_FIELDS).parquet(f"{self.path}/versions").select(*times).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log = sorted((Version(**{**r.asDict(), "committed_at": _instant(r["committed_at"]),
                                           "files_until": _instant(r["files_until"])}) for r in rows),
                               key=lambda v: v.version)
        return list(self._log)

    def latest(self) -> Version | None:
        log = self.history()
        return log[-1] if log else None

    def version(self) -> int | None:
        last = self.latest()
        return last.version if last else None

    def has_batch(self, batch_key: str) -> bool:
        return any(v.batch_key == batch_key for v in self.history())

    def consumed_offset(self) -> int | None:
        """The feed offset stored with the latest version that recorded one."""
        return next((v.consumed_offset for v in reversed(self.history()) if v.consumed_offset is not None), None)

    def version_at(self, version: int | None = None, as_of: datetime | None = None) -> Version:
        """The latest version, ``version``, or the one current at instant ``as_of`` (naive: UTC)."""
        log = self.history()
        if not log:
            raise ValueError(f"table {self.path} has no versions")
        if version is not None:
            found = [v for v in log if v.version == version]
        elif as_of is not None:
            found = [v for v in log if v.committed_at <= _aware_utc(as_of)]
        else:
            found = log
        if not found:
            raise ValueError(f"table {self.path} has no version {as_of if version is None else version}")
        return found[-1]

    def _add_versions(self, versions: list[Version]) -> None:
        """Add versions in one small file: either all of them exist afterwards, or none."""
        (self.spark.createDataFrame([astuple(v) for v in versions], VERSION_FIELDS).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions"))
        self._log = self.history() + versions
        if self._view:
            self.publish(self._view)

    # ---- reads ----------------------------------------------------------------------
    def lifetimes(self, version: int | None = None, sales: DataFrame | None = None) -> DataFrame:
        """Every row that any version up to ``version`` held, with the versions ``since`` and ``until`` it did.

        ``until`` is the first version without the row, NULL if ``version`` still has it.  A caller that
        needs only rows of ``sales``, and those without a ``sale_id``, needn't have the endings of all others
        looked up.
        """
        log = [v for v in self.history() if v.version <= self.version_at(version).version]
        log = log[max((i for i, v in enumerate(log) if v.replaces), default=0):]
        entries = self._entries(log)
        if not any(v.ends for v in log):
            return entries.drop(KIND).withColumn(UNTIL, F.lit(None).cast("long"))
        if sales is not None:
            entries = of_sales(entries, sales).unionByName(entries.where(F.col(KEY).isNull()))
        # Endings are matched by sale or, without a sale_id, by the change that brought the row.
        change = F.when(F.col(KEY).isNull(), F.col(APPLIED)) if APPLIED in entries.columns else F.lit(None).cast("long")
        ended = (entries.where(F.col(KIND) != ROW).groupBy(F.col(KEY).alias("_ended_sale"), change.alias("_ended_change"))
                 .agg(F.collect_set(SINCE).alias("_ends")))
        few = self._written([v for v in log if v.ends]).count() <= SMALL_FEED
        joined = entries.where(F.col(KIND) != END).join(
            looked_up(ended, few), F.col(KEY).eqNullSafe(F.col("_ended_sale")) & change.eqNullSafe(F.col("_ended_change")), "left")
        until = F.array_min(F.filter("_ends", lambda end: end > F.col(SINCE)))
        return joined.select(*[c for c in entries.columns if c != KIND], until.alias(UNTIL))

    def read(self, version: int | None = None, as_of: datetime | None = None) -> DataFrame:
        """The rows of the latest version, of ``version``, or of the one current at instant ``as_of``."""
        return self.lifetimes(self.version_at(version, as_of).version).where(F.col(UNTIL).isNull()).drop(SINCE, UNTIL)

    def _met_by(self, changes: DataFrame) -> DataFrame:
        """The latest rows that ``changes`` may meet, perhaps with others."""
        return self.lifetimes(sales=changes).where(F.col(UNTIL).isNull()).drop(SINCE, UNTIL)

    def _entries(self, log: list[Version]) -> DataFrame:
        """All entries of the versions ``log``, with what they do and the version ``since`` which they hold."""
        frames = []
        if log[0].source:
            first = log[0]
            if first.source_version is not None:
                rows = VersionedTable(self.spark, first.source).read(first.source_version)
            else:
                rows = self.spark.read.parquet(first.source).where(
                    F.col("_metadata.file_modification_time") <= F.lit(first.files_until))
            frames.append(rows.withColumns({KIND: F.lit(ROW), SINCE: F.lit(first.version).cast("long")}))
        written = [v for v in log if v.commit]
        if written:
            numbers = self.spark.createDataFrame([(v.commit, v.version) for v in written], f"{COMMIT} string, {SINCE} long")
            frames.append(self._written(written).join(F.broadcast(numbers), COMMIT).drop(COMMIT))
        entries = frames[0]
        for more in frames[1:]:
            entries = entries.unionByName(more, allowMissingColumns=True)
        return entries

    def _written(self, log: list[Version]) -> DataFrame:
        """The entries that the versions ``log`` wrote, with their commit."""
        columns = {f.name: f for v in log for f in StructType.fromJson(json.loads(v.fields))}
        return (self.spark.read.schema(StructType([*columns.values()]).add(COMMIT, "string")).parquet(f"{self.path}/rows")
                .where(F.col(COMMIT).isin([v.commit for v in log])))

    def publish(self, view: str) -> None:
        """Serve the latest version as the temporary view ``view``, from now on after every commit."""
        self._view = view
        self.read().createOrReplaceTempView(view)

    # ---- writes ---------------------------------------------------------------------
    def _write(self, entries: DataFrame, operation: str, **details) -> int:
        """Store ``entries`` as the next version; returns its number."""
        commit = f"v{uuid.uuid4().hex[:12]}"
        version = (self.version() or 0) + 1
        self._store(entries.withColumn(COMMIT, F.lit(commit)))
        self._add_versions([Version(version, datetime.now(timezone.utc), operation, commit, entries.schema.json(), **details)])
        return version

    def _write_each(self, entries: DataFrame, by: str, values: list[int], operation: str, ends: bool, offsets: bool) -> None:
        """Store the entries of each of ``values`` of column ``by`` as a version of its own, all in one job."""
        job = f"v{uuid.uuid4().hex[:12]}"
        # Rebalancing gathers a small batch in one file and splits a large one.
        self._store(entries.withColumn(COMMIT, F.concat_ws("-", F.lit(job), by)).hint("rebalance", COMMIT))
        first, now = (self.version() or 0) + 1, datetime.now(timezone.utc)
        versions = [Version(first + i, now + timedelta(microseconds=i), operation, f"{job}-{value}", entries.schema.json(),
                            ends, consumed_offset=value if offsets else None) for i, value in enumerate(values)]
        if versions:
            self._add_versions(versions)

    def _store(self, entries: DataFrame) -> None:
        entries.write.mode("append").partitionBy(COMMIT).parquet(f"{self.path}/rows")

    def overwrite(self, df: DataFrame, operation: str) -> int:
        """Commit ``df`` as the whole next version."""
        return self._write(df.withColumn(KIND, F.lit(ROW)), operation, replaces=True)

    def append(self, df: DataFrame, operation: str = "append", batch_key: str | None = None) -> int:
        """Commit the current rows plus ``df``, whose missing columns are NULL; only ``df`` is written."""
        return self._write(df.withColumn(KIND, F.lit(ROW)), operation, batch_key=batch_key)

    def append_each(self, df: DataFrame, by: str, operation: str = "append") -> list[int]:
        """Append the rows of each value of ``by`` as a version of its own, in ascending order.

        All are written in one job.  Returns the values, which must be few (batches, not rows).
        """
        values = _distinct(df, by)
        self._write_each(df.withColumn(KIND, F.lit(ROW)), by, values, operation, ends=False, offsets=False)
        return values

    def merge(self, changes: DataFrame, consumed_offset: int | None = None, batch_key: str | None = None,
              operation: str = "merge") -> int:
        """Commit the upsert of ``changes`` (staging rows); only the changed sales are written."""
        return self._write(_as_images(merged_images(self._met_by(changes), changes)), operation, ends=True,
                           consumed_offset=consumed_offset, batch_key=batch_key)

    def merge_each(self, changes: DataFrame, by: str = "batch_id") -> list[int]:
        """Merge each batch of ``changes`` as a version of its own that stores its offset; see ``append_each``."""
        values = _distinct(changes, by)
        self._write_each(_as_images(merged_images(self._met_by(changes), changes, by)), by, values, "merge", ends=True, offsets=True)
        return values

    def replace(self, sales: DataFrame, rows: DataFrame, operation: str, batch_key: str | None = None) -> int:
        """Commit ``rows`` in place of all current rows of ``sales``.

        ``sales`` has a ``sale_id`` or, for rows without one, the sequence of the change that brought it.
        """
        return self._write(rows.withColumn(KIND, F.lit(ROW)).unionByName(sales.withColumn(KIND, F.lit(END)), True),
                           operation, ends=True, batch_key=batch_key)

    def delete_where(self, predicate: Column) -> int:
        """Commit the rows for which ``predicate`` is not true (a NULL keeps the row).

        Writes an ending for each sale concerned, and those of its rows that stay.
        """
        rows, hit = self.read(), F.coalesce(predicate, F.lit(False))
        change = [F.when(F.col(KEY).isNull(), F.col(APPLIED)).alias(APPLIED)] if APPLIED in rows.columns else []
        sales = rows.where(hit).select(KEY, *change).distinct()
        same = rows[KEY].eqNullSafe(sales[KEY])
        if change:
            same &= F.when(rows[KEY].isNull(), rows[APPLIED]).eqNullSafe(sales[APPLIED])
        return self.replace(sales, rows.where(~hit).join(sales, same, "left_semi"), "delete")

    def restore_rows(self, before_version: int, predicate: Column) -> int:
        """Append the rows of ``before_version`` that match ``predicate``, as often as they occurred there."""
        return self.append(self.read(version=before_version).where(F.coalesce(predicate, F.lit(False))), "restore")

    def clone(self, path: str, version: int | None = None) -> VersionedTable:
        """A writable table at ``path`` that starts from ``version`` (default latest) of this one.

        Nothing is copied: the clone reads that version here, and later writes on either side
        show only there.
        """
        source = self.version_at(version)
        return self._starting_from(self.spark, path, f"clone of {self.path}@{source.version}", source=self.path,
                                   source_version=source.version)

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, source_path: str, operation: str = "adopt") -> VersionedTable:
        """A table whose first version is existing Parquet data, read in place.

        The version consists of the files that exist now; files added to the folder later
        don't show in it.
        """
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path)
        newest = _instant(files.agg(F.unix_micros(F.max("modificationTime"))).first()[0])
        return cls._starting_from(spark, path, operation, source=source_path, files_until=newest)

    @classmethod
    def create(cls, spark: SparkSession, path: str, df: DataFrame, operation: str = "create") -> VersionedTable:
        """A table whose first version is ``df``."""
        table = cls._new(spark, path)
        table.overwrite(df, operation)
        return table

    @classmethod
    def _new(cls, spark: SparkSession, path: str) -> VersionedTable:
        table = cls(spark, path)
        if table.version() is not None:
            raise ValueError(f"{path} already holds a table")
        return table

    @classmethod
    def _starting_from(cls, spark: SparkSession, path: str, operation: str, **source) -> VersionedTable:
        table = cls._new(spark, path)
        table._add_versions([Version(1, datetime.now(timezone.utc), operation, replaces=True, **source)])
        return table


def _as_images(rows: DataFrame) -> DataFrame:
    """Merged rows as entries: one without a ``sale_id`` can't replace any other."""
    return rows.withColumn(KIND, F.when(F.col(KEY).isNull(), ROW).otherwise(IMAGE))


def _distinct(df: DataFrame, column: str) -> list[int]:
    return sorted(r[0] for r in df.select(column).distinct().collect())


def _aware_utc(instant: datetime) -> datetime:
    """A naive instant is taken as UTC."""
    return instant.replace(tzinfo=timezone.utc) if instant.tzinfo is None else instant


def _instant(micros: int | None) -> datetime | None:
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
