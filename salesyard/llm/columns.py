"""Shared plumbing: Arrow access to whole texts, stored intermediate tables, hot keys.

``annotate`` runs a function over Arrow batches and adds its results as columns.  Input
columns that have the name of a result are replaced; all others pass through untouched,
so a table may carry any extra columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_work_dir

# A key with at least one row in this many is looked up by broadcast; by counting, there
# are at most this many such keys.
HOT_SHARE = 1000


def utf8_values(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offsets of its values.

    Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null is an empty value.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return memoryview(b""), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return memoryview(data) if data is not None else memoryview(b""), offsets


def byte_texts(column: pa.Array) -> Iterator[bytes]:
    """Each value of a text column as UTF-8 bytes; a null is empty."""
    data, offsets = utf8_values(column)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield bytes(data[start:end])


def annotate(df: DataFrame, text: str, compute: Callable[[pa.Array], Sequence], fields: str) -> DataFrame:
    """Add the columns ``fields`` (a DDL string) that ``compute`` derives from column ``text``.

    ``compute`` gets the text column of one Arrow batch and returns one array or list per
    field, each with one value per row.
    """
    added = StructType.fromDDL(fields)
    kept = [f for f in df.schema if f.name not in added.names]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    types = [_arrow_type(f.dataType) for f in added]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = compute(batch.column(batch.num_columns - 1))
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names)

    return source.mapInArrow(run, StructType(kept + list(added)))


def _arrow_type(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(data_type)


def text_chunks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch, whose second column is text, into runs of rows with about ``size`` bytes of it, one row at least."""
    _, offsets = utf8_values(batch.column(1))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def stored(df: DataFrame, label: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then all see the same rows, and a lost executor costs only its own tasks.
    Tables whose rows take megabytes need a limit of ``file_rows`` rows per file: Parquet gathers
    at least a hundred rows before it writes any, and Spark reads thousands of a file at once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(df: DataFrame, lookup: DataFrame, key: str, rows: str, spread: Column) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``key``, whatever share of ``df`` a key holds.

    ``rows`` names the lookup's count of the rows of ``df`` with that key and isn't returned.
    Hot keys (see ``HOT_SHARE``) are few by arithmetic and joined by broadcast.  All other
    rows meet their key in a shuffle, where rows already answered are spread by ``spread``.
    """
    values = [c for c in lookup.columns if c not in (key, rows)]
    total = lookup.agg(F.sum(rows)).first()[0] or 0
    hot = F.col(rows) >= max(1, -(-total // HOT_SHARE))
    hot_values = lookup.where(hot).select(F.col(key).alias("__hot"), F.struct(*values).alias("__hot_values"))
    cold_values = lookup.where(~hot).select(F.lit(False).alias("__answered"), F.col(key).alias("__key"),
                                            F.struct(*values).alias("__cold_values"))
    answered = F.col("__hot").isNotNull() | F.col(key).isNull()
    joined = (df.join(F.broadcast(hot_values), F.col(key) == F.col("__hot"), "left")
              .withColumn("__answered", answered)
              .withColumn("__key", F.when(answered, spread.cast(df.schema[key].dataType)).otherwise(F.col(key)))
              .join(cold_values, ["__answered", "__key"], "left"))
    found = F.coalesce("__hot_values", "__cold_values")
    return joined.select(*df.columns, *[found[v].alias(v) for v in values])
