"""Join helpers with SQL's NULL semantics spelled out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# A key with at least one row in this many counts as frequent.
HOT_SHARE = 1000
# At most so many keys are sent to every task, so that rows needn't be shuffled to meet them.
FEW_KEYS = 4_000_000


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows of ``df`` where ``column NOT IN (SELECT other_column FROM other)`` is true.

    Three-valued logic: one NULL among the other values makes the predicate unknown for
    every row, so nothing is returned; a NULL probe is returned only when ``other`` is
    empty.  Written as an anti join plus two scalar facts about ``other`` (its row count
    and its NULL count), so nothing is collected to the driver and the large side is
    never broadcast.
    """
    facts = other.agg(F.struct(F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.col(other_column).isNull()).alias("nulls"))).scalar()
    values = other.where(F.col(other_column).isNotNull()).select(F.col(other_column).alias("_v")).distinct()
    unmatched = df.join(values, df[column] == values["_v"], "left_anti")
    return unmatched.where((facts.getField("rows") == 0)
                           | ((facts.getField("nulls") == 0) & F.col(column).isNotNull()))


def mark_known(df: DataFrame, column: str, other: DataFrame, mark: str) -> DataFrame:
    """Add the boolean ``mark``: whether ``column`` equals one in ``other``; a NULL never does.

    No task gets all rows of a frequent key.  Keys with at least one row in ``HOT_SHARE`` are few by
    arithmetic, so a broadcast answers them.  Their rows and those with a NULL key are then spread by
    content, while all others meet their key in a shuffle.
    """
    keys = other.select(F.col(column).alias("_k")).where("_k is not null").distinct()
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_hot")).count()
    total = df.agg(F.count("*")).scalar()
    hot = counts.where(F.col("count") * HOT_SHARE >= total).join(keys, F.col("_hot") == F.col("_k"), "left").select(
        "_hot", F.col("_k").isNotNull().alias("_hot_known"))
    marked = df.join(F.broadcast(hot), df[column] == F.col("_hot"), "left")
    answered = F.col("_hot").isNotNull() | F.col(column).isNull()
    marked = marked.withColumns({"_answered": answered, "_key": F.when(
        answered, F.xxhash64(*df.columns).cast(df.schema[column].dataType)).otherwise(F.col(column))})
    found = marked.join(keys.withColumn("_cold", F.lit(False)),
                        (F.col("_answered") == F.col("_cold")) & (F.col("_key") == F.col("_k")), "left")
    return found.select(*df.columns, F.coalesce("_hot_known", F.col("_k").isNotNull()).alias(mark))


def mark_listed(df: DataFrame, column: str, listed: DataFrame, mark: str) -> DataFrame:
    """``mark_known`` for keys that are mostly few: up to ``FEW_KEYS`` are broadcast, so ``df`` isn't shuffled.

    The keys are saved first, since finding them may take a pass over a large table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = listed.select(column).where(F.col(column).isNotNull()).distinct().checkpoint()
    if keys.count() > FEW_KEYS:
        return mark_known(df, column, keys, mark)
    marked = df.join(F.broadcast(keys.select(F.col(column).alias("_k"))), df[column] == F.col("_k"), "left")
    return marked.select(*df.columns, F.col("_k").isNotNull().alias(mark))


def missing_from(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL or equals no ``other_column`` value.

    This is ``LEFT JOIN ... WHERE other.key IS NULL``: a NULL key is always missing, and a
    key repeated in ``other`` never multiplies the rows.
    """
    keys = other.select(F.lit(False).alias("_none"), F.col(other_column).alias("_k")).where("_k is not null").distinct()
    # A NULL key can't match, so its rows needn't meet in one task: they are spread by content.
    none = df[column].isNull()
    key = F.when(none, F.xxhash64(*df.columns).cast(df.schema[column].dataType)).otherwise(df[column])
    return df.join(keys, (none == keys["_none"]) & (key == keys["_k"]), "left_anti")
