"""Grouping helpers: pre-aggregation before joins, ordering and top-k.

Reports join the large sales fact to small member tables and then group.  Spark does not
move an aggregate below a join by itself, so ``pre_aggregate`` sums the fact per join key
first: the partial aggregate combines rows map-side, the shuffle carries one row per key
and partition, and a hot key (the online store, a house account) never lands whole in one
task.  Summing the partial totals again after the join gives exactly the totals of the
row-level join, also when a member key repeats in its master table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of pre-aggregated row counts: ``n_sale_id`` holds count(sale_id) per key.
COUNT_PREFIX = "n_"


def pre_aggregate(fact: DataFrame, keys: Sequence[str], sums: Iterable[str] = (),
                  counts: Iterable[str] = ()) -> DataFrame:
    """One row per distinct ``keys``: partial ``sum`` of each of ``sums`` (same name) and
    ``count`` of each of ``counts`` (as ``n_<column>``)."""
    aggs = [F.sum(c).alias(c) for c in sums]
    aggs += [F.count(c).alias(COUNT_PREFIX + c) for c in counts]
    return fact.groupBy(*keys).agg(*aggs)


def recount(column: str) -> Column:
    """Combine pre-aggregated counts of ``column`` into the final bigint count."""
    return F.coalesce(F.sum(COUNT_PREFIX + column), F.lit(0)).cast("bigint")


def desc(column: str) -> Column:
    """Descending, NULLs last."""
    return F.col(column).desc_nulls_last()


def asc(column: str) -> Column:
    """Ascending, NULLs first."""
    return F.col(column).asc_nulls_first()


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded per-partition top-k."""
    return df.orderBy(*order).limit(k)


# ---- declarative reports: pre-aggregate the fact, join the masters, group again -----------

MONEY, UNITS, COUNT, DISTINCT, MEAN = "money", "units", "count", "distinct", "mean"


def measure(out: str, kind: str, column: str) -> tuple[str, str, str]:
    """A report measure: ``out`` = ``kind`` of ``column``.

    Kinds: ``money`` (decimal total), ``units`` (bigint total), ``count`` (non-NULL rows),
    ``distinct`` (exact distinct non-NULL values) and ``mean`` (money mean, half up).
    """
    return (out, kind, column)


def summarize_through(fact: DataFrame, joins: Sequence[tuple[str, DataFrame]],
                      groups: Sequence[str], measures: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Group the fact, inner-joined to masters, by ``groups`` and compute ``measures``.

    ``joins`` lists ``(fact_key, master)`` pairs; each master is joined on a column of the
    same name.  The fact is first aggregated per combination of its join keys, so the
    joins see one row per key combination instead of one per sale.  The result equals
    the row-level join and aggregation exactly, repeats in the masters included, because
    sums and counts of partial totals add up.  When a measure counts a fact column that
    is not a join key distinctly (distinct sale ids), that column would make the partial
    aggregate about as large as the fact, so the fact joins row by row instead.
    """
    from ..functions.measures import MONEY_MEAN, MONEY_TOTAL, mean_half_up

    fact_cols = set(fact.columns)
    join_keys = [k for k, _ in joins]
    distinct_fact = [c for out, kind, c in measures if kind == DISTINCT and c in fact_cols and c not in join_keys]
    fact_groups = [g for g in groups if g in fact_cols and g not in join_keys]
    pre = not distinct_fact

    if pre:
        partial: dict[str, Column] = {}
        for out, kind, column in measures:
            if kind in (MONEY, UNITS, MEAN):
                partial[f"_sum_{column}"] = F.sum(column)
            if kind in (COUNT, MEAN):
                partial[f"_cnt_{column}"] = F.count(column)
        keys = list(dict.fromkeys(join_keys + fact_groups))
        aggs = [expr.alias(name) for name, expr in partial.items()]
        combined = fact.groupBy(*keys).agg(*aggs) if aggs else fact.select(*keys).distinct()
    else:
        used = [c for _, kind, c in measures if c in fact_cols]
        combined = fact.select(*dict.fromkeys(join_keys + fact_groups + used))

    for key, master in joins:
        wanted = [c for c in master.columns if c == key or c in groups
                  or any(kind == DISTINCT and c == col for _, kind, col in measures)]
        combined = combined.join(master.select(*dict.fromkeys(wanted)), key)

    def total(column: str) -> Column:
        return F.sum(f"_sum_{column}" if pre else column)

    def counted(column: str) -> Column:
        return F.sum(f"_cnt_{column}") if pre else F.count(column)

    final = []
    for out, kind, column in measures:
        if kind == MONEY:
            final.append(total(column).cast(MONEY_TOTAL).alias(out))
        elif kind == UNITS:
            final.append(total(column).cast("bigint").alias(out))
        elif kind == COUNT:
            final.append(F.coalesce(counted(column), F.lit(0)).cast("bigint").alias(out))
        elif kind == DISTINCT:
            final.append(F.count_distinct(column).cast("bigint").alias(out))
        elif kind == MEAN:
            final.append(total(column).alias(f"_mean_sum_{out}"))
            final.append(counted(column).alias(f"_mean_cnt_{out}"))
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
    result = combined.groupBy(*groups).agg(*final)
    for out, kind, column in measures:
        if kind == MEAN:
            result = (result.withColumn(out, mean_half_up(f"_mean_sum_{out}", f"_mean_cnt_{out}").cast(MONEY_MEAN))
                      .drop(f"_mean_sum_{out}", f"_mean_cnt_{out}"))
    return result.select(*groups, *[out for out, _, _ in measures])
