"""Surrogate keys for dimension levels.

Ids are dense from 1 in the ascending (binary) order of the level's natural key, so they
never depend on partitioning or on the order rows arrive in.  ``extend_ids`` adds new
members after the largest existing id and never renumbers what was assigned before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import dense_ids


def assign_ids(members: DataFrame, natural_key: Sequence[str], id_col: str) -> DataFrame:
    """Distinct members with ``id_col`` dense from 1 in natural-key order."""
    return dense_ids(members, natural_key, id_col)


def extend_ids(existing: DataFrame, members: DataFrame, natural_key: Sequence[str],
               id_col: str) -> DataFrame:
    """Keep ``existing`` ids and number members missing from it after the largest id.

    ``existing`` holds ``natural_key`` plus ``id_col``; ``members`` holds the natural key
    of the new build.  New members are numbered in natural-key order after the largest
    existing id, read as a scalar subquery.
    """
    candidates = members.select(*natural_key).distinct()
    fresh = candidates.join(existing.select(*natural_key), list(natural_key), "left_anti")
    numbered = dense_ids(fresh, natural_key, "_new_id")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    added = numbered.select(*natural_key, (top + F.col("_new_id")).cast("bigint").alias(id_col))
    return existing.select(*natural_key, F.col(id_col).cast("bigint").alias(id_col)).unionByName(added)
