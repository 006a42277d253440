"""From raw documents to balanced training shards.

Each stage takes what the one before kept and removes, orders or places documents.  Every
result is written to the shared job folder and read back, so a stage never repeats the work
of earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.llm import contamination, mixing, quality, sharding, simhash
from salesyard.llm.columns import stored
from salesyard.sources.tables import read_table

SHARDS = 40


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all but the ``used`` columns under names that no operator has, and a way back.

    The results of an operator thus never take the place of an input column.
    """
    names = {c: c if c in used else f"__input_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return renamed, lambda result: result.select(*[F.col(name).alias(c) for c, name in names.items()])


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects."""
    rows, restored = set_aside(docs, "doc_id", "text")
    return restored(quality.judge_quality(rows, marks=read_table(spark, sf_dir, "labels")).where("accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which a twentieth or more is benchmark text."""
    rows, restored = set_aside(docs, "text")
    found = contamination.benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"))
    return restored(found.where(~contamination.contaminated()))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that every stretch of them has its sources in the target shares."""
    rows, restored = set_aside(docs, "doc_id", "source")
    return restored(mixing.mix_sources(rows, mixing.source_weights(rows)).orderBy("mix_block", "mix_offset"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mix, in its order, into shards of equal size; adds ``shard`` and ``position``."""
    ordered = sharding.in_read_order(docs).withColumn("__size", sharding.text_bytes())
    placed = sharding.cut_shards(ordered, SHARDS, "__size", "__part", "__row")
    return placed.select(*[c for c in docs.columns if c not in ("shard", "position")], "shard", "position")


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_by_source),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
