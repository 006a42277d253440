"""The corpus jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (alignment, bm25, centroids, contamination, mixing, pii, pseudolikelihood, quality, sharding, simhash,
               toxicity, urls, warc)

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 40
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED, VECTOR_SIZE = 40, 5, 2, 64


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id``, ``quality``, ``abuse`` and ``accepted`` for every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, marks=read_table(spark, source_dir, "labels")).drop("text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the host and path rules allow or block each page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge_urls(pages, rules).drop("url")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))

    def of_kind(kind: str, *columns: str) -> Column:
        return F.array_sort(F.filter(F.concat(*columns), lambda span: span["kind"] == kind))

    def listed(*columns: str) -> Column:
        spans = F.concat(*[of_kind(kind, *columns) for kind in pii.KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of_kind(kind, "pattern_spans")).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("pattern_spans", "tagged_spans").alias("spans"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    pages = read_table(spark, source_dir, "pages")
    records = warc.read_packages(warc.write_packages(pages, warc.archive_folder(pages)))
    page = lambda name: F.substring_index(name, ":", -1).cast("bigint")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty contiguous shards of near-equal bytes, with equal texts next to each other."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", sharding.text_bytes().alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    ordered = sharding.in_order(docs, "text_hash", "doc_id")
    placed = sharding.with_slots(sharding.cut_shards(ordered, SHARDS, "size", "part", "text_hash", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_overlap(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in a mix whose source shares follow the square roots of their sizes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.source_weights(docs))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document whose id is divisible by 100, the ten documents that match its whole text best."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return bm25.search(docs, docs.where("doc_id % 100 = 0"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well a language model trained on all documents predicts each one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return pseudolikelihood.score_documents(docs, pseudolikelihood.train(docs)).drop("text")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty clusters of all embeddings with 64 components, with exact distances and inertia."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    found = centroids.cluster(vectors, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED, VECTOR_SIZE)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroids.centroid_digest().alias("centroid_sha256"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, by its nearest labelled examples; a fifth of the labels is held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    examples = toxicity.learn_examples(docs, read_table(spark, source_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, examples).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, alignment.Tokenizers.load())
