"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where over half of the hashes of its word shingles
have it.  Documents whose fingerprints differ in few bits are near-duplicates.

Finding those pairs without comparing all of them: a vantage-point tree, built from a
sample, splits fingerprints by their distance to a vantage fingerprint.  By the triangle
inequality a fingerprint outside a node's radius can only have a partner inside if it lies
within the link distance of the boundary, so exactly those are copied to the inner side.
Every linked pair then meets in at least one leaf.  Each half of the fingerprints has its own
tree: of two that differ in 3 bits, one half differs in 1 at most, and the narrower boundary
needs far fewer copies.  Leaves are compared in parallel on whole fingerprints; a leaf that no
vantage point can split is cut into blocks that are compared two by two, so no task is unbounded.
Each leaf reports one link per member, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import annotate, attach, byte_texts, stored
from .graph import connected

HASH_SEED = 42
LEAF_ROWS = 32768
SAMPLED_PER_LEAF = 16
# The halves of a fingerprint, each with a tree of its own.
HALVES = (0xFFFFFFFF, 0xFFFFFFFF << 32)


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 ``text`` over lower-cased (A-Z) word shingles; without words it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    count = len(ends)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), np.uint64, count)
    totals = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(totals * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the 64-bit fingerprint as a signed bigint; a null text counts as empty."""
    def compute(column: pa.Array):
        prints = np.fromiter((text_fingerprint(t, shingle) for t in byte_texts(column)), np.uint64, len(column))
        return [pa.array(prints.view(np.int64))]

    return annotate(docs, text, compute, f"`{out}` bigint")


@dataclass(frozen=True)
class VantageTree:
    """Nodes of a vantage-point tree: inner and outer child; a negative child is leaf ``~child``."""

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, leaf_size: int, distance: int) -> VantageTree:
        """Split ``sample`` (uint64) at the median distance until parts hold ``leaf_size``, copies included.

        A part in which nearly all lies within ``distance`` of the boundary stays a leaf.
        """
        nodes: list[list[int]] = []
        leaves = 0
        pending = [(sample, None, 0)]
        while pending:
            part, parent, side = pending.pop()
            node = None
            if len(part) > leaf_size:
                vantage = part[len(part) // 2]
                away = np.bitwise_count(part ^ vantage).astype(np.int64)
                radius = int(np.median(away)) - (distance + 1) // 2
                inner, outer = part[away <= radius + distance], part[away > radius]
                if max(len(inner), len(outer)) < 0.9 * len(part):
                    node = len(nodes)
                    nodes.append([int(vantage), radius, 0, 0])
                    pending += [(inner, node, 2), (outer, node, 3)]
            if node is None:
                node = ~leaves
                leaves += 1
            if parent is not None:
                nodes[parent][side] = node
        columns = list(zip(*nodes)) if nodes else [[], [], [], []]
        return cls(np.array(columns[0], np.uint64), *(np.array(c, np.int64) for c in columns[1:]))

    def leaves_of(self, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf in which a fingerprint may meet a partner within ``distance``."""
        rows, leaves = [], []
        pending = [(0 if len(self.vantage) else ~0, np.arange(len(prints)))]
        while pending:
            node, members = pending.pop()
            if node < 0:
                rows.append(members)
                leaves.append(np.full(len(members), ~node))
            elif len(members):
                away = np.bitwise_count(prints[members] ^ self.vantage[node]).astype(np.int64)
                pending.append((int(self.inner[node]), members[away <= self.radius[node] + distance]))
                pending.append((int(self.outer[node]), members[away > self.radius[node]]))
        return np.concatenate(rows), np.concatenate(leaves)


def local_roots(prints: np.ndarray, distance: int) -> np.ndarray:
    """For distinct ``prints``, the index of a common member for all that are linked within this set.

    Members are sorted by their distance to a vantage member, so by the triangle inequality
    only a window of them can be partners.
    """
    order = np.argsort(np.bitwise_count(prints ^ prints[0]), kind="stable")
    near = prints[order]
    away = np.bitwise_count(near ^ prints[0]).astype(np.int64)
    root = np.arange(len(near))
    for at in range(0, len(near), 256):
        rows = near[at:at + 256]
        end = np.searchsorted(away, away[min(at + 256, len(near)) - 1] + distance, "right")
        linked = np.bitwise_count(rows[:, None] ^ near[None, at:end]) <= distance
        new = linked & (root[at:at + len(rows), None] != root[None, at:end])
        for i in np.flatnonzero(new.any(axis=1)):
            merged = np.unique(root[at:end][linked[i]])
            if len(merged) > 1:
                root[np.isin(root, merged)] = merged[0]
    result = np.empty(len(near), np.int64)
    result[order] = order[root]
    return result


def linked_fingerprints(prints: DataFrame, distance: int = 3, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``(fingerprint, root)`` for each of the distinct ``prints`` with a partner within ``distance`` bits.

    ``root`` is common to all fingerprints that are reachable from each other.  The tree is
    built from one fingerprint in ``leaf_rows / 16``; that affects only speed.
    """
    rate = max(1, leaf_rows // SAMPLED_PER_LEAF)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(rate)) == 0).orderBy("fingerprint").toPandas()
    sample = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    near = distance // 2
    trees = [(np.uint64(half), VantageTree.build(sample & np.uint64(half), SAMPLED_PER_LEAF, near)) for half in HALVES]

    def place(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for number, (half, tree) in enumerate(trees):
                rows, leaves = tree.leaves_of(values.view(np.uint64) & half, near)
                yield pa.RecordBatch.from_arrays([pa.array(values[rows]), pa.array(2 * leaves + number)],
                                                 ["fingerprint", "leaf"])

    placed = stored(prints.select("fingerprint").mapInArrow(place, "fingerprint bigint, leaf bigint"), "leaves")
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(3 * leaf_rows)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    pairs = (placed.join(F.broadcast(blocks), "leaf").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy(np.int64))
        root = local_roots(values.view(np.uint64), distance)
        linked = np.bincount(root, minlength=len(root))[root] > 1
        return pd.DataFrame({"fingerprint": values[linked], "root": values[root[linked]]})

    links = stored(pairs.groupBy("leaf", "low", "high").applyInPandas(compare, "fingerprint bigint, root bigint"),
                   "leaf-links")
    first = links.groupBy("fingerprint").agg(F.min("root").alias("first"), F.max("root").alias("last"))
    bridges = links.join(first.where("first <> last"), "fingerprint").select(
        F.col("root").alias("a"), F.col("first").alias("b"))
    roots = connected(bridges)
    return first.join(roots, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "first").alias("root"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key among all documents reachable through fingerprints
    that differ in at most ``distance`` bits.  Texts that are null, empty or blank have
    fingerprint zero and are linked like any other.  Repeated rows are returned as often as
    given; a null key never names a component unless all its members lack one.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = stored(fingerprints(rows, "text", shingle).select("doc", "fingerprint"), "fingerprints")
    groups = stored(rows.groupBy("fingerprint").agg(F.min("doc").alias("first_doc"), F.count("*").alias("copies")),
                    "fingerprint-groups")
    linked = linked_fingerprints(groups, distance)
    rooted = groups.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"), F.count("*").alias("prints"))
    members = attach(rooted, heads, "root", "prints", F.xxhash64("fingerprint"))
    members = stored(members.select("fingerprint", "copies", "component_id"), "components")
    named = attach(rows, members, "fingerprint", "copies", F.xxhash64("doc"))
    return named.select(F.col("doc").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                       distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that represent their group of near-duplicates: those with its smallest key.

    Repeated rows of one key count as one document and one of them stays.  Rows without a
    key can't be named as a representative and stay.
    """
    groups = near_duplicates(docs.where(F.col(key).isNotNull()), key, text, shingle, distance)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return (docs.join(kept, key, "left_semi").dropDuplicates([key])
            .unionByName(docs.where(F.col(key).isNull())))
