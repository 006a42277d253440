"""Exact top-k search by BM25 over an inverted index, with block-max WAND pruning.

The index consists of segments of some megabytes of text.  A segment holds, for each term,
its postings (document and term frequency).  Documents of a segment form small blocks; for
every term and block the highest score contribution is known.  The sum of those maxima over
a query's terms bounds the score of every document in a block, so blocks whose bound is below
the worst of the k best hits so far are skipped.  All segments score with the same statistics
of the whole corpus, so merging their best hits gives the exact result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import byte_texts, stored, text_chunks
from .contamination import words_of

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
# Text that one index segment holds; a longer text is a segment of its own.
SEGMENT_BYTES = 16 << 20
FILE_SEGMENTS = 2
# Query text that is searched for in one pass over the index; each task holds its words and weights.
QUERY_BYTES = 8 << 20


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: sorted ``terms``, where each one's postings start, the postings, and the documents.

    Words are lower-cased runs of letters, digits and non-ASCII characters.  Documents without
    words are indexed, but match nothing.  The key must be an integer; rows without one are left out.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_chunks(whole, SEGMENT_BYTES)):
            lengths, codes, counts = [], [], []
            vocabulary: dict[bytes, int] = {}
            for text_ in byte_texts(batch.column(1)):
                found = Counter(words_of(text_))
                lengths.append(found.total())
                codes.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in found), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
            terms = np.array(list(vocabulary), object)
            order = np.argsort(terms) if len(terms) else np.zeros(0, int)
            place = np.empty(len(terms), np.int32)
            place[order] = np.arange(len(terms))
            owners = np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])
            term = place[np.concatenate(codes)]
            by_term = np.argsort(term, kind="stable")
            starts = np.searchsorted(term[by_term], np.arange(len(terms) + 1)).astype(np.int32)
            columns = [list(terms[order]), starts, owners[by_term], np.concatenate(counts)[by_term],
                       batch.column(0).to_numpy(zero_copy_only=False), np.array(lengths, np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, _INDEX_TYPES)], _INDEX_NAMES)

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("doc"), F.col(text).cast("string"))
    return stored(rows.mapInArrow(index, "terms array<binary>, starts array<int>, owners array<int>, "
                                         "counts array<int>, docs array<bigint>, lengths array<int>"), "text-index", FILE_SEGMENTS)


_INDEX_NAMES = ["terms", "starts", "owners", "counts", "docs", "lengths"]
_INDEX_TYPES = [pa.list_(t) for t in (pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32())]


class Segment:
    """The part of an index segment that a query block can match, with score contributions and block maxima."""

    def __init__(self, row: dict, vocabulary: dict[bytes, int], mean_length: float):
        starts = row["starts"]
        known = [(vocabulary[t], i) for i, t in enumerate(row["terms"]) if t in vocabulary]
        self.docs = row["docs"]
        self.slot = np.full(len(vocabulary), -1, np.int32)
        self.slot[[q for q, _ in known]] = np.arange(len(known))
        local = np.array([i for _, i in known], np.int64)
        sizes = starts[local + 1] - starts[local]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[local] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.owners = row["owners"][at]
        count = row["counts"][at].astype(np.float64)
        norm = K1 * (1 - B + B * row["lengths"][self.owners] / mean_length)
        self.impact = count * (K1 + 1) / (count + norm)
        # A cell is the postings of one term in one block.
        cell = np.repeat(np.arange(len(known)), sizes) * (len(self.docs) // BLOCK_DOCS + 1) + self.owners // BLOCK_DOCS
        self.cell_starts = np.flatnonzero(np.diff(cell, prepend=-1))
        self.cell_max = np.maximum.reduceat(self.impact, self.cell_starts) if len(cell) else self.impact
        self.cell_block = self.owners[self.cell_starts] // BLOCK_DOCS
        self.cell_starts = np.append(self.cell_starts, len(cell))
        self.term_cells = np.searchsorted(self.cell_starts, self.starts)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that may be among the ``k`` best, given that ``threshold`` is needed."""
        slots = self.slot[terms]
        weights, slots = weights[slots >= 0], slots[slots >= 0]
        cells, sizes = _ranges(self.term_cells[slots], self.term_cells[slots + 1])
        weight = np.repeat(weights, sizes)
        blocks = self.cell_block[cells]
        # A little more than the sum, since rounding may differ between a bound and a score.
        bound = (1 + 1e-9) * np.bincount(blocks, self.cell_max[cells] * weight, len(self.docs) // BLOCK_DOCS + 1)
        docs, scores = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bound)
        first = max(1, -(-4 * k // BLOCK_DOCS))
        for part in (order[:first], order[first:]):
            part = part[(bound[part] >= threshold) & (bound[part] > 0)]
            if not len(part):
                break
            wanted = np.zeros(len(bound), bool)
            wanted[part] = True
            chosen = wanted[blocks]
            postings, lengths = _ranges(self.cell_starts[cells[chosen]], self.cell_starts[cells[chosen] + 1])
            total = np.bincount(self.owners[postings], self.impact[postings] * np.repeat(weight[chosen], lengths),
                                len(self.docs))
            hits = np.flatnonzero((total >= threshold) & (total > 0))
            docs, scores = best_hits(np.append(docs, self.docs[hits]), np.append(scores, total[hits]), k)
            if len(scores) == k:
                threshold = max(threshold, scores[-1])
        return docs, scores


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges end to end, and the ranges' sizes."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def best_hits(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores; between equal ones the smaller key comes first."""
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        docs, scores = docs[near], scores[near]
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _segments(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            values = {name: batch.column(c)[i].values for c, name in enumerate(names)}
            yield {n: v.to_pylist() if n == "terms" else v.to_numpy() for n, v in values.items()}


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A query is a whole text and scores by all its words, repeats included.  Equal scores are
    ranked by ``doc_id``.  Queries with fewer than ``k`` matches get fewer rows, and those
    without words none.  Queries are held in blocks of about ``query_bytes`` of text, one
    pass over the index each.
    """
    index = build_index(docs, key, text)
    total = index.agg(F.sum(F.size("docs")).alias("docs"), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("words")).first()
    texts = queries.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("query_id"),
                                                         F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // query_bytes))
    results = []
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        found = _search_block(index, part, total["docs"] or 0, (total["words"] or 0) / max(1, total["docs"] or 0), k)
        results.append(stored(found, "hits"))
    hits = results[0]
    for more in results[1:]:
        hits = hits.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def _search_block(index: DataFrame, queries: pa.Table, docs: int, mean_length: float, k: int) -> DataFrame:
    context = index.sparkSession.sparkContext
    counted = [Counter(words_of((t or "").encode())) for t in queries.column("text").to_pylist()]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    shared = context.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared.value), np.int64)
        for segment in _segments(batches, ["terms", "starts"]):
            known = [(shared.value[t], i) for i, t in enumerate(segment["terms"]) if t in shared.value]
            if known:
                term, at = np.array(known).T
                holders[term] += np.diff(segment["starts"])[at]
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": used, "docs": holders[used]})

    frequency = np.zeros(len(vocabulary))
    counts = index.select("terms", "starts").mapInArrow(count, "term bigint, docs bigint")
    holders = counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    frequency[holders.column("term").to_numpy()] = holders.column("docs").to_numpy()
    rarity = np.log1p((docs - frequency + 0.5) / (frequency + 0.5))
    terms = [np.array(sorted(vocabulary[t] for t in c), np.int64) for c in counted]
    names = list(vocabulary)
    weights = [rarity[t] * [c[names[i]] for i in t] for t, c in zip(terms, counted)]
    block = context.broadcast((queries.column("query_id").to_pylist(), terms, weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, terms_of, weights_of = block.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(keys)
        for row in _segments(batches, _INDEX_NAMES):
            segment = Segment(row, shared.value, mean_length)
            for q, (docs_, scores) in enumerate(best):
                needed = scores[-1] if len(scores) == k else 0.0
                new_docs, new_scores = segment.search(terms_of[q], weights_of[q], k, needed)
                if len(new_docs):
                    best[q] = best_hits(np.append(docs_, new_docs), np.append(scores, new_scores), k)
        sizes = [len(d) for d, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(np.array(keys, np.int64), sizes),
                "doc_id": np.concatenate([d for d, _ in best]), "score": np.concatenate([s for _, s in best])})

    return index.mapInArrow(find, "query_id bigint, doc_id bigint, score double")
