"""Toxicity of documents by their nearest labelled examples.

A text is described by how its words begin, so that inflected forms count together.  Beginnings
that labelled toxic texts have much more often than other texts become the terms; a beginning that
occurs again in a text is a term of its own.  Each document is compared with all labelled examples
by the cosine of their TF-IDF vectors, and the most similar ones vote, near ones with more weight.

The examples form an inverted index.  Similar examples share a block, and for every term and block
the highest weight is known.  Those maxima bound the similarity of a whole block, so blocks that
can't hold one of the nearest examples are skipped and the search stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import annotate, byte_texts, stored

# Terms and examples are learned from at most this many labelled documents; all documents are scored.
EXAMPLES = 20_000
# At most this many beginnings are terms, those that lean most towards toxic texts.
MOST_TERMS = 4_096
# A beginning is a term if at least this many toxic examples have it...
LEAST_TOXIC = 4
# ...and its squared standard score is at least this.
LEAST_LEANING = 25.0
NEIGHBOURS = 15
BLOCK_EXAMPLES = 32
# Votes that the share of toxic examples has beside the neighbours.
PRIOR_VOTES = 1.0

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_AGAIN = np.uint64(1 << 63)


def word_beginnings(text: bytes) -> np.ndarray:
    """Sorted codes of the first 4, 6 and 7 bytes of every word in small letters; one that recurs has a second code.

    Words are runs of letters and non-ASCII characters.  The code is the bytes themselves, so no
    two beginnings share one; a word with fewer bytes begins with itself.
    """
    spaced = text.translate(_WORD_BYTES) + b" " * 8
    edges = np.flatnonzero(np.diff(np.frombuffer(spaced, np.uint8) != 32, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    first = np.ndarray((len(spaced) - 7,), "<u8", spaced, strides=(1,))[starts]
    codes = [(first & np.uint64((1 << 32) - 1))[sizes >= 4]]
    codes += [(first & np.uint64((1 << 8 * most) - 1))[sizes >= most] for most in (6, 7)]
    short = sizes < 4
    codes.append(first[short] & (np.uint64(1) << (8 * sizes[short]).astype(np.uint64)) - np.uint64(1))
    found, counts = np.unique(np.concatenate(codes), return_counts=True)
    return np.concatenate([found, found[counts > 1] | _AGAIN])


@dataclass(frozen=True)
class Examples:
    """Labelled examples as an inverted index over ``terms``.

    Examples with the same terms are one entry with counts of all (``seen``) and of toxic ones,
    and the smallest of their ``keys``.  Entry ``i`` has the terms
    ``entry_terms[entry_starts[i]:entry_starts[i + 1]]``.  ``plain_rate`` is the share of toxic
    ones among examples without terms.
    """

    terms: np.ndarray
    idf: np.ndarray
    entry_terms: np.ndarray
    entry_starts: np.ndarray
    seen: np.ndarray
    toxic: np.ndarray
    keys: list
    base_rate: float
    plain_rate: float

    @classmethod
    def index(cls, terms: np.ndarray, vectors: list[tuple[list[int], int, int, object]]) -> Examples:
        """``vectors`` are (sorted term numbers, examples, toxic examples, key), each list of numbers once."""
        total, toxic = sum(v[1] for v in vectors), sum(v[2] for v in vectors)
        base_rate = (toxic + 1) / (total + 2)
        plain = next((v for v in vectors if not v[0]), ([], 0, 0, None))
        holders = np.zeros(len(terms))
        for found, seen, *_ in vectors:
            holders[found] += seen
        idf = np.log((1 + total) / (1 + holders)) + 1
        # Entries with the same rarest term come together, so that few blocks have each term.
        vectors = sorted((v for v in vectors if v[0]), key=lambda v: (max(v[0], key=lambda t: (idf[t], t)), v[0]))
        sizes = np.array([len(v[0]) for v in vectors], np.int64)
        return cls(terms, idf, np.array([t for v in vectors for t in v[0]], np.int64), np.append(0, np.cumsum(sizes)),
                   np.array([v[1] for v in vectors], float), np.array([v[2] for v in vectors], float),
                   [v[3] for v in vectors], base_rate, (plain[2] + PRIOR_VOTES * base_rate) / (plain[1] + PRIOR_VOTES))

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries and weights by term, and where each term's postings start."""
        entries = np.repeat(np.arange(len(self.seen)), np.diff(self.entry_starts))
        squares = np.bincount(entries, self.idf[self.entry_terms] ** 2, len(self.seen))
        weights = self.idf[self.entry_terms] / np.sqrt(squares[entries])
        order = np.argsort(self.entry_terms, kind="stable")
        starts = np.searchsorted(self.entry_terms[order], np.arange(len(self.terms) + 1))
        return entries[order], weights[order], starts

    @cached_property
    def block_maxima(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each term: its blocks, the highest weight in each, and where the block's postings start."""
        entries, weights, starts = self.postings
        maxima = []
        for start, end in zip(starts[:-1], starts[1:]):
            blocks = entries[start:end] // BLOCK_EXAMPLES
            first = np.flatnonzero(np.diff(blocks, prepend=-1))
            highest = np.maximum.reduceat(weights[start:end], first) if end > start else weights[:0]
            maxima.append((blocks[first], highest, np.append(start + first, end)))
        return maxima

    def nearest(self, found: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` entries most similar to a text with the terms ``found``, and the cosines.

        Between equally similar entries the first in the index is taken; entries without a common
        term are never returned.
        """
        if not len(found) or not len(self.seen):
            return np.zeros(0, np.int64), np.zeros(0)
        entries, weights, _ = self.postings
        query = self.idf[found] / np.sqrt((self.idf[found] ** 2).sum())
        bound = np.zeros(-(-len(self.seen) // BLOCK_EXAMPLES))
        for term, weight in zip(found, query):
            blocks, highest, _ = self.block_maxima[term]
            bound[blocks] += weight * highest
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        similar = np.zeros(len(bound) * BLOCK_EXAMPLES)
        needed, done, step = 0.0, 0, max(1, -(-2 * count // BLOCK_EXAMPLES))
        # The best blocks first; the rest only where their bound reaches the worst of the best so far.
        while done < len(order) and bound[order[done]] >= needed * (1 - 1e-9):
            part = order[done:done + step]
            part = part[bound[part] >= needed * (1 - 1e-9)]
            wanted = np.zeros(len(bound), bool)
            wanted[part] = True
            for term, weight in zip(found, query):
                blocks, _, starts = self.block_maxima[term]
                for at in np.flatnonzero(wanted[blocks]):
                    rows = slice(starts[at], starts[at + 1])
                    similar[entries[rows]] += weight * weights[rows]
            done, step = done + step, step * 4
            if np.count_nonzero(similar) >= count:
                needed = np.partition(similar, -count)[-count]
        best = np.flatnonzero((similar > 0) & (similar >= needed))
        # Rounding must not decide between equal entries.
        best = best[np.lexsort((best, -similar[best].round(9)))][:count]
        return best, similar[best]

    def score(self, found: np.ndarray) -> tuple[float, list]:
        """The probability of being toxic for a text with the terms ``found``, and the keys of the nearest examples.

        A vote weighs the more, the nearer its entry is, and the more examples the entry stands for.
        """
        entries, cosines = self.nearest(found)
        if not len(entries):
            return self.plain_rate, []
        votes = self.seen[entries] / (0.05 + np.maximum(0, 1 - cosines)) * 0.05
        toxic = votes @ (self.toxic[entries] / self.seen[entries])
        return float((toxic + PRIOR_VOTES * self.base_rate) / (votes.sum() + PRIOR_VOTES)), [self.keys[i] for i in entries]

    def terms_of(self, text: bytes) -> np.ndarray:
        """The numbers of the terms in a text."""
        codes = word_beginnings(text)
        at = np.searchsorted(self.terms, codes)
        at[at == len(self.terms)] = 0
        return np.sort(at[self.terms[at] == codes]) if len(self.terms) else np.zeros(0, np.int64)


def learn_examples(docs: DataFrame, marks: DataFrame, usable: Column | None = None, key: str = "doc_id",
                   text: str = "text", rows: int = EXAMPLES) -> Examples:
    """Index the documents that ``marks`` (``key``, ``toxic`` 0 or 1) labels and for which ``usable`` holds.

    Of more than ``rows`` labels those with the smallest hashes of their keys are used.  Missing
    labels and keys are left out; a key labelled twice counts as toxic if either label says so, and
    of two texts with one key the smaller is taken.
    """
    labels = marks.where(F.col("toxic").isNotNull() & F.col(f"`{key}`").isNotNull())
    if usable is not None:
        labels = labels.where(usable)
    chosen = (labels.groupBy(F.col(f"`{key}`").alias("key")).agg(F.max("toxic").cast("bigint").alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    marked = stored(texts.join(F.broadcast(chosen), "key").groupBy("key", "toxic").agg(F.min("text").alias("text")), "examples")
    terms = _leaning_terms(marked)
    finder = Examples.index(terms, [])

    def describe(column: pa.Array):
        return [[finder.terms_of(t).tolist() for t in byte_texts(column)]]

    vectors = (annotate(marked, "text", describe, "terms array<bigint>").groupBy("terms")
               .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic"), F.min("key").alias("key")))
    return Examples.index(terms, sorted(((r["terms"], r["seen"], r["toxic"], r["key"]) for r in vectors.collect()),
                                        key=lambda v: v[0]))


def _leaning_terms(marked: DataFrame) -> np.ndarray:
    """Codes of the beginnings that toxic examples have much more often than others, in ascending order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_beginnings(t) for t in byte_texts(batch.column(1))]
            toxic = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            codes, at = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "code": codes.view(np.int64), "seen": np.bincount(at, minlength=len(codes)),
                "toxic": np.bincount(at, toxic, len(codes)).astype(np.int64)})

    total = marked.agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic")).first()
    share = (total["toxic"] or 0) / max(1, total["seen"])
    if not 0 < share < 1:
        return np.zeros(0, np.uint64)
    counts = (marked.select("toxic", "text").mapInArrow(count, "code bigint, seen bigint, toxic bigint")
              .groupBy("code").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")))
    excess = F.col("toxic") - F.col("seen") * share
    leaning = excess * excess / (F.col("seen") * share * (1 - share))
    terms = (counts.where((excess > 0) & (F.col("toxic") >= LEAST_TOXIC)).withColumn("leaning", leaning)
             .where(F.col("leaning") >= LEAST_LEANING).orderBy(F.desc("leaning"), "code").limit(MOST_TERMS).collect())
    return np.sort(np.array([r["code"] for r in terms], np.int64).view(np.uint64))


def score_toxicity(docs: DataFrame, examples: Examples, text: str = "text", key_type: str = "bigint") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence``, the keys of the nearest labelled examples, nearest first.

    A text without any term, such as a null or empty one, gets the share of toxic ones among
    examples of that kind and no evidence.  Without examples every text gets 0.5.  Columns of ``docs``
    with the names of the results are replaced.
    """
    def judge(column: pa.Array):
        known: dict[bytes, tuple[float, list]] = {}
        found = []
        for value in byte_texts(column):
            terms = examples.terms_of(value)
            name = terms.tobytes()
            if name not in known:
                known[name] = examples.score(terms)
            found.append(known[name])
        return [score for score, _ in found], [keys for _, keys in found]

    return annotate(docs, text, judge, f"toxicity double, evidence array<{key_type}>")
