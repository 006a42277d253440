"""Benchmark passages in training documents, found by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words; the alphabet is words.  The search
looks at the last two words of a possible occurrence.  A shift table says how far the next
occurrence can be at least, so most document words are never examined.  Where the shift is
zero, the patterns with that suffix are narrowed by their first two words and then compared
directly.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import annotate, byte_texts

WINDOW_WORDS = 13
# Benchmark text searched for at once.  A larger benchmark is searched in several passes.
BLOCK_BYTES = 1 << 20

# A-Z become lower case; other ASCII characters except digits and a-z separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class WordPatterns:
    """Wu-Manber tables for patterns that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[tuple[list[bytes], set[int]]]]] = {}

    def add(self, pattern: list[bytes], item: int) -> None:
        for end in range(self.block, self.length + 1):
            block = b" ".join(pattern[end - self.block:end])
            self.shift[block] = min(self.shift.get(block, self.skip), self.length - end)
        bucket = self.buckets.setdefault(block, {}).setdefault(b" ".join(pattern[:self.block]), [])
        for known, items in bucket:
            if known == pattern:
                items.add(item)
                return
        bucket.append((pattern, {item}))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, set[int]]]:
        """``(start, items)`` of every occurrence, in order."""
        length, block_words, skip, shift = self.length, self.block, self.skip, self.shift
        end = length
        while end <= len(words):
            block = b" ".join(words[end - block_words:end])
            step = shift.get(block, skip)
            if step:
                end += step
                continue
            start = end - length
            prefix = b" ".join(words[start:start + block_words])
            for pattern, items in self.buckets[block].get(prefix, ()):
                if words[start:end] == pattern:
                    yield start, items
            end += 1


def pattern_tables(texts: Iterable[bytes], window: int = WINDOW_WORDS) -> list[WordPatterns]:
    """Search tables for every window of every text, one per pattern length.

    A text with fewer words than ``window`` is one pattern; one without words is none.
    """
    tables: dict[int, WordPatterns] = {}
    for item, text in enumerate(texts):
        words = words_of(text)
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, WordPatterns(length))
            for start in range(len(words) - length + 1):
                table.add(words[start:start + length], item)
    return list(tables.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, non-touching spans that cover the same positions."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    * ``n_words`` bigint: its words;
    * ``hit_spans`` array<struct<start,end>>: word positions inside occurrences, end exclusive;
    * ``n_hit`` bigint: words in them;
    * ``items`` array<string>: distinct ids of the benchmark items with an occurrence, sorted.

    Null, empty or word-less texts have no words and no hits; an empty benchmark hits
    nothing.  Items that repeat count once per id, and items without an id add hits but no
    id.  The benchmark is held in blocks of about ``block_bytes`` of text, one pass each.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    result = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        result = _search(result, text, part, window, first=block == 0)
    return result


def _search(docs: DataFrame, text: str, items: pa.Table, window: int, first: bool) -> DataFrame:
    ids = items.column("item").to_pylist()
    texts = [(t or "").encode() for t in items.column("text").to_pylist()]
    shared = docs.sparkSession.sparkContext.broadcast(texts)
    tables: list[WordPatterns] = []

    def compute(column: pa.Array):
        if not tables:
            tables.extend(pattern_tables(shared.value, window))
        counts, spans, hits, found = [], [], [], []
        for value in byte_texts(column):
            words = words_of(value)
            places, seen = [], set()
            for table in tables:
                for start, matched in table.occurrences(words):
                    places.append((start, start + table.length))
                    seen |= matched
            places = merge_spans(places)
            counts.append(len(words))
            spans.append([{"start": s, "end": e} for s, e in places])
            hits.append(sum(e - s for s, e in places))
            found.append(sorted({ids[i] for i in seen if ids[i] is not None}))
        return counts, spans, hits, found

    fields = "n_words bigint, hit_spans array<struct<start:int,end:int>>, n_hit bigint, items array<string>"
    if first:
        return annotate(docs, text, compute, fields)
    earlier = docs.withColumnsRenamed({"hit_spans": "__spans", "items": "__items"})
    both = annotate(earlier, text, compute, fields)
    return _merge_blocks(both)


def _merge_blocks(df: DataFrame) -> DataFrame:
    """Combine the hits of two benchmark blocks in the same document."""
    spans = F.array_sort(F.concat("__spans", "hit_spans"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    last = lambda acc: F.element_at(acc, -1)
    join = lambda acc, s: F.when(
        (F.size(acc) > 0) & (s["start"] <= F.try_element_at(acc, F.lit(-1))["end"]),
        F.concat(F.slice(acc, 1, F.size(acc) - 1),
                 F.array(F.struct(last(acc)["start"].alias("start"),
                                  F.greatest(last(acc)["end"], s["end"]).alias("end"))))).otherwise(
        F.concat(acc, F.array(s)))
    merged = df.withColumn("hit_spans", F.aggregate(spans, empty, join))
    total = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (merged.withColumn("n_hit", total)
            .withColumn("items", F.array_sort(F.array_union("__items", "items"))).drop("__spans", "__items"))


def contaminated() -> Column:
    """True where at least a twentieth of a document's words, and at least one, are hits."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
