"""Language-model scores by masked pseudo-likelihood.

A small network predicts each word from the words on both sides of it, as if the word itself
were masked.  The sum of those log-probabilities scores a document.

The network predicts one of a fixed number of buckets that words are hashed into.  Its output is
a two-step softmax: first the group of the bucket, then the bucket in its group, so a prediction
costs two small softmaxes instead of one over all buckets.  How likely a bucket stands for this
very word comes from the counts of all words of the corpus, a table that grows with it.

Training passes over all documents: every partition starts from the
shared weights and learns from all its words, and the results are averaged by word count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import annotate, attach, byte_texts, stored

GROUPS = 32
GROUP_WORDS = 32
WIDTH = 16
REACH = 2
ROUNDS = 1
STEP_WORDS = 8192
# Text that is hashed at once; a word that is longer counts as several.
SLICE_BYTES = 1 << 16
# The counts of this many words, the most frequent, go to every task; all others are joined.
FREQUENT_WORDS = 200_000

WORDS = GROUPS * GROUP_WORDS
NOTHING = WORDS


class WordHasher:
    """Keys and buckets of the words of a text, from a polynomial hash of their bytes."""

    factor = 0x9E3779B97F4A7C15

    def __init__(self):
        self.powers = np.cumprod(np.full(SLICE_BYTES + 1, self.factor, np.uint64))
        self.inverse = np.cumprod(np.full(SLICE_BYTES + 1, pow(self.factor, -1, 1 << 64), np.uint64))
        self.blank = np.zeros(256, bool)
        self.blank[[9, 10, 11, 12, 13, 32]] = True

    def __call__(self, text: bytes) -> np.ndarray:
        return buckets(self.keys(text))

    def keys(self, text: bytes) -> np.ndarray:
        """A 64-bit key for each word, which tells it from all others."""
        parts, at = [np.zeros(0, np.int64)], 0
        while at < len(text):
            codes = np.frombuffer(text, np.uint8, min(SLICE_BYTES, len(text) - at), at)
            blank = self.blank[codes]
            if at + len(codes) < len(text) and blank.any():
                cut = int(np.flatnonzero(blank)[-1]) + 1
                codes, blank = codes[:cut], blank[:cut]
            edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
            starts, ends = edges[::2], edges[1::2]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * self.powers[:len(codes)])])
            mixed = (sums[ends] - sums[starts]) * self.inverse[starts]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(self.factor)
            parts.append(mixed.view(np.int64))
            at += len(codes)
        return np.concatenate(parts)


def buckets(keys: np.ndarray) -> np.ndarray:
    """The bucket of each word key."""
    return (keys.view(np.uint64) >> np.uint64(33)).astype(np.int64) % WORDS


def padded(texts: list[np.ndarray]) -> np.ndarray:
    """Word numbers of several texts with ``REACH`` times ``NOTHING`` around each."""
    gap = np.full(REACH, NOTHING)
    return np.concatenate([gap, *(part for words in texts for part in (words, gap))])


@dataclass
class WindowNetwork:
    """Embeddings of the words to the left and right, and the weights of the two softmax steps."""

    left: np.ndarray
    right: np.ndarray
    group: np.ndarray
    group_bias: np.ndarray
    member: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def initial(cls) -> WindowNetwork:
        random = np.random.default_rng(0)
        shapes = [(WORDS + 1, WIDTH), (WORDS + 1, WIDTH), (WIDTH, GROUPS), (GROUPS,),
                  (GROUPS, WIDTH, GROUP_WORDS), (GROUPS, GROUP_WORDS)]
        return cls(*(random.normal(0, 0.1, s).astype(np.float32) * (len(s) > 1) for s in shapes))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()])

    def filled(self, values: np.ndarray) -> WindowNetwork:
        """A network of this shape with the weights ``values``."""
        cuts = np.cumsum([a.size for a in self.arrays()])[:-1]
        return WindowNetwork(*(v.reshape(a.shape).astype(np.float32)
                               for v, a in zip(np.split(values, cuts), self.arrays())))

    def context(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The hidden state at positions ``at``, from the words around but not at them."""
        total = sum((self.left[words[at - d]] + self.right[words[at + d]]) / np.float32(d) for d in range(1, REACH + 1))
        return np.tanh(total)

    def log_probabilities(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log-probability of the word at each position."""
        hidden, target = self.context(words, at), words[at]
        result = _chosen(self.group, self.group_bias, hidden, target // GROUP_WORDS)
        for g, rows in _by_group(target):
            result[rows] += _chosen(self.member[g], self.member_bias[g], hidden[rows], target[rows] % GROUP_WORDS)
        return result

    def gradient(self, words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """The mean gradient of the log-probabilities at positions ``at``."""
        hidden, target = self.context(words, at), words[at]
        error = _errors(self.group, self.group_bias, hidden, target // GROUP_WORDS)
        back = error.T @ self.group.T
        member, member_bias = np.zeros_like(self.member), np.zeros_like(self.member_bias)
        for g, rows in _by_group(target):
            near = hidden[rows]
            inner = _errors(self.member[g], self.member_bias[g], near, target[rows] % GROUP_WORDS)
            member[g], member_bias[g] = (inner @ near).T, inner.sum(axis=1)
            back[rows] += inner.T @ self.member[g].T
        back *= 1 - hidden ** 2
        # What a position's embeddings owe to the predictions on either side of it.
        spread = np.zeros((len(words) - 2 * REACH, WIDTH), np.float32)
        spread[at - REACH] = back
        cells = (words[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        sides = []
        for sign in (-1, 1):
            owed = np.zeros((len(words), WIDTH), np.float32)
            for d in range(1, REACH + 1):
                owed[sign * d + REACH:sign * d + len(words) - REACH] += spread / np.float32(d)
            sides.append(np.bincount(cells, owed.ravel(), (WORDS + 1) * WIDTH).reshape(WORDS + 1, WIDTH))
        found = [*sides, (error @ hidden).T, error.sum(axis=1), member, member_bias]
        return [(g / len(at)).astype(np.float32) for g in found]


def _powers(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores less their maximum, and their exponentials, with a column per row of ``hidden``."""
    scores = weights.T @ hidden.T + bias[:, None]
    scores -= scores.max(axis=0)
    return scores, np.exp(scores)


def _chosen(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log-probabilities of the choices by softmax."""
    scores, powers = _powers(weights, bias, hidden)
    return scores[choice, np.arange(len(choice))] - np.log(powers.sum(axis=0))


def _errors(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """One for each choice, less the softmax probabilities."""
    _, powers = _powers(weights, bias, hidden)
    powers /= -powers.sum(axis=0)
    powers[choice, np.arange(len(choice))] += 1
    return powers


def _by_group(target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, with the places of its words."""
    group = (target // GROUP_WORDS).astype(np.int16)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
    return ((g, order[cuts[g]:cuts[g + 1]]) for g in range(GROUPS) if cuts[g] < cuts[g + 1])


class Learner:
    """Improves a network step by step, each weight at a rate that falls with its past gradients."""

    def __init__(self, network: WindowNetwork, rate: float = 0.1):
        self.network, self.rate = network, rate
        self.seen = [np.full_like(a, 1e-6) for a in network.arrays()]
        self.words = 0

    def learn(self, words: np.ndarray) -> None:
        positions = np.flatnonzero(words != NOTHING)
        for start in range(0, len(positions), STEP_WORDS):
            at = positions[start:start + STEP_WORDS]
            first = at[0] - REACH
            gradient = self.network.gradient(words[first:at[-1] + REACH + 1], at - first)
            for weights, past, change in zip(self.network.arrays(), self.seen, gradient):
                past += change ** 2
                weights += self.rate * change / np.sqrt(past)
        self.words += len(positions)


@dataclass(frozen=True)
class LanguageModel:
    """A network that predicts buckets, and ``word`` (key) and ``count`` of every word of the corpus."""

    network: WindowNetwork
    words: DataFrame


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (key) and ``count`` of every distinct word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in _slices(batch.column(0), 1 << 23):
                found = np.unique(np.concatenate([hasher.keys(t) for t in part]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in found], ["word", "count"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word bigint, count bigint")
    return stored(counted.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def train(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> LanguageModel:
    """A model that has counted every word of ``docs`` and learned from each ``rounds`` times.

    Null and empty texts teach nothing; without any word the network is the initial one.
    """
    network = WindowNetwork.initial()
    for _ in range(rounds):
        start = network

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner, hasher = Learner(start.filled(start.flat())), WordHasher()
            for batch in batches:
                for part in _slices(batch.column(0)):
                    learner.learn(padded([hasher(t) for t in part]))
            if learner.words:
                weights = np.array_split(learner.network.flat(), 16)
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(len(weights)), pa.int32()), pa.array([learner.words] * len(weights)),
                    pa.array(weights, pa.list_(pa.float32()))], ["part", "words", "weights"])

        learned = docs.select(F.col(text).cast("string")).mapInArrow(learn, "part int, words bigint, weights array<float>")
        mean = learned.groupBy("part").applyInPandas(_mean_weights, "part int, weights array<double>").toPandas()
        if len(mean):
            network = network.filled(np.concatenate(mean.sort_values("part")["weights"].tolist()))
    return LanguageModel(network, count_words(docs, text))


def _mean_weights(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean of one part of the weights over all partitions, by their numbers of words."""
    mean = np.average(np.stack(rows["weights"].tolist()), axis=0, weights=rows["words"])
    return pd.DataFrame({"part": [rows["part"].iloc[0]], "weights": [mean]})


def _slices(column: pa.Array, most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Neighbouring texts in lists of about ``most`` bytes."""
    part, size = [], 0
    for text in byte_texts(column):
        part.append(text)
        size += len(text)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def _other_words(docs: DataFrame, text: str, words: DataFrame, frequent: np.ndarray) -> DataFrame:
    """What the words outside ``frequent`` add to each text: ``hash``, ``copies`` of the text, ``added``."""
    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for hashed, value in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                keys = hasher.keys(value)
                found, times = np.unique(keys[~_places(frequent, keys)[1]], return_counts=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), hashed)), pa.array(found),
                                                      pa.array(times)], ["hash", "word", "times"])

    texts = docs.select(_text_hash(text).alias("hash"), F.col(text).cast("string").alias("text"))
    listed = texts.mapInArrow(list_words, "hash bigint, word bigint, times bigint")
    sums = listed.join(words, "word").groupBy("hash").agg(F.sum(F.col("times") * F.log(F.col("count") + 1.0)).alias("sum"))
    copies = texts.groupBy("hash").agg(F.count("*").alias("copies"))
    return stored(sums.join(copies, "hash").select("hash", "copies", (F.col("sum") / F.col("copies")).alias("added")),
                  "other-words")


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def _places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in the sorted ``known``, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    places = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return places, known[places] == keys


def score_documents(docs: DataFrame, model: LanguageModel, text: str = "text",
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (summed over the words) and ``mean_log_likelihood``.

    A word's probability is that of its bucket, times its share of the bucket's words in the
    corpus; every count is raised by one, which leaves a share for words that never occurred.
    Texts without words have a sum of 0 and no mean.
    """
    network = model.network
    top = model.words.orderBy(F.desc("count"), "word").limit(frequent_words).orderBy("word").toArrow()
    frequent = top.column("word").to_numpy()
    gains = np.log(top.column("count").to_numpy() + 1.0)
    bucket = (F.shiftrightunsigned("word", 33) % WORDS).alias("bucket")
    sizes = np.ones(WORDS)
    for number, size in model.words.groupBy(bucket).agg(F.sum(F.col("count") + 1)).collect():
        sizes[number] += size
    losses = np.log(sizes)
    hashers: list[WordHasher] = []

    def compute(column: pa.Array):
        hasher = hashers[0] if hashers else hashers.append(WordHasher()) or hashers[0]
        counts, totals = [], []
        for part in _slices(column):
            keys = [hasher.keys(t) for t in part]
            numbers = [buckets(k) for k in keys]
            words = padded(numbers)
            scores = np.zeros(len(words))
            positions = np.flatnonzero(words != NOTHING)
            for start in range(0, len(positions), STEP_WORDS):
                at = positions[start:start + STEP_WORDS]
                scores[at] = network.log_probabilities(words, at)
            places, known = _places(frequent, np.concatenate(keys))
            scores[positions] -= losses[words[positions]]
            scores[positions[known]] += gains[places[known]]
            sizes = np.array([len(n) for n in numbers])
            sums = np.concatenate([[0.0], np.cumsum(scores)])
            starts = np.cumsum(sizes + REACH) - sizes
            counts.append(sizes)
            totals.append(sums[starts + sizes] - sums[starts])
        return pa.array(np.concatenate(counts)), pa.array(np.concatenate(totals))

    scored = annotate(docs.withColumn("__hash", _text_hash(text)), text, compute, "n_words bigint, log_likelihood double")
    others = _other_words(docs, text, model.words, frequent)
    total = F.col("log_likelihood") + F.coalesce("added", F.lit(0.0))
    kept = [F.col(f"`{c}`") for c in scored.columns if c not in ("__hash", "log_likelihood", "mean_log_likelihood")]
    return (attach(scored, others.withColumnRenamed("hash", "__hash"), "__hash", "copies", F.monotonically_increasing_id())
            .select(*kept, total.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
