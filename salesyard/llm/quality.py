"""Document quality from weak labels.

Several heuristics look at each document and vote good, bad or nothing.  Their votes overlap
and disagree; expectation-maximisation estimates how accurate each one is from the agreement
alone, and so gives every vote pattern a probability of being good.  Noise and repetition are
defects of different kinds with a label model each.  The resulting soft labels train a
linear scorer over hashed byte trigrams and repeated words, which judges every document.

A second label model of the same kind combines word lists into a probability that a document
is abusive.  The lists are English; for other languages, and for words not listed, a labeller is
fitted on documents that people have marked as toxic.  Both together label the texts that train a
linear scorer over the beginnings of words, which judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import annotate, byte_texts, stored

GOOD, BAD, ABSTAIN = 1, -1, 0
FEATURE_BITS = 11
# Repetition says nothing about texts with fewer words.
FEWEST_WORDS = 10
# The scorer is fitted on at most this many documents; all documents are labelled and scored.
TRAINING_ROWS = 8000
# The labeller for abuse is fitted on at most this many documents marked by people.
MARKED_ROWS = 8000
# Words count by their first so many bytes, so that inflected forms count together.
START_BYTES = (4, 6, 8)
START_BITS = 15
# How far a word start must lean towards abusive texts to be used: its squared standard score.
LEAST_LEANING = 20
# How strongly the scorers' weights are kept small, and when and after how many steps fitting ends.
RIDGE, TOLERANCE, MOST_STEPS = 1e-3, 1e-3, 25
# Each step reads the bounded sample again, in so many tasks.
FIT_TASKS = 16

#: Words that insult people.
INSULTS = ["clown", "idiot", "imbecile", "jerk", "loser", "moron", "scum"]
#: Words that show contempt.
CONTEMPT = ["dumb", "pathetic", "ridiculous", "stupid", "useless", "worthless"]
#: Words that show disgust.
DISGUST = ["disgusting", "filth", "garbage", "repulsive", "revolting", "scum", "trash"]

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_SMALL = np.zeros(256, bool)
_SMALL[97:123] = True
_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#$%&*+<=>@[\\]^_`{|}~"]] = True
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _vote(share: float, good_below: float, bad_above: float) -> int:
    return GOOD if share < good_below else BAD if share > bad_above else ABSTAIN


def repetition(words: list[bytes]) -> tuple[float, float]:
    """The share of words that equal the word before, and of word pairs that occurred before."""
    follow = max(1, len(words) - 1)
    return sum(map(eq, words, words[1:])) / follow, 1 - len(set(zip(words, words[1:]))) / follow


def noise_votes(text: bytes) -> list[int]:
    """Votes on symbols, capitals, exclamation marks, letterless words and letters."""
    codes = np.frombuffer(text, np.uint8)
    visible = len(codes) - int(_BLANKS[codes].sum())
    if not visible:
        return [ABSTAIN] * 5
    letters, capitals, small, symbols = (int(t[codes].sum()) for t in (_LETTERS, _CAPITALS, _SMALL, _SYMBOLS))
    words = text.split()
    letterless = sum(not any(map(_LETTERS.__getitem__, w)) for w in words if len(w) < 4)
    return [
        _vote(symbols / visible, 0.01, 0.04),
        _vote(capitals / max(1, capitals + small), 0.15, 0.3) if capitals + small else ABSTAIN,
        _vote(text.count(b"!") / len(words), 0.02, 0.1),
        _vote(letterless / len(words), 0.03, 0.1),
        _vote(1 - letters / visible, 0.12, 0.25),
    ]


def repetition_votes(text: bytes) -> list[int]:
    """Votes on words that repeat the one before, repeated word pairs and repeated lines."""
    words = text.split()
    if len(words) < FEWEST_WORDS:
        return [ABSTAIN] * 3
    repeated, pairs = repetition(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        _vote(repeated, 0.05, 0.2),
        _vote(pairs, 0.3, 0.5),
        _vote(1 - len(set(lines)) / len(lines), 0.1, 0.4) if len(lines) > 3 else ABSTAIN,
    ]


_ABUSE_LISTS = [frozenset(w.encode() for w in words)
                for words in (INSULTS, CONTEMPT, DISGUST, INSULTS + CONTEMPT, INSULTS + DISGUST, CONTEMPT + DISGUST)]


def abuse_votes(text: bytes) -> list[int]:
    """For each word list and each two of them together, BAD if the text has a listed word, else GOOD."""
    words = set(text.translate(_WORD_BYTES).split())
    return [GOOD if words.isdisjoint(listed) else BAD for listed in _ABUSE_LISTS]


@dataclass(frozen=True)
class LabelModel:
    """How often each labeller that votes says BAD or GOOD, on bad (row 0) and on good documents (row 1)."""

    prior: float
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
        """Expectation-maximisation over distinct vote patterns and how many documents have each."""
        good = np.where((votes == BAD).any(axis=1), 0.2, 0.95)
        for _ in range(rounds):
            weight = np.stack([(1 - good) * counts, good * counts])
            rates = np.stack([weight @ (votes == v) for v in (BAD, GOOD)], axis=2) + 0.1
            model = cls(float((weight[1].sum() + 1) / (counts.sum() + 2)), rates / rates.sum(axis=2, keepdims=True))
            good = model.probability(votes)
        return model

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """The probability of being good for each vote pattern; a labeller that abstains says nothing."""
        odds = np.log(self.rates[1] / self.rates[0])
        evidence = (votes == BAD) @ odds[:, 0] + (votes == GOOD) @ odds[:, 1]
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + evidence, -500, 500)))


def fit_label_model(voted: DataFrame, votes: str) -> LabelModel:
    """Fit on the votes of all rows; the driver sees one row per distinct pattern, 3 to the number of labellers at most."""
    patterns = voted.groupBy(votes).count().orderBy(votes).collect()
    if not patterns:
        return LabelModel(0.5, np.full((2, 1, 2), 0.5))
    return LabelModel.fit(np.array([p[0] for p in patterns]), np.array([p["count"] for p in patterns], float))


def trigram_buckets(codes: np.ndarray) -> np.ndarray:
    """The hashed bucket of every three consecutive bytes."""
    codes = codes.astype(np.uint32)
    mixed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - FEATURE_BITS)


def features(text: bytes) -> np.ndarray:
    """The share of each bucket among a text's trigrams, then its two shares of ``repetition``."""
    codes = np.frombuffer(text, np.uint8)
    counts = np.zeros((1 << FEATURE_BITS) + 2)
    for at in range(0, len(codes) - 2, 65536):
        counts[:-2] += np.bincount(trigram_buckets(codes[at:at + 65538]), minlength=1 << FEATURE_BITS)
    counts /= max(1, len(codes) - 2)
    if len(words := text.split()) >= FEWEST_WORDS:
        counts[-2:] = repetition(words)
    return counts


@dataclass(frozen=True)
class LinearScorer:
    """Logistic scorer over the ``features`` of a text."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: DataFrame) -> LinearScorer:
        """Fit on texts with soft labels ``good``."""
        def describe(column: pa.Array):
            rows = [features(t).astype(np.float32) for t in byte_texts(column)]
            return [pa.FixedSizeListArray.from_arrays(np.concatenate(rows), len(rows[0])).cast(pa.list_(pa.float32()))]

        table = annotate(examples.select("text", "good"), "text", describe, "features array<float>")
        return cls(*fit_logistic(table.select(array_to_vector("features").alias("features"), "good"), "good",
                                 (1 << FEATURE_BITS) + 2))

    def score(self, text: bytes) -> float:
        """The probability of being good; a text under three bytes has no trigram and gets 0.5."""
        if len(text) < 3:
            return 0.5
        return float(1 / (1 + np.exp(-np.clip(features(text) @ self.weights + self.bias, -500, 500))))


def word_starts(text: bytes) -> np.ndarray:
    """The hashed buckets of the first 4, 6 and 8 bytes of every word, in small letters."""
    codes = text.translate(_WORD_BYTES) + b" " * 8
    edges = np.flatnonzero(np.diff(np.frombuffer(codes, np.uint8) != 32, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    first = np.ndarray((len(codes) - 7,), "<u8", codes, strides=(1,))[starts]
    buckets = []
    for most in START_BYTES:
        unused = (8 * (8 - np.minimum(sizes, most))).astype(np.uint64)
        mixed = (first << unused) * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ mixed >> np.uint64(32)) + np.uint64(most)) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(64 - START_BITS)).astype(np.int64))
    return np.concatenate(buckets)


def start_codes(text: bytes) -> np.ndarray:
    """The buckets of ``word_starts`` that occur, then those that occur again, numbered after all others."""
    found, counts = np.unique(word_starts(text), return_counts=True)
    return np.concatenate([found, found[counts > 1] + (1 << START_BITS)])


@dataclass(frozen=True)
class AbuseScorer:
    """Logistic scorer over the word starts that lean towards abusive texts.

    ``weights`` has a row for starts that occur and one for those that occur again.
    """

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: DataFrame) -> AbuseScorer:
        """Fit on texts with soft labels ``abusive``; without two classes or leaning starts nothing is abusive."""
        examples = examples.select("text", "abusive")
        chosen = leaning_starts(examples)
        weights = np.zeros(2 << START_BITS)
        if not len(chosen):
            return cls(weights.reshape(2, -1), -np.inf)

        def describe(column: pa.Array):
            return [[np.intersect1d(start_codes(t), chosen).astype(str).tolist() for t in byte_texts(column)]]

        table = annotate(examples, "text", describe, "starts array<string>")
        vectors = CountVectorizerModel.from_vocabulary([str(c) for c in chosen], "starts", "features")
        weights[chosen], bias = fit_logistic(vectors.transform(table), "abusive", len(chosen))
        return cls(weights.reshape(2, -1), bias)

    @cached_property
    def used(self) -> np.ndarray:
        return self.weights.any(axis=0)

    def score(self, text: bytes) -> float:
        """The probability of being abusive."""
        buckets = word_starts(text)
        used, counts = np.unique(buckets[self.used[buckets]], return_counts=True)
        return self.probability(self.weights[0, used].sum() + self.weights[1, used[counts > 1]].sum())

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(evidence + self.bias, -500, 500))))


def leaning_starts(examples: DataFrame) -> np.ndarray:
    """The ``start_codes`` that texts with a high label ``abusive`` have much more often than others.

    Tasks send sums per code, so at most one row for each of the hash's buckets reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, abusive = np.zeros(2 << START_BITS), np.zeros(2 << START_BITS)
        for batch in batches:
            for text, label in zip(byte_texts(batch.column(0)), batch.column(1).to_pylist()):
                codes = start_codes(text)
                seen[codes] += 1
                abusive[codes] += label
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"code": used, "seen": seen[used], "abusive": abusive[used]})

    total = examples.agg(F.count("*").alias("rows"), F.sum("abusive").alias("abusive")).first()
    share = (total["abusive"] or 0) / max(1, total["rows"])
    if not 0 < share < 1:
        return np.zeros(0, np.int64)
    sums = (examples.mapInArrow(add, "code bigint, seen double, abusive double")
            .groupBy("code").agg(F.sum("seen").alias("seen"), F.sum("abusive").alias("abusive")))
    excess = F.col("abusive") - F.col("seen") * share
    spread = F.greatest(F.col("seen") * share * (1 - share) * (1 - F.col("seen") / total["rows"]), F.lit(0.5))
    chosen = sums.where((excess > 0) & (excess * excess > LEAST_LEANING * spread)).select("code").orderBy("code")
    return np.array([r["code"] for r in chosen.collect()], np.int64)


def fit_logistic(rows: DataFrame, label: str, size: int) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and the bias, from a soft ``label`` (0 to 1), both classes weighing the same.

    Spark's solver keeps the rows on the executors; only sums per feature reach the driver.
    """
    total = rows.agg(F.count("*").alias("rows"), F.sum(label).alias("ones")).first()
    if not total["rows"] or not 0 < total["ones"] < total["rows"]:
        return np.zeros(size), 0.0
    # Each row counts for both classes, as much as its label says.
    sides = [F.struct(F.lit(float(side)).alias("side"), (share * (total["rows"] / (2 * whole))).alias("weight"))
             for side, share, whole in ((1, F.col(label), total["ones"]),
                                        (0, 1 - F.col(label), total["rows"] - total["ones"]))]
    both = rows.select("features", F.explode(F.array(*sides)).alias("label")).select("features", "label.*").where("weight > 0").coalesce(FIT_TASKS)
    model = LogisticRegression(labelCol="side", weightCol="weight", regParam=RIDGE, tol=TOLERANCE,
                               maxIter=MOST_STEPS).fit(both)
    return model.coefficients.toArray(), float(model.intercept)


def fit_marked(docs: DataFrame, marks: DataFrame, text: str, key: str, rows: int) -> AbuseScorer:
    """Fit on the documents of the ``rows`` marks with the smallest hashes of their keys."""
    chosen = (marks.where(F.col("toxic").isNotNull()).groupBy(F.col(f"`{key}`").alias("__key"))
              .agg(F.max("toxic").cast("double").alias("abusive")).orderBy(F.xxhash64("__key"), "__key").limit(rows))
    marked = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "__key")
    return AbuseScorer.fit(stored(marked.groupBy("__key", "abusive").agg(F.min("text").alias("text")), "marked-texts"))


def judge_quality(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS,
                  marks: DataFrame | None = None, key: str = "doc_id", marked_rows: int = MARKED_ROWS) -> DataFrame:
    """Add ``quality`` and ``abuse`` (probabilities) and ``accepted`` to each document.

    Accepted documents score at least 0.5 in quality and under 0.5 in abuse.  Null and very
    short texts carry no evidence and are accepted.  The scorers are fitted on the
    ``training_rows`` texts with the smallest hashes; repeated texts have equal results.

    ``marks`` (``key``, ``toxic`` 0 or 1) says which of some documents people found toxic;
    at most ``marked_rows`` of them are used.  Without it, abuse is learned from the word lists.
    A text with listed words is never less abusive than the lists say.
    """
    def vote(column: pa.Array):
        texts = list(byte_texts(column))
        return [[labels(t) for t in texts] for labels in (noise_votes, repetition_votes, abuse_votes)]

    texts = docs.select(F.col(f"`{text}`").alias("text"))
    fields = "noise array<int>, repetition array<int>, abuse array<int>"
    voted = stored(annotate(texts.withColumn("hash", F.xxhash64("text")), "text", vote, fields).drop("text"), "votes")
    noise, repeats, abuse = (fit_label_model(voted, kind) for kind in ("noise", "repetition", "abuse"))
    marked = fit_marked(docs, marks, text, key, marked_rows) if marks is not None else None
    scorer, abuse_scorer = _fit_scorers(texts, voted, noise, repeats, abuse, marked, training_rows)

    def judge(column: pa.Array):
        texts = list(byte_texts(column))
        good = np.array([scorer.score(t) for t in texts])
        votes = np.array([abuse_votes(t) for t in texts])
        abusive = np.maximum(1 - abuse.probability(votes), [abuse_scorer.score(t) for t in texts])
        return good, abusive, (good >= 0.5) & (abusive < 0.5)

    return annotate(docs, text, judge, "quality double, abuse double, accepted boolean")


def _fit_scorers(texts: DataFrame, voted: DataFrame, noise: LabelModel, repeats: LabelModel, abuse: LabelModel,
                 marked: AbuseScorer | None, rows: int) -> tuple[LinearScorer, AbuseScorer]:
    """Fit on the distinct texts with the smallest hashes, whose votes give their labels."""
    kinds = ["noise", "repetition", "abuse"]
    chosen = voted.groupBy("hash").agg(*[F.first(k).alias(k) for k in kinds]).orderBy("hash").limit(rows)
    sample = (texts.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), "hash")
              .groupBy("hash", *kinds).agg(F.min("text").alias("text")))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clear, fluent, polite = (model.probability(np.array(batch.column(i).to_pylist()))
                                     for i, model in enumerate((noise, repeats, abuse)))
            if marked:
                # The lists and the fitted labeller each see abuse that the other misses.
                polite = polite * [marked.score(t) < 0.5 for t in byte_texts(batch.column(3))]
            yield pa.RecordBatch.from_pydict({"text": batch.column(3), "good": clear * fluent, "abusive": 1 - polite})

    examples = stored(sample.select(*kinds, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        label, "text string, good double, abusive double"), "labelled-texts")
    return LinearScorer.fit(examples), AbuseScorer.fit(examples)
