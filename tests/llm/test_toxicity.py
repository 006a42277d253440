"""Toxicity by nearest examples.  All texts and labels are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from salesyard.llm import toxicity

from .test_corpus_jobs import ODD_TEXTS, prose

MARKED = ["grumbling", "grumbled", "snarly", "snarling", "sourpuss"]


def sample(seed):
    """A text and whether it is marked: such texts have invented words that other texts rarely have."""
    pick = random.Random(seed)
    words = prose(seed, pick.randrange(5, 80)).split()
    marked = seed % 4 == 0
    for _ in range(pick.randrange(2, 5) if marked else seed % 17 == 1):
        words.insert(pick.randrange(len(words)), pick.choice(MARKED))
    return " ".join(words), int(marked)


def plain_nearest(examples, found, count):
    """Cosines with every entry, one by one."""
    def vector(terms):
        values = {t: examples.idf[t] for t in terms}
        norm = sum(v * v for v in values.values()) ** 0.5
        return {t: v / norm for t, v in values.items()}

    query, hits = vector(found), []
    for i, (start, end) in enumerate(zip(examples.entry_starts, examples.entry_starts[1:])):
        entry = vector(examples.entry_terms[start:end])
        cosine = sum(w * entry.get(t, 0) for t, w in query.items())
        if cosine:
            hits.append((-round(cosine, 9), i))
    return sorted(hits)[:count]


def test_search_equals_comparing_every_example():
    pick = random.Random(8)
    terms = np.arange(1, 60, dtype=np.uint64)
    sets = {tuple(sorted(pick.sample(range(59), pick.choice([1, 2, 3, 9])))) for _ in range(700)}
    examples = toxicity.Examples.index(terms, [(list(s), pick.randrange(1, 4), 1, i) for i, s in enumerate(sorted(sets))])
    for _ in range(80):
        found = np.array(sorted(pick.sample(range(59), pick.randrange(1, 8))))
        entries, cosines = examples.nearest(found, 10)
        assert [(-round(c, 9), i) for i, c in zip(entries.tolist(), cosines.tolist())] == plain_nearest(examples, found, 10)


def test_beginnings_of_words():
    codes = toxicity.word_beginnings("Cat, catalogue! CAT \u00e9t\u00e9".encode())
    texts = [(int(c & ~toxicity._AGAIN).to_bytes(8, "little").rstrip(b"\0").decode(errors="replace"), bool(c & toxicity._AGAIN))
             for c in codes]
    assert sorted(texts) == [("cat", False), ("cat", True), ("cata", False), ("catalo", False), ("catalog", False),
                             ("\u00e9t\ufffd", False)]


def test_labels_are_learned_and_held_out_ones_found(spark):
    rows = [(i, *sample(i)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(4)
    examples = toxicity.learn_examples(table.drop("toxic"), table.drop("text"), F.col("doc_id") % 3 != 0)
    scored = toxicity.score_toxicity(table, examples).collect()
    held = [r for r in scored if r["doc_id"] % 3 == 0]
    right = [(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in held]
    assert np.mean(right) > 0.95
    assert np.mean([(r["toxicity"] - r["toxic"]) ** 2 for r in held]) < 0.05
    assert all(key % 3 for r in scored for key in r["evidence"])


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS * 2)], "doc_id bigint, text string, toxicity string")
    nothing = spark.createDataFrame([], "doc_id bigint, toxic int")
    unlabelled = toxicity.score_toxicity(docs, toxicity.learn_examples(docs, nothing)).collect()
    assert {r["toxicity"] for r in unlabelled} == {0.5}
    marks = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (None, 1), (4, None), (99, 1), (7, 0)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_examples(docs, marks)).collect()
    assert len(scored) == len(docs.collect()) and all(0 < r["toxicity"] < 1 for r in scored)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_examples(docs, marks)).collect() == []
