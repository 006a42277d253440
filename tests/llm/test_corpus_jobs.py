"""Each corpus job against a plain version, on small rows that include odd ones.

All texts, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import io
import os
import random
import struct
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesyard.llm import (bm25, contamination, mixing, pii, pseudolikelihood, quality, queries, sharding, simhash,
                           urls, warc)

from . import brute

WORDS = "the of and river stone garden light walks under seven quiet maps old green letter opens".split()


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (pick.choice(["", "", "er", "ing", "s"])) for _ in range(words)) + "."


ODD_TEXTS = [None, "", " \t\n", "one", "Two words", "a\x00b", "\u00c9t\u00e9 \u4e2d\u6587 \U0001f600", "x" * 70_000,
             prose(5, 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd texts, copies, near copies, a repeated row and columns named like results."""
    texts = ODD_TEXTS + [prose(i) for i in range(20)] + [prose(1)] * 5 + [prose(2, 400)[:-1] + f" {w}" for w in WORDS]
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[10:11], "doc_id bigint, text string, source string, part string, "
                                                     "quality string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_fingerprints_and_groups(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = {d: brute.fingerprint(t) for d, t in texts_of(docs).items()}
    roots = brute.components(prints)
    assert len(rows) == docs.count()
    assert all((int(r["fingerprint"], 16), r["component_id"]) == (prints[r["doc_id"]], roots[r["doc_id"]]) for r in rows)
    assert len(set(roots.values())) < len(roots)
    kept = simhash.keep_one_per_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_leaves_hold_every_close_pair(spark):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(600)}
    prints |= {p ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for p in list(prints)[:200]}
    # A chain in which neighbours differ by three bits, and a dense ball.
    prints |= {(1 << 3 * i) - 1 for i in range(20)} | {1 << i for i in range(60)}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    found = simhash.linked_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"), 3, leaf_rows=32).collect()
    roots = brute.components({p: p for p in prints})
    sizes = Counter(roots.values())
    groups = {}
    for r in found:
        groups.setdefault(r["root"], set()).add(r["fingerprint"] & (1 << 64) - 1)
    expected = {}
    for p, root in roots.items():
        if sizes[root] > 1:
            expected.setdefault(root, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_url_rules(spark):
    addresses = [None, "", "no scheme/net/", "http://a.net", "http://a.net/", "HTTP://A.B.NET/x?y=/z#q",
                 "https://example.net/en/1", "https://www.example.net/en", "http://example.com/de/x",
                 "http://notexample.com/de/", "http://x.org/fr/a/b/c", "http://net/?u=://org/fr/", "x://://net/",
                 "http://a.net:80/", "http://\u00c4.net/\n/", "http://" + "a." * 3000 + "net/" + "b/" * 3000]
    pages = spark.createDataFrame([(i, u, "kept", "replaced") for i, u in enumerate(addresses + addresses[4:5])],
                                  "page_id bigint, url string, row string, host string")
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == pages.count() and {r["row"] for r in rows} == {"kept"}
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == brute.url_verdict(r["url"], queries.URL_RULES), r["url"]
    assert {r["verdict"] for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    with pytest.raises(Exception, match="not a rule"):
        urls.judge_urls(pages, spark.createDataFrame([("example.com", "block")], rules.schema)).collect()


def test_personal_data_patterns(spark, docs):
    tricky = ["a@b.co x@y z@@c.de a@b@c.org", "a@b.com_x@y.org,%+@d-e.f-g.", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.0004",
              "4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111110000000", "+1 (555) 010-2345 +12 +1 22 333 4444 5",
              "\U0001f600 me@example.org", "@", "9" * 50_000, "a" * 50_000 + "@", "1." * 20_000]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(tricky)], "doc_id bigint, text string")
    found = pii.find_personal_data(more.unionByName(docs.select("doc_id", "text"))).collect()
    for row in found:
        assert [tuple(s) for s in row["pattern_spans"]] == brute.personal_data(row["text"]), row["text"][:50]


def test_tagger_on_unseen_texts():
    field = pii.ChainField.fit([line for line in pii.LABELLED.splitlines() if line])
    cases = {"please call (617) 555-0101 today": ["phone"], "mail zo\u00eb@example.org": ["email"],
             "tel: 555-010-9090": ["phone"], "from 2001:db8::1 now": ["ip"], "my card 4242.4242.4242.4242 ok": ["card"],
             "in 2023 and 2024": [], "order 1234567890123456": [], "at 12:30 on 2020-01-01": [], "ran 100 times": []}
    for text, kinds in cases.items():
        runs = pii.marked_runs(text)
        tags = field.decode([pii.run_features(text, run) for run in runs])
        assert [s[0] for run, t in zip(runs, tags) for s in pii.tagged_spans(text, run, t)] == kinds, text


def test_archives_come_back(spark, docs, scratch):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"),
                        F.when(F.col("doc_id") % 2 == 0, F.concat(F.lit("http://a/\n\u00e9"), "doc_id")).alias("url"))
    packages = warc.write_packages(pages, scratch)
    rows = warc.read_packages(packages, range_bytes=1000).collect()
    texts = texts_of(docs)
    expected = brute.page_records(list(texts.items()))
    assert len(rows) == pages.count()
    for r in rows:
        page = int(r["record_id"].rsplit(":", 1)[1])
        refers_to = r["refers_to"] and int(r["refers_to"].rsplit(":", 1)[1])
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], refers_to) == expected[page]
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == (texts[page] or "").encode()
    for (path,) in packages.collect():
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
    assert warc.read_packages(warc.write_packages(pages.limit(0), scratch)).count() == 0


def test_directory_of_a_zip64_archive():
    """Sizes and offsets that only the ZIP64 fields hold."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("first", b"abc")
        package.writestr("second", b"hello", zipfile.ZIP_STORED)
        package.comment = b"PK notes"
    plain = data.getvalue()
    end = plain.rfind(b"PK\x05\x06")
    size, offset = struct.unpack("<II", plain[end + 12:end + 20])
    entries = plain[offset:offset + size]
    at = entries.rfind(b"PK\x01\x02")
    header = struct.unpack("<I", entries[at + 42:at + 46])[0]
    wide = struct.pack("<HHQQQ", 1, 24, 5, 5, header)
    entry = bytearray(entries[at:])
    entry[20:28], entry[30:32], entry[42:46] = b"\xff" * 8, struct.pack("<H", len(wide)), b"\xff" * 4
    entries = entries[:at] + bytes(entry) + wide
    end64 = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 2, 2, len(entries), offset)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, offset + len(entries), 1)
    last = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    file = pa.PythonFile(io.BytesIO(plain[:offset] + entries + end64 + locator + last), "r")
    members = warc.read_directory(file)
    assert [(m.name, m.size) for m in members] == [("first", 3), ("second", 5)]
    assert file.read_at(5, members[1].data_offset(file)) == b"hello"


def test_search_equals_scoring_everything(docs, empty):
    texts = {d: contamination.words_of((t or "").encode()) for d, t in texts_of(docs).items()}
    counts = [(r["doc_id"], Counter(texts[r["doc_id"]])) for r in docs.select("doc_id").collect()]
    mean = sum(c.total() for _, c in counts) / len(counts)
    holders = Counter(w for _, c in counts for w in c)

    def score(query, c):
        return sum(n * np.log1p((len(counts) - holders[w] + 0.5) / (holders[w] + 0.5)) * c[w] * 2.2
                   / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w, n in query.items() if c[w])

    asked = docs.where("doc_id % 4 = 0")
    for query_bytes in (1 << 20, 50_000):
        found = {}
        for r in bm25.search(docs, asked, k=5, query_bytes=query_bytes).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["score"])
        for query in {r["doc_id"] for r in asked.collect()}:
            best = sorted((s for _, c in counts if (s := score(Counter(texts[query]), c)) > 0), reverse=True)[:5]
            assert np.allclose(found.get(query, []), best)
    assert bm25.search(empty, asked).count() == bm25.search(docs, empty).count() == 0


def test_index_segments_and_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr(bm25, "SEGMENT_BYTES", 1_000)
    docs = spark.createDataFrame([(i, prose(i)) for i in range(60)], "doc_id bigint, text string").coalesce(1)
    index = bm25.build_index(docs)
    assert sum(len(r["docs"]) for r in index.select("docs").collect()) == 60
    assert index.where(F.size("docs") > 4).count() == 0
    assert index.groupBy(F.input_file_name()).count().where(F.col("count") > bm25.FILE_SEGMENTS).count() == 0


def test_shards_are_contiguous_and_even(docs, empty):
    rows = docs.withColumn("size", sharding.text_bytes()).where("size < 5000").drop("part")
    placed = sharding.with_slots(sharding.cut_shards(sharding.in_order(rows, "doc_id"), 6, "size", "part", "doc_id"))
    rows = sorted(placed.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(len(rows)))
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in rows)
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    sizes = Counter()
    for r in rows:
        assert r["slot"] == sum(o["shard"] == r["shard"] and o["position"] < r["position"] for o in rows)
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    nothing = empty.withColumn("size", sharding.text_bytes()).drop("part")
    assert sharding.cut_shards(sharding.in_order(nothing, "doc_id"), 6, "size", "part", "doc_id").count() == 0


def test_likelihood_prefers_familiar_order(spark, docs, empty):
    phrase = "alpha beta gamma delta epsilon zeta eta theta".split()
    corpus = spark.createDataFrame([(" ".join(phrase * 200),)] * 8, "text string").coalesce(1)
    network = pseudolikelihood.train(corpus, rounds=3)
    shuffled = random.Random(1).sample(phrase * 5, 40)
    tests = spark.createDataFrame([(0, " ".join(phrase * 5)), (1, " ".join(shuffled))], "id int, text string")
    scores = [r["mean_log_likelihood"] for r in pseudolikelihood.score_documents(tests, network).orderBy("id").collect()]
    assert scores[0] > scores[1] + 1
    rows = pseudolikelihood.score_documents(docs, pseudolikelihood.train(empty)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["n_words"] == len((r["text"] or "").encode().split()) or len(r["text"]) == 70_000
        assert (r["mean_log_likelihood"] is None) == (r["n_words"] == 0)


def test_likelihood_tells_words_of_one_bucket_apart(spark):
    hasher, seen = pseudolikelihood.WordHasher(), {}
    for i in range(5000):
        common = seen.setdefault(int(hasher(b"w%d" % i)[0]), i)
        if common != i:
            break
    corpus = spark.createDataFrame([(f"w{common} " * 99,), (f"w{i}",), ("other words",)], "text string")
    model = pseudolikelihood.train(corpus)
    tests = spark.createDataFrame([(0, f"w{common}"), (1, f"w{i}"), (2, f"w{i}"), (3, "other")], "id int, text string")
    for frequent in (0, 1, 100):
        scored = pseudolikelihood.score_documents(tests, model, frequent_words=frequent).orderBy("id").collect()
        scores = [r["log_likelihood"] for r in scored]
        assert scores[0] - scores[1] == pytest.approx(np.log(100 / 2))
        assert scores[1] == pytest.approx(scores[2])


def test_network_probabilities_and_gradient():
    network = pseudolikelihood.WindowNetwork.initial()
    words = pseudolikelihood.padded([np.array([5, 700, 31, 32, 5])])
    at = np.array([4])
    total = 0
    for word in range(pseudolikelihood.WORDS):
        words[4] = word
        total += np.exp(network.log_probabilities(words, at)[0])
    assert total == pytest.approx(1, abs=1e-4)
    at = np.flatnonzero(words != pseudolikelihood.NOTHING)
    gradient = network.gradient(words, at)
    for array, change in zip(network.arrays(), gradient):
        place = np.unravel_index(np.abs(change).argmax(), change.shape)
        array[place] += 0.05
        higher = network.log_probabilities(words, at).mean()
        array[place] -= 0.1
        lower = network.log_probabilities(words, at).mean()
        array[place] += 0.05
        assert (higher - lower) / 0.1 == pytest.approx(change[place], rel=0.05)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_hits(spark, docs, empty, block_bytes):
    passages = [(1, prose(3)), (1, prose(3)), (2, "Two words"), (10, prose(4, 14)), (3, None), (4, "?!"),
                (5, "ONE"), (None, prose(6, 13)), (6, prose(7, 40))]
    benchmark = spark.createDataFrame(passages, "item_id bigint, text string")
    rows = contamination.benchmark_overlap(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words, hits, items = brute.benchmark_hits(r["text"], passages)
        assert (r["n_words"], r["n_hit"], r["items"]) == (words, hits, [i for i in items if i != "None"])
    assert contamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.benchmark_overlap(empty, benchmark).count() == 0


def test_mix_stays_within_a_block_of_the_target(spark, docs, empty):
    sizes = {"a": 500, "b": 130, "c": 47, None: 9}
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    weights = {"a": 5, "b": 3, "c": 2, None: 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string"), table, block_rows=2)
    order = mixed.orderBy("mix_block", "mix_offset").collect()
    assert Counter(map(tuple, (r[:2] for r in order))) == Counter(rows)
    blocks = {r["mix_block"]: r["source"] for r in order}
    assert sorted(blocks) == list(range(len(blocks)))
    # While every source lasts, each has its share of every stretch from the start.
    lasting = min(-(-n // 2) // weights[s] for s, n in sizes.items()) * sum(weights.values())
    taken = Counter()
    for slot in range(lasting):
        taken[blocks[slot]] += 1
        assert all(abs(taken[s] - (slot + 1) * w / 11) < 1 for s, w in weights.items())
    assert mixing.mix_sources(docs, mixing.source_weights(docs)).count() == docs.count()
    assert mixing.mix_sources(empty, mixing.source_weights(empty)).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    judged = queries.document_quality(spark, folder).join(labels, "doc_id").collect()
    assert np.mean([(r["quality"] >= 0.5) == (r["label"] == 1) for r in judged]) > 0.97
    assert np.mean([r["accepted"] for r in judged if r["label"] == 1 and not r["toxic"]]) > 0.97


def test_abuse_is_found_in_every_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    marks = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held_out = F.crc32("text") % 2 == 0
    judged = quality.judge_quality(marks.select("doc_id", "text", "lang", "toxic", held_out.alias("held_out")),
                                   marks=marks.where(~held_out).select("doc_id", "toxic"))
    found = judged.where("held_out").groupBy("lang", "toxic").agg(F.avg((F.col("abuse") >= 0.5).cast("int"))).collect()
    assert len(found) == 8
    for lang, toxic, share in found:
        assert share > 0.85 if toxic else share < 0.08, (lang, toxic, share)


def test_quality_of_odd_tables(docs, empty):
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["accepted"] for r in rows if not r["text"])
    assert quality.judge_quality(empty).count() == 0


def test_spans_are_listed_by_kind(spark, data_root):
    row = queries.personal_data(spark, os.path.join(data_root, "sf0.001")).where("n_email > 0 and n_card > 0").first()
    kinds = [s.split(":")[0] for s in row["spans"].split(",")]
    assert kinds == sorted(kinds, key=pii.KINDS.index)
