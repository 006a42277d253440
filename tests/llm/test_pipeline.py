"""The corpus pipeline's stages on a small table with odd rows.  All texts and labels are made up for the test."""

import os

import corpus_pipeline
from salesyard.llm.columns import stored

from .test_corpus_jobs import ODD_TEXTS, prose

PASSAGE = "thirteen plain words make a window that no other text of this test should hold anywhere"


def test_stages_keep_every_input_column(spark, scratch):
    texts = ODD_TEXTS[:7] + [prose(i, 80) for i in range(30)] + [prose(3, 80)] * 4 + [PASSAGE]
    # Columns named like results of the operators.
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, f"q{i}", i, f"b{i}", [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[9:10], "doc_id bigint, text string, source string, quality string, n_hit bigint, "
                                                    "mix_block string, items array<bigint>")
    spark.createDataFrame([(8, 1, 0), (9, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    known, before = {r[0]: r for r in rows}, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), name)
        found = docs.collect()
        assert all(tuple(r)[:7] == known[r["doc_id"]] for r in found), name
        assert len(found) <= before
        before = len(found)
    kept = {r["text"] for r in found}
    assert PASSAGE not in kept and len(found) == len({r["doc_id"] for r in found})
    assert kept.issuperset(prose(i, 80) for i in range(30))
    assert [r["position"] for r in sorted(found, key=lambda r: r["position"])] == list(range(len(found)))


def test_stages_on_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), name)
    assert docs.count() == 0
