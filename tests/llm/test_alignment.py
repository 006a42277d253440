"""Token alignment against a plain version that looks at every byte.  All texts are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from salesyard.llm import alignment

from . import brute
from .test_corpus_jobs import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS[:8], prose(5, 3_000), "a▁b", "<|endoftext|> <s> <0x41>", "tabs\t\tand   blanks  ", " lead", "1234567 12.5%",
         "中文字 naïve \U0001f469‍\U0001f680", "it's we'll", *[prose(i) for i in range(12)], prose(1), prose(1)]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.Tokenizers.load()


@pytest.mark.parametrize("chunk_bytes", [300, 4 << 20])
def test_alignment_equals_comparing_bytes(spark, tokenizers, chunk_bytes):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a int").repartition(3)
    rows = alignment.align_tokenizers(docs, tokenizers, chunk_bytes=chunk_bytes).collect()
    assert len(rows) == len(TEXTS)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == brute.aligned_tokens(dict(enumerate(TEXTS)), os.environ["TOKENIZER_DIR"])


def test_repeated_and_missing_keys_are_documents(spark, tokenizers):
    docs = spark.createDataFrame([(1, "seven maps"), (1, "seven maps"), (None, "seven maps")], "id int, body string")
    rows = alignment.align_tokenizers(docs, tokenizers, "id", "body").collect()
    assert [r["count_sum"] for r in rows] == [3 * rows[0]["n_links"]] * 3
    assert sorted(str(r["id"]) for r in rows) == ["1", "1", "None"]


def test_no_documents(spark, tokenizers):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), tokenizers).collect() == []


def test_files_of_aligned_chunks_stay_small(spark, tokenizers, monkeypatch):
    tables, store = {}, alignment.stored

    def kept(df, label, *options):
        tables[label] = store(df, label, *options)
        return tables[label]

    monkeypatch.setattr(alignment, "stored", kept)
    docs = spark.createDataFrame([(i, prose(i)) for i in range(30)], "doc_id bigint, text string").coalesce(1)
    assert alignment.align_tokenizers(docs, tokenizers, chunk_bytes=300).count() == 30
    chunks = tables["aligned-texts"].groupBy(F.input_file_name()).count()
    assert chunks.count() > 1 and chunks.where(F.col("count") > alignment.FILE_CHUNKS).count() == 0
