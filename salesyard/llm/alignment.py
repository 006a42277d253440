"""How the tokens of two tokenizers cover the same texts.

Two tokenizers cut a text at different bytes.  Where both cut, a group of tokens ends; tokens
that share bytes are linked.  How many documents of the corpus link a pair of token ids tells
which tokens stand for each other, for example to carry embeddings from one vocabulary to another.

Texts are aligned in chunks of about a megabyte, in Arrow: token lists are flattened, running sums
of token sizes give the byte where each token ends, and a hash join of the two lists of ends gives
the groups and the links.  A chunk counts its documents per linked pair; Spark adds the counts of
all chunks and brings the totals of the pairs that a chunk holds together with it, one chunk at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import attach, stored, text_chunks, utf8_values

# Text that one chunk holds; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
# A chunk's row takes some ten times its text.
FILE_CHUNKS = 4
#: How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Tokenizers:
    """Two vocabularies: ``first`` is a byte-level BPE in JSON, ``second`` a piece model with byte fallback.

    Both are given as file contents, so that tasks need no shared tokenizer folder.
    """

    first: bytes
    second: bytes

    @classmethod
    def load(cls, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model",
             folder: str | None = None) -> Tokenizers:
        """Read both files from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        contents = []
        for name in (first, second):
            with open(os.path.join(folder, name), "rb") as file:
                contents.append(file.read())
        return cls(*contents)

    @cached_property
    def first_tokens(self) -> list[bytes]:
        model = json.loads(self.first)["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if any(model["vocab"]["".join(m)] != 256 + i for i, m in enumerate(merges)):
            raise ValueError("the first vocabulary must number its tokens in the order of its merges")
        symbols = byte_symbols()
        words = sorted(model["vocab"], key=model["vocab"].get)[:256 + len(merges)]
        return [bytes(map(symbols.__getitem__, word)) for word in words]

    @cached_property
    def first_encoder(self):
        import tiktoken
        ranks = {token: i for i, token in enumerate(self.first_tokens)}
        return tiktoken.Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def second_encoder(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_proto=self.second)

    @cached_property
    def second_tokens(self) -> list[bytes]:
        model = self.second_encoder
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(pieces)]

    @cached_property
    def sizes(self) -> tuple[pa.Array, pa.Array]:
        """How many bytes each first and each second token stands for."""
        return tuple(pa.array([len(t) for t in tokens], pa.int64()) for tokens in (self.first_tokens, self.second_tokens))

    @cached_property
    def written(self) -> pa.Array:
        """First ids before "," and before "|", then second ids before "," and before ";"."""
        sizes = ((len(self.first_tokens), ",|"), (len(self.second_tokens), ",;"))
        return pa.array([f"{i}{mark}" for size, marks in sizes for mark in marks for i in range(size)], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """A list of first and one of second token ids for each text, as it follows a space.

        An empty text, and one that either vocabulary's tokens don't spell exactly, has no tokens.
        """
        first = self.first_encoder.encode_ordinary_batch([" " + t for t in texts], num_threads=1)
        second = self.second_encoder.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            spelled = b" " + text.encode()
            if (not text or b"".join(map(self.first_tokens.__getitem__, first[i])) != spelled
                    or b"".join(map(self.second_tokens.__getitem__, second[i])) != spelled):
                first[i], second[i] = [], []
        return pa.array(first, pa.list_(pa.int32())), pa.array(second, pa.list_(pa.int32()))


def token_ends(ids: pa.Array, sizes: pa.Array) -> pa.Table:
    """One row per token: its ``id``, its ``text`` (number of the list) and the byte of the chunk where it ends."""
    flat = pc.list_flatten(ids)
    return pa.table({"id": flat, "text": pc.list_parent_indices(ids), "end": pc.cumulative_sum(sizes.take(flat)),
                     "row": pa.array(np.arange(len(flat)))})


def align(ids: tuple[pa.Array, pa.Array], tokenizers: Tokenizers) -> tuple[dict[str, np.ndarray], pa.Table, np.ndarray]:
    """Groups and links of the texts of one chunk, whose token ids are given.

    Returns columns with one value per text; the links as a table of ``text``, ``slot`` and how
    often the text has the link; and the linked pairs of ids that the slots number, each as
    ``first id * second vocabulary + second id``.
    """
    first, second = (token_ends(i, s) for i, s in zip(ids, tokenizers.sizes))
    # Both tokenizers spell the same bytes, so a byte of the chunk belongs to the same text for both.
    ends = (first.select(["end", "row"]).join(second.select(["end", "row"]), "end", join_type="full outer",
                                              right_suffix="_second", use_threads=False).sort_by("end"))
    both = pc.and_(pc.is_valid(ends["row"]), pc.is_valid(ends["row_second"])).to_numpy()
    # Between two ends lies one link: the bytes that its first and its second token share.
    first_row = pc.fill_null_backward(ends["row"]).combine_chunks()
    second_row = pc.fill_null_backward(ends["row_second"]).combine_chunks()
    text = first["text"].take(first_row).combine_chunks()
    pair = pc.add(pc.multiply(first["id"].take(first_row).cast(pa.int64()), len(tokenizers.second_tokens)),
                  second["id"].take(second_row).cast(pa.int64())).combine_chunks().dictionary_encode()
    links = pa.table({"text": text, "slot": pair.indices}).group_by(["text", "slot"], use_threads=False).aggregate([([], "count_all")])
    count = len(ids[0])
    per_text = {"n_a": pc.list_value_length(ids[0]), "n_b": pc.list_value_length(ids[1]),
                "n_groups": np.bincount(text.to_numpy()[both], minlength=count),
                "n_links": np.bincount(text.to_numpy(), minlength=count),
                "groups_sha256": _digests(first, second, first_row.to_numpy()[both], second_row.to_numpy()[both],
                                          tokenizers, count)}
    return per_text, links, pair.dictionary


def _digests(first: pa.Table, second: pa.Table, first_last: np.ndarray, second_last: np.ndarray,
             tokenizers: Tokenizers, count: int) -> list[str]:
    """The SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``, given the last token of each group."""
    n_first, n_second = len(tokenizers.first_tokens), len(tokenizers.second_tokens)
    code, place = [], []
    for tokens, last, other, base, size in ((first, first_last, second_last, 0, n_first),
                                            (second, second_last, first_last, 2 * n_first, n_second)):
        closing = np.zeros(len(tokens), bool)
        closing[last] = True
        group = np.cumsum(closing) - closing
        # A group's first tokens follow the second tokens of all groups before it.
        before = np.append(0, other + 1)[group + (base > 0)]
        code.append(tokens["id"].to_numpy() + base + size * closing)
        place.append(np.arange(len(tokens)) + before)
    order = np.empty(len(first) + len(second), np.int64)
    for codes, places in zip(code, place):
        order[places] = codes
    data, offsets = utf8_values(tokenizers.written.take(pa.array(order)))
    sizes = sum(np.bincount(t["text"].to_numpy(), minlength=count) for t in (first, second))
    ends = offsets[np.append(0, np.cumsum(sizes))].tolist()
    return [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


_CHUNK_FIELDS = ("n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
                 "groups_sha256 array<string>, texts array<bigint>, slots array<bigint>, times array<bigint>, "
                 "pairs array<bigint>, holders array<bigint>")
_PER_TEXT = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokenizers(docs: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text",
                     chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """How both tokenizers' tokens match in each text, and how usual its links are in the corpus.

    Returns one row per row of ``docs``: its ``key``; ``n_a`` and ``n_b``, its tokens of either
    kind; ``n_groups``; ``n_links``, the pairs of tokens that share bytes; ``n_best``, the links
    to the second id that most documents link with their first id (ties included); ``count_sum``,
    the documents that hold each link's pair of ids, summed over its links; and ``groups_sha256``,
    the digest of its groups.  Null and empty texts, and those that either vocabulary can't spell,
    have zeros and an empty digest.  Rows with equal or null keys count as documents of their own;
    other columns aren't used.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_chunks(batch, chunk_bytes):
                yield _aligned_chunk(part, chunk, tokenizers)
                chunk += 1

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    chunks = stored(rows.mapInArrow(run, f"chunk bigint, keys array<{key_type}>, {_CHUNK_FIELDS}"), "aligned-texts", FILE_CHUNKS)
    answers = _corpus_counts(chunks, len(tokenizers.second_tokens))

    def total(chunk: pa.Table, told: pa.Table) -> pa.Table:
        row = {name: chunk[name].combine_chunks()[0].values for name in chunk.column_names if name != "chunk"}
        told = told.sort_by("slot").combine_chunks()
        row |= {name: _plain_array(told[name]) for name in ("documents", "best")}
        return pa.Table.from_batches([_chunk_results(row, key)])

    kept = chunks.select("chunk", "keys", *_PER_TEXT, "groups_sha256", "texts", "slots", "times")
    return kept.groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(
        total, f"`{key}` {key_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
               "n_best bigint, count_sum bigint, groups_sha256 string")


def _aligned_chunk(batch: pa.RecordBatch, chunk: int, tokenizers: Tokenizers) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column(1), "").to_pylist()
    found, links, pairs = align(tokenizers.encode(texts), tokenizers)
    slots = links["slot"].to_numpy()
    columns = {**found, "texts": links["text"], "slots": slots, "times": links["count_all"], "pairs": pairs,
               "holders": np.bincount(slots, minlength=len(pairs))}
    lists = [batch.column(0), *[_plain_array(values) for values in columns.values()]]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
    return pa.RecordBatch.from_arrays([pa.array([chunk]), *lists], ["chunk", "keys", *columns])


def _plain_array(values) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    elif not isinstance(values, pa.Array):
        values = pa.array(values)
    return values.cast(pa.int64()) if pa.types.is_integer(values.type) else values.cast(pa.string())


def _corpus_counts(chunks: DataFrame, second_size: int) -> DataFrame:
    """For each chunk and slot: how many documents hold the pair, and whether it is its first id's most frequent."""
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("slot", "held")).select(
        "chunk", "slot", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    counts = (asked.groupBy("pair").agg(F.sum("holders").alias("documents"), F.count("*").alias("askers"))
              .withColumn("first_id", F.expr(f"pair div {second_size}")))
    # One row per id of the first vocabulary at most.
    best = F.broadcast(counts.groupBy("first_id").agg(F.max("documents").alias("most")))
    counts = stored(counts.join(best, "first_id").select(
        "pair", "documents", "askers", (F.col("documents") == F.col("most")).cast("bigint").alias("best")), "pair-counts")
    told = attach(asked, counts, "pair", "askers", spread=F.hash("chunk", "slot"))
    return told.select(F.col("chunk").alias("asker"), "slot", "documents", "best")


def _chunk_results(row: dict[str, pa.Array], key: str) -> pa.RecordBatch:
    """One row per text of a chunk, from its links and the corpus-wide counts of their pairs."""
    count = len(row["keys"])
    sums = {"count_sum": np.zeros(count, np.int64), "n_best": np.zeros(count, np.int64)}
    if len(row["slots"]):
        times = row["times"]
        links = pa.table({
            "text": row["texts"], "count_sum": pc.multiply(times, row["documents"].take(row["slots"])),
            "n_best": pc.multiply(times, row["best"].take(row["slots"]))})
        added = links.group_by("text", use_threads=False).aggregate([("count_sum", "sum"), ("n_best", "sum")])
        for name, values in sums.items():
            values[added["text"].to_numpy()] = added[f"{name}_sum"].to_numpy()
    return pa.RecordBatch.from_arrays(
        [row["keys"], *[row[n] for n in _PER_TEXT], pa.array(sums["n_best"]), pa.array(sums["count_sum"]),
         row["groups_sha256"]], [key, *_PER_TEXT, "n_best", "count_sum", "groups_sha256"])
