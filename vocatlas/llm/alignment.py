"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers spell out the same bytes.  Wherever a token of each ends at the same byte, the tokens
since the last such place form a group, and the two that end there are linked.  Over the whole corpus,
the counts of linked ids show which token of one vocabulary stands for which of the other.

The work is done on Arrow columns: token lists are flattened with the indices of their texts, running
sums of token sizes give the byte where each token ends in its text, and a hash join on text and byte
finds the common ends.  Each task counts its linked ids, and Spark adds the counts up.  Of two tokens
that end together one is the end of the other, so there are no more pairs of ids than the bytes
of both vocabularies (490,000 for vocabularies of 50,000 and 32,000 tokens): the counts of all pairs are
broadcast however large the corpus is.

Defined results for odd input: a null or empty text, and one that a tokenizer doesn't spell out exactly,
has no tokens; rows that share a ``doc_id`` are aligned one by one; other columns are ignored; an
empty table gives no rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from vocatlas.llm import texts
from vocatlas.llm.alphabet import letters_as_bytes
from vocatlas.llm.packing import read_tokenizer
from vocatlas.llm.work import new_folder

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Partial counts that a task gathers before it merges them.
PARTIAL_ROWS = 1_000_000


class Tokenizers(NamedTuple):
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of all their tokens."""

    a: Encoding
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array

    def encode(self, column: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of each text, A with a space before it, which B adds by itself."""
        a = [self.a.encode_to_numpy(f" {text}", disallowed_special=()) for text in column]
        b = self.b.encode(column, num_threads=1)
        return _lists(a), _lists([np.array(ids, np.uint32) for ids in b])


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids])))


@lru_cache(maxsize=1)
def load_tokenizers(definition: str, model: bytes) -> Tokenizers:
    """The tokenizers from A's JSON and B's model file; a process keeps them from task to task."""
    letters = letters_as_bytes()
    described = json.loads(definition)
    special = {token["content"] for token in described["added_tokens"]}
    # Ids are ranks: a token with a smaller id was merged earlier.
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items()
             if token not in special}
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a_bytes[i] = token
    b = SentencePieceProcessor(model_proto=model)
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(pieces)]
    if len(a_bytes) * len(b_bytes) > 1 << 32:
        raise ValueError("the vocabularies are too large for pairs of 32 bits")
    return Tokenizers(Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), b,
                      pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary()))


def _spell(entries: pa.Array, lists: pa.ListArray) -> list[memoryview]:
    """The joined entries of each list."""
    data, ends = texts.flatten(entries.take(lists.flatten()))
    ends = ends[lists.offsets.to_numpy()].tolist()
    data = memoryview(data)
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _ends(entries: pa.Array, lists: pa.ListArray) -> np.ndarray:
    """For each token its text in the high half, and in the low one the byte of that text where it ends."""
    text = pc.list_parent_indices(lists).to_numpy()
    total = np.concatenate([[0], pc.cumulative_sum(
        pc.binary_length(entries).take(lists.flatten()).cast(pa.int64())).to_numpy()])
    return (text << 32) + total[1:] - total[lists.offsets.to_numpy()][text]


class Aligned(NamedTuple):
    """Texts in a row: their linked tokens by place, and where each text's links start."""

    a: pa.ListArray
    b: pa.ListArray
    a_last: np.ndarray
    b_last: np.ndarray
    first: np.ndarray

    def pairs(self, b_tokens: int) -> np.ndarray:
        """The linked ids as one number each."""
        a, b = self.a.flatten().to_numpy(), self.b.flatten().to_numpy()
        return a[self.a_last] * np.uint32(b_tokens) + b[self.b_last]

    def groups(self, a_tokens: int, b_tokens: int) -> list[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of A and B in order."""
        a, b = self.a.flatten().to_numpy().astype(np.int64), self.b.flatten().to_numpy().astype(np.int64)
        a_sizes, b_sizes = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        words = np.zeros(len(a) + len(b), np.int64)
        a[self.a_last] += a_tokens
        b[self.b_last] += b_tokens
        words[np.arange(len(a)) + np.repeat(self.b_last + 1 - b_sizes, a_sizes)] = a
        words[np.arange(len(b)) + np.repeat(self.a_last + 1, b_sizes)] = b + 2 * a_tokens
        data, ends = texts.flatten(_id_texts(a_tokens, b_tokens).take(pa.array(words)))
        ends = ends[self.a.offsets.to_numpy() + self.b.offsets.to_numpy()].tolist()
        data = memoryview(data)
        return [data[start:max(end - 1, start)] for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _id_texts(a_tokens: int, b_tokens: int) -> pa.Array:
    """Every id of A and B in decimal with each mark that can follow it."""
    return pa.array([f"{i}{mark}".encode() for n, marks in ((a_tokens, ",|"), (b_tokens, ",;"))
                     for mark in marks for i in range(n)], pa.binary())


def align_texts(tokenizers: Tokenizers, column: list[str | None]) -> Aligned:
    """Tokens and common ends of a block of texts; texts that either tokenizer changes have none."""
    filled = [text or "" for text in column]
    a, b = tokenizers.encode(filled)
    same = [bool(text) and x == y == f" {text}".encode() for text, x, y in zip(
        filled, _spell(tokenizers.a_bytes, a), _spell(tokenizers.b_bytes, b))]
    if not all(same):
        a, b = (pc.if_else(pa.array(same), lists, pa.scalar([], lists.type)) for lists in (a, b))
    places = [pa.table({"end": _ends(entries, lists), name: np.arange(len(lists.flatten()))})
              for name, entries, lists in (("a", tokenizers.a_bytes, a), ("b", tokenizers.b_bytes, b))]
    common = places[0].join(places[1], "end", join_type="inner", use_threads=False)
    a_last, b_last = (np.sort(common[name].to_numpy()) for name in "ab")
    return Aligned(a, b, a_last, b_last, np.searchsorted(a_last, a.offsets.to_numpy()))


def align(docs: DataFrame, definition: str, model: bytes, with_groups: bool = False) -> DataFrame:
    """``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups_sha256`` and the ``links`` of each text.

    ``links`` holds the linked pairs of ids in order, as little-endian 32-bit numbers ``a * tokens of B + b``.
    ``with_groups`` adds the ``groups`` themselves: ``a1,a2|b1;a3|b2,b3``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*shared.value)
        sizes = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
        for rows, _, _ in texts.blocks(batches):
            found = align_texts(tokenizers, rows.column(1).to_pylist())
            pairs, first = memoryview(found.pairs(sizes[1]).astype("<u4")).cast("B"), (4 * found.first).tolist()
            groups = found.groups(*sizes)
            columns = [rows.column(0), *(pa.array(np.diff(x)) for x in (
                found.a.offsets.to_numpy().astype(np.int64), found.b.offsets.to_numpy().astype(np.int64), found.first)),
                pa.array([sha256(text).hexdigest() if text else "" for text in groups]),
                pa.array([bytes(pairs[x:y]) for x, y in zip(first, first[1:])], pa.binary())]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array([str(text, "ascii") for text in groups])] * with_groups,
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"] + ["groups"] * with_groups)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
        + ", groups string" * with_groups)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all texts of ``aligned``, as ``count``."""

    def merge(partial: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(partial).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(
            ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial: list[pa.Table] = []
        for batch in batches:
            pairs = pa.table({"pair": texts.flatten(batch.column(0))[0].view("<u4")})
            partial.append(pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(
                ["pair", "n"]))
            if sum(map(len, partial)) > PARTIAL_ROWS:
                partial = [merge(partial)]
        if partial:
            yield from merge(partial).cast(pa.schema([("pair", pa.int64()), ("n", pa.int64())])).to_batches()

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("count"))


def rate_links(aligned: DataFrame, counts: DataFrame, b_tokens: int) -> DataFrame:
    """Adds to each text ``n_links``, ``n_best`` (links to B's ids by their most frequent partners) and ``count_sum``."""
    table = counts.toArrow().sort_by("pair")
    pairs, times = table["pair"].to_numpy().astype(np.uint32), table["count"].to_numpy()
    most = np.zeros(b_tokens, np.int64)
    np.maximum.at(most, pairs % b_tokens, times)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, times, times == most[pairs % b_tokens]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for batch in batches:
            data, ends = texts.flatten(batch.column(len(names)))
            place, ends = np.searchsorted(pairs, data.view("<u4")), ends // 4
            sums = [np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[ends] for values in (best, times)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], *(pa.array(np.diff(x)) for x in (ends, *sums))],
                [*names, "n_links", "n_best", "count_sum"])

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.select(*names, "links").mapInArrow(
        rate, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, "
        "count_sum long")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece tokenizer's model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document under ``base``."""
    model = read_model()
    path = new_folder(spark, "alignments")
    found = align(spark.read.parquet(f"{base}/documents.parquet"), read_tokenizer(name="byte_bpe_50k.json"), model)
    found.write.option("compression", "zstd").parquet(path)  # links repeat a lot
    found = spark.read.schema(found.schema).parquet(path)
    rated = rate_links(found, count_links(found), SentencePieceProcessor(model_proto=model).get_piece_size())
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
