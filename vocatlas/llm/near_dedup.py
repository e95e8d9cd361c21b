"""Near-duplicate detection with MinHash, tensored banding and verification on whole shingle sets.

Every table key combines one band of a first collection of hashes with one
band of a second, so ``bands``² tables need only ``2 * bands`` bands of hashes.
Documents with a key in common are candidates.  Candidates that hang together
form a family; inside a family similarities are counted on the full sets, so
chance collisions never link anything and no group is torn apart.  Most of a
family is alike to its first document, which one comparison each shows.  The
others are compared with all of the family, in blocks of bounded size that
separate tasks hold while the rest of the family streams by.

With 10 bands of 3 hashes on each side, two documents at a similarity of 0.85
meet in some table with probability 0.9998, and at 0.8 with 0.998.

A document's set: its distinct runs of ``words`` consecutive words, A-Z in
lower case; a shorter text is one run as a whole.  Defined results for odd
input: a text without words, or null, has an empty set and is linked with
nothing; rows that share a ``doc_id`` are one document with several texts; rows
without ``doc_id`` join the documents with an equal set, and else stand alone
with a null component; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts
from vocatlas.llm.graph import components
from vocatlas.llm.work import settle

BANDS, ROWS = 10, 3
#: Shingles in a block of a family, on average: some 40 MB in memory.
BLOCK = 1_000_000
#: Shingles that a task compares with a family's first document, on average.
PART = 250_000

_STEP = np.uint64(0xD1342543DE82EF95)
_SIDES = np.random.default_rng(6).integers(1, 1 << 63, (2 * BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_codes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all shingles of a block of texts, repeats included, and the first one of each text."""
    data = texts.LOWER[data]
    starts, lengths, first = texts.find_words(data, offsets, texts.WHITE_SPACE)
    codes = texts.word_codes(data, starts, lengths)
    counts = np.diff(first)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], sizes)
    left = np.repeat(first[1:], sizes) - place
    padded = np.concatenate([codes, np.zeros(words, np.uint64)])
    out = padded[place]
    for j in range(1, words):
        out = out * _STEP + np.where(left > j, padded[place + j], np.uint64(j))
    return texts.mix(out), begin


def _sketch(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The bands of every non-empty set: one code for each run of ``ROWS`` minimum hashes."""
    out = np.zeros((len(begin), len(_SIDES)), np.uint64)
    for band, factors in enumerate(_SIDES):
        for factor in factors:
            out[:, band] = out[:, band] * _STEP + np.minimum.reduceat(codes * factor, begin)
        out[:, band] = texts.mix(out[:, band] + np.uint64(band))
    return out.view(np.int64)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's 128-bit ``digest`` (null if empty) and its ``bands``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            codes, begin = shingle_codes(data, offsets, words)
            sizes, digests = np.zeros(len(rows), np.int64), [None] * len(rows)
            for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
                if a < b:
                    own = np.unique(codes[a:b])
                    sizes[i], digests[i] = len(own), hashlib.blake2b(own, digest_size=16).digest()
            full = np.flatnonzero(sizes)
            bands = _sketch(codes, begin[full]) if len(full) else np.zeros((0, len(_SIDES)), np.int64)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * len(_SIDES))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))],
                ["doc_id", "n_shingles", "digest", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>")


def families(sets: DataFrame) -> DataFrame:
    """Candidates that hang together: ``node`` and ``root``, for documents ``id`` with ``bands``."""
    one, other = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = F.flatten(F.transform(one, lambda a: F.transform(other, lambda b: F.xxhash64(a, b))))
    met = sets.select("id", F.explode(keys).alias("key"))
    tables = met.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    return components(met.join(tables, "key").filter("id != first").select("id", "first"))


def alike(common: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` that share ``common`` shingles with one of ``size`` are at least ``percent`` alike."""
    return (100 + percent) * common >= percent * (sizes + size)


class ShingleIndex:
    """Which of a block of sets hold each shingle, and which sets were found to hang together."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.percent = np.array(ids, np.int64), percent
        self.sizes = np.array([len(own) for own in sets])
        self.group = np.arange(len(sets))
        codes = np.concatenate(sets)
        order = np.argsort(codes, kind="stable")
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self.codes, self.first, self.many = np.unique(codes[order], return_index=True, return_counts=True)

    def link(self, own: np.ndarray) -> int | None:
        """Join all sets of the block that are alike to ``own``, and return the id of one of them."""
        place = np.searchsorted(self.codes, own)
        place[place == len(self.codes)] = 0
        place = place[self.codes[place] == own]
        many = self.many[place]
        at = np.arange(many.sum()) + np.repeat(self.first[place] - (np.cumsum(many) - many), many)
        common = np.bincount(self.holders[at], minlength=len(self.ids))
        near = np.flatnonzero(alike(common, self.sizes, len(own), self.percent))
        if not len(near):
            return None
        joined = np.unique(self.group[near])
        if len(joined) > 1:
            self.group[np.isin(self.group, joined)] = joined[0]
        return int(self.ids[near[0]])


def _compare(dealt: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the indexed texts of every block with the others dealt to it.

    ``dealt`` has ``family``, ``block``, ``other`` (false for the texts to index), ``id`` and ``text``.
    Gives for each text ``id`` a text ``near`` that it is alike to, null if there is none in the block.
    Only the indexed sets are held in memory; the others stream by.
    """
    parts = dealt.select("family", "block", "other", "id", "text").repartition("family", "block").sortWithinPartitions(
        "family", "block", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, index = None, [], [], None

        def joined() -> list[tuple[int, int]]:
            return list(zip(index.ids.tolist(), index.ids[index.group].tolist())) if index else []

        def links(found: list[tuple[int, int | None]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in (0, 1)], ["id", "near"])

        for rows, data, offsets in texts.blocks(batches):
            codes, begin = shingle_codes(data, offsets, words)
            found: list[tuple[int, int | None]] = []
            places = zip(*(rows.column(i).to_pylist() for i in range(4)), begin[:-1].tolist(), begin[1:].tolist())
            for family, block, other, doc, start, end in places:
                if (family, block) != group:
                    found += joined()
                    group, ids, sets, index = (family, block), [], [], None
                own = np.unique(codes[start:end])
                if not len(own):
                    continue
                if not other:
                    ids.append(doc)
                    sets.append(own)
                    continue
                if sets:
                    index, ids, sets = ShingleIndex(ids, sets, percent), [], []
                found.append((doc, index.link(own) if index else None))
            yield links(found)
        yield links(joined())

    return parts.mapInArrow(compare, "id long, near long")


def verify(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one family whose sets are at least ``percent`` alike, enough to connect all of them.

    ``members`` has ``id``, ``family``, ``size`` (shingles) and ``text``.  First every text is compared with its
    family's first one.  Texts alike to that hang together already; only the rest must be compared with
    all texts of the family, block by block.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / PART).cast("int").alias("blocks"))
    first = F.col("id") == F.col("family")
    dealt = members.join(blocks, "family").select(
        "family", "id", "text", (~first).alias("other"), F.explode(F.when(
            first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int"))))
        .alias("block"))
    with_first = settle(_compare(dealt, words, percent), "links")

    rest = with_first.filter("near is null").select("id").distinct().join(members, "id")
    rest_blocks = rest.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    indexed = rest.join(rest_blocks, "family").select(
        "family", "id", "text", F.lit(False).alias("other"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    others = members.join(rest_blocks, "family").select(
        "family", "id", "text", F.lit(True).alias("other"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return with_first.union(_compare(indexed.union(others), words, percent)).filter("near != id")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a row reaches over links.

    Documents are linked when 100 times their shared shingles is at least ``percent`` times the
    shingles of both.  ``doc_id`` must be a whole number.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = settle(shingle_sets(docs, words), "shingle-sets")
    sets = settle(described.filter("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"))
        .select("digest", F.col("one.doc_id").alias("id"), F.col("one.n_shingles").alias("size"), "one.bands"), "sets")

    found = families(sets)
    inside = found.select(F.col("node").alias("id"), F.col("root").alias("family")).union(
        found.select("root", "root").distinct())
    members = sets.select("id", "size").join(inside, "id").groupBy("id", "family").agg(F.max("size").alias("size"))
    members = members.join(docs.withColumnRenamed("doc_id", "id"), "id")
    links = verify(members, words, percent)
    # Rows that share an id tie their sets together.
    ties = described.filter("digest is not null").join(sets.select("digest", "id"), "digest").select("doc_id", "id")
    ties = ties.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a != b").select("a", "b")
    roots = components(links.union(ties))

    named = sets.select("digest", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("root", "id").alias("component"))
    return described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all columns; rows without id stay."""
    dropped = near_copies(docs, words, percent).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents under ``base``: three-word shingles, similarity 0.85 or more."""
    found = near_copies(spark.read.parquet(f"{base}/documents.parquet"), words=3, percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
