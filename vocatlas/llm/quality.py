"""Document quality by the vote of the most similar labelled documents.

A text becomes a vector of weighted character patterns, projected onto the
latent directions of a bounded sample of labelled documents.  The sample's
vectors are broadcast; every document is compared with all of them in blocked
matrix products, and its nearest neighbours vote with their cosine as weight.

Defined results for odd input: a null or empty text, or one that shares no
pattern with the sample, scores the sample's share of good documents; labels
without a document or a quality are ignored; without any usable label every
score is 0.5; rows that share a ``doc_id`` are scored one by one; labelled documents as similar as
the last of the nearest all vote; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts
from vocatlas.llm.language import held_out

#: Labelled documents learned from at most; with ``DIRECTIONS`` floats each they bound the broadcast (2 MB).
SAMPLE_DOCUMENTS = 6000
PATTERNS = 4096
DIRECTIONS = 80
REPEAT_CELLS = 24
NEIGHBOURS = 15
#: Cosines this close are equal: rounding alone can part those of equal documents.
TIE = np.float32(1e-6)

#: Characters as seen by the second kind of pattern: letters by case, digits, each mark on its own.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("a"):ord("z") + 1] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")
_SHAPES[128:] = ord("a")


def pattern_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each pattern stands in each text: letter triples in one half, shapes of four characters in the other.

    The last cells count words that repeat the word before them or the one before that, each count in many
    cells so that it weighs as much as a family of patterns.
    """
    n, half = len(offsets) - 1, PATTERNS // 2
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    counts = np.zeros((n, PATTERNS), np.float32)
    for kind, (codes, size) in enumerate(((texts.LOWER[data], 3), (_SHAPES[data], 4))):
        if len(codes) < size:
            continue
        last = len(codes) - size + 1
        mixed = codes[:last].astype(np.uint32)
        for j in range(1, size):
            mixed *= np.uint32(0x01000193)
            mixed ^= codes[j:j + last]
        mixed *= np.uint32(0x9E3779B1)
        mixed >>= np.uint32(32 - half.bit_length() + 1)
        cells = text[:last].astype(np.int64) * half + mixed
        whole = text[:last] == text[size - 1:]
        counts[:, kind * half:(kind + 1) * half] = np.bincount(cells[whole], minlength=n * half).reshape(n, half)
    starts, lengths, first = texts.find_words(data, offsets, texts.WHITE_SPACE)
    codes = texts.word_codes(data, starts, lengths)
    owner = np.repeat(np.arange(n), np.diff(first))
    for back in (1, 2):
        again = (codes[back:] == codes[:-back]) & (owner[back:] == owner[:-back])
        counts[:, (-back * REPEAT_CELLS):(1 - back) * REPEAT_CELLS or None] = np.bincount(
            owner[back:][again], minlength=n)[:, None]
    return counts


@dataclass
class Neighbours:
    """Labelled documents as unit vectors, and how to turn a text into such a vector."""

    weights: np.ndarray     # of each pattern: rarer ones count more
    directions: np.ndarray  # patterns x directions
    vectors: np.ndarray     # labelled documents x directions
    labels: np.ndarray

    @classmethod
    def learn(cls, counts: np.ndarray, labels: np.ndarray, seed: int = 3) -> Neighbours:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        known = cls(weights, np.zeros((PATTERNS, 0), np.float32), counts, labels.astype(np.float32))
        weighted = known.weigh(counts)
        # Leading singular directions by repeated multiplication of a random start.
        basis = np.random.default_rng(seed).normal(size=(PATTERNS, DIRECTIONS)).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0].astype(np.float32)
        known.directions = basis
        known.vectors = known.project(counts)
        return known

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """Damped counts times pattern weights, each row of length 1 (an empty text stays 0)."""
        weighted = np.log1p(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = self.weigh(counts) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest labelled documents, weighted by cosine."""
        cosines = self.project(counts) @ self.vectors.T
        last = len(self.labels) - min(NEIGHBOURS, len(self.labels))
        least = np.partition(cosines, last, axis=1)[:, last, None] - TIE
        weight = np.where(cosines >= np.maximum(least, 0), cosines, 0) ** 2
        weight *= weight
        total = weight.sum(axis=1)
        return np.where(total > 1e-9, weight @ self.labels / np.maximum(total, 1e-9),
                        self.labels.mean())


def learn_from(docs: DataFrame, labels: DataFrame, at_most: int = SAMPLE_DOCUMENTS) -> Neighbours | None:
    """Vectors of at most ``at_most`` labelled documents outside the held-out third, drawn by a hash of their id."""
    chosen = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(parts=3, part=1))
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "label").limit(at_most))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            packed = [row.astype(np.float16).tobytes() for row in pattern_counts(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(packed, pa.binary())],
                                             ["doc_id", "label", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
            .mapInArrow(count, f"doc_id {kind}, label int, counts binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["counts"]))
    counts = np.stack([np.frombuffer(r["counts"], np.float16) for r in rows]).astype(np.float32)
    return Neighbours.learn(np.minimum(counts, 60_000), np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame, at_most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 up) of each document."""
    known = docs.sparkSession.sparkContext.broadcast(learn_from(docs, labels, at_most))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            scores = np.full(rows.num_rows, 0.5)
            for at in range(0, rows.num_rows if known.value else 0, 256):
                some = offsets[at:at + 257]
                scores[at:at + 256] = known.value.vote(pattern_counts(data[some[0]:some[-1]], some - some[0]))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(np.clip(scores, 0, 1))],
                                             ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", held_out(parts=3, part=1).alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document under ``base``, learned from its ``labels``."""
    return score_quality(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
