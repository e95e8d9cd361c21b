"""Quality rules: documents whose statistics are unusual, found by an isolation forest.

Every document gets the statistics that quality rules look at, over its whole text.  Two of them have
fixed limits.  For all together, trees of random splits are grown on labelled good documents: a text
that few splits set apart from them is unusual.  How few, labelled rows of both kinds decide.  Splits
also fall where no good document is, which sets documents beyond all of them apart at once.

Defined results for odd input: a null or empty text, or one without words, has zeros and is not kept;
labels without a document or a quality are ignored; without labels of both kinds only the fixed limits
count; rows that share a ``doc_id`` are judged one by one; other columns are ignored; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts

#: Labelled documents learned from at most, a row of numbers each.
SAMPLE_DOCUMENTS = 20_000
TREES, TREE_ROWS, DEPTH = 200, 256, 8
#: Fixed limits: fewest words, and the highest percentage of words in repeated stretches.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Words in a stretch that counts as repeated when it stands in a text twice.
STRETCH = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Kinds of bytes that are counted: 0 other characters, 1 white space, 2 bytes inside a character, and these.
_KINDS = {3: b"#*$%&|<>", 4: b"!?", 5: b".,;:", 6: b"0123456789", 7: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_KIND = np.zeros(256, np.int64)
_KIND[texts.WHITE_SPACE] = 1
_KIND[0x80:0xC0] = 2
for _kind, _bytes in _KINDS.items():
    _KIND[[*_bytes]] = _kind


def repeated_words(codes: np.ndarray, first: np.ndarray, size: int = STRETCH) -> np.ndarray:
    """For each word whether it stands in a stretch of ``size`` words that its text holds twice or more."""
    covered = np.zeros(len(codes) + 1, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begins = np.flatnonzero(text[size - 1:] == text[:len(text) - size + 1]) if len(codes) >= size else []
    if len(begins):
        stretch = texts.mix(text[begins].astype(np.uint64))
        for j in range(size):
            stretch = texts.mix(stretch + codes[begins + j])
        order = np.argsort(stretch)
        same = stretch[order[1:]] == stretch[order[:-1]]
        again = begins[order[np.append(same, False) | np.append(False, same)]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + size, -1)
    return np.cumsum(covered[:-1]) > 0


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def statistics(column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` of each text, and the logarithms of shares and averages that the forest looks at."""
    n = len(column)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, np.diff(offsets)) + _KIND[data], minlength=8 * n).reshape(n, 8)
    starts, lengths, first = texts.find_words(data, offsets, texts.WHITE_SPACE)
    codes = texts.word_codes(data, starts, lengths)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])

    words = np.diff(first)
    chars = kinds.sum(axis=1) - kinds[:, 1] - kinds[:, 2]
    lines = np.array([repeated_lines(text) if text else 0 for text in column.to_pylist()], np.int64)
    repeated = per_text(repeated_words(codes, first))
    per_word = np.maximum(words, 1)[:, None]
    shares = np.column_stack([chars, kinds[:, 3:], lines, repeated, per_text(lengths <= 3), per_text(lengths >= 12)])
    return np.column_stack([words, chars, kinds[:, 3], lines, repeated]), np.log1p(100 * shares / per_word)


def average_path(rows: np.ndarray | int) -> np.ndarray:
    """Splits that it takes on average to single out one of ``rows`` rows."""
    rows = np.maximum(rows, 1)
    return np.where(rows > 2, 2 * (np.log(np.maximum(rows - 1, 1)) + np.euler_gamma) - 2 * (rows - 1) / rows, rows - 1.0)


@dataclass
class Forest:
    """Trees of random splits, each a full binary tree in arrays, and the least mean path of a usual row."""

    features: np.ndarray   # trees x inner nodes
    limits: np.ndarray
    paths: np.ndarray      # trees x leaves: splits up to there
    least: float = 0.0

    @classmethod
    def grow(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 12) -> Forest:
        """Grow trees on ``rows`` with splits anywhere between ``low`` and ``high``, also where no row is."""
        rng = np.random.default_rng(seed)
        inner = (1 << DEPTH) - 1
        forest = cls(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
        for tree in range(TREES):
            held = {0: (rng.permutation(rows)[:TREE_ROWS], low, high, 0.0)}
            for node in range(inner):
                own, least, most, splits = held.pop(node)
                left = right = own, least, most, splits
                if len(own) > 1:
                    feature = rng.integers(len(low))
                    limit = rng.uniform(least[feature], most[feature])
                    forest.features[tree, node], forest.limits[tree, node] = feature, limit
                    above, here = own[:, feature] > limit, np.arange(len(low)) == feature
                    left = own[~above], least, np.where(here, limit, most), splits + 1
                    right = own[above], np.where(here, limit, least), most, splits + 1
                held |= {2 * node + 1: left, 2 * node + 2: right}
            forest.paths[tree] = [held[leaf][3] + average_path(len(held[leaf][0])) for leaf in sorted(held)]
        return forest

    def path(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that set each row apart; unusual rows need few."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for features, limits, paths in zip(self.features, self.limits, self.paths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += paths[node - len(features)]
        return total / len(self.features)

    def calibrate(self, rows: np.ndarray, good: np.ndarray) -> None:
        """Set the limit that tells most labelled rows right, good and bad ones weighing the same."""
        path = self.path(rows)
        order = np.argsort(path)
        right = np.cumsum(np.where(good[order], -1 / good.sum(), 1 / (~good).sum()))
        best = int(right.argmax())
        self.least = float(path[order[best:best + 2]].mean())


def breaks_limits(counts: np.ndarray) -> np.ndarray:
    """Whether each text has too few words or too many repeated ones."""
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


def learn_from(docs: DataFrame, labels: DataFrame, at_most: int = SAMPLE_DOCUMENTS) -> Forest | None:
    """A forest from at most ``at_most`` labelled documents, drawn by a hash of their id."""
    chosen = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "label").limit(at_most))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            counts, shares = statistics(rows.column(1), data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(breaks_limits(counts)), pa.array(list(shares))], ["label", "failed", "shares"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(describe, "label int, failed boolean, shares array<double>").filter("not failed")
            .toArrow())
    good = rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    shares = np.array(rows["shares"].to_pylist())
    shares = shares[np.lexsort([*shares.T, good])]  # the same rows in the same order, however they arrived
    good.sort()
    forest = Forest.grow(shares[good], shares.min(axis=0), shares.max(axis=0))
    forest.calibrate(shares, good)
    return forest


def judge(docs: DataFrame, labels: DataFrame, at_most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, the counts of each document, ``base_failed`` (breaks a fixed limit), ``path`` and ``kept``.

    ``path`` is the mean number of splits that set the document apart, null without a forest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_from(docs, labels, at_most))

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for rows, data, offsets in texts.blocks(batches):
            counts, shares = statistics(rows.column(1), data, offsets)
            failed = breaks_limits(counts)
            path = forest.path(shares) if forest else np.full(len(failed), np.nan)
            kept = ~failed & (path > forest.least) if forest else ~failed
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(path, from_pandas=True),
                 pa.array(kept)], ["doc_id", *COUNTS, "base_failed", "path", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        verdicts, f"doc_id {kind}, {''.join(f'{name} long, ' for name in COUNTS)}base_failed boolean, path double, "
        "kept boolean")


def document_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule statistics of every document under ``base`` and whether it is usual enough to keep."""
    return judge(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
