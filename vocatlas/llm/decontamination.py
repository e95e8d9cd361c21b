"""Benchmark decontamination: find and remove documents or passages that repeat benchmark items.

The benchmark's word windows are broadcast as a hash set.  Every document is
read once, its own windows are looked up in that set, and each hit is verified
on the words themselves, so a chance match of hashes never counts.

Texts compare with A-Z lower-cased; a word is a run of digits, letters a-z and
characters beyond ASCII.  Defined results for odd input: a null or empty text
has no words and is never contaminated; an item shorter than a window is one
window of its own length; an item without words matches nothing; an item
without an id marks the words it matches but is not listed; rows that share a
``doc_id`` are judged one by one; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts
from vocatlas.llm.work import settle

WINDOW = 10
#: Most benchmark windows broadcast at once, about 50 MB; a larger benchmark takes several scans.
BROADCAST_WINDOWS = 250_000

SEPARATOR = np.ones(128, bool)
SEPARATOR[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False
SEPARATOR = np.concatenate([SEPARATOR, np.zeros(128, bool)])

_STEP = np.uint64(0xD1342543DE82EF95)


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of every run of ``size`` consecutive words."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes[:n].copy()
    for j in range(1, size):
        out *= _STEP
        out += codes[j:j + n]
    return out


class Words:
    """The normalised words of a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = texts.LOWER[data]
        self.starts, self.lengths, self.first = texts.find_words(self.data, offsets, SEPARATOR)
        self.codes = texts.word_codes(self.data, self.starts, self.lengths)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all windows of ``size`` words, and which of them lie within one text."""
        codes = window_codes(self.codes, size)
        return codes, self.text[:len(codes)] == self.text[size - 1:]

    def spell(self, word: int, size: int) -> bytes:
        return b" ".join(self.data[s:s + n].tobytes() for s, n in zip(
            self.starts[word:word + size].tolist(), self.lengths[word:word + size].tolist()))


class WindowSet:
    """Benchmark windows by length: a bitmap that most lookups end at, then the spelled windows with their items."""

    def __init__(self, rows: list[tuple[int, int, bytes, str | None]]):
        self.items: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        for size, _, spelled, item in rows:
            self.items[size][bytes(spelled)] += [item] if item is not None else []
        self.items = {size: dict(found) for size, found in self.items.items()}
        self.bits = max(16, 6 + len(rows).bit_length())
        self.maps = {size: np.zeros(1 << self.bits, bool) for size in self.items}
        for size, code, *_ in rows:
            self.maps[size][code & ((1 << self.bits) - 1)] = True

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an occurrence of a window, and the items found in each text."""
        depth = np.zeros(len(words.codes) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        mask = np.uint64((1 << self.bits) - 1)
        for size, known in self.items.items():
            codes, whole = words.windows(size)
            for at in np.flatnonzero(self.maps[size][(codes & mask).astype(np.int64)] & whole).tolist():
                found = known.get(words.spell(at, size))
                if found is not None:
                    depth[at] += 1
                    depth[at + size] -= 1
                    items[int(words.text[at])].update(found)
        return np.cumsum(depth[:-1]) > 0, items


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of the benchmark: size, code, words and the item it stands in."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            words, out = Words(data, offsets), []
            ids = rows.column(0).to_pylist()
            for i, n in enumerate(np.diff(words.first).tolist()):
                size = min(window, n)
                out += [(size, at, i) for at in range(int(words.first[i]), int(words.first[i]) + n - size + 1) if n]
            codes = {size: words.windows(size)[0].view(np.int64) for size in {size for size, *_ in out}}
            yield pa.RecordBatch.from_arrays([
                pa.array([size for size, *_ in out], pa.int32()),
                pa.array([int(codes[size][at]) for size, at, _ in out], pa.int64()),
                pa.array([words.spell(at, size) for size, at, _ in out], pa.binary()),
                pa.array([ids[i] for *_, i in out], pa.string())], ["size", "code", "words", "item"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(spell, "size int, code long, words binary, item string").distinct()


def long_enough(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The benchmark with a column ``whole``: whether an item has at least ``window`` words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            whole = np.diff(Words(data, offsets).first) >= window
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(whole)], ["item_id", "text", "whole"])

    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        measure, "item_id string, text string, whole boolean")


def window_sets(benchmark: DataFrame, window: int = WINDOW,
                at_most: int = BROADCAST_WINDOWS) -> Iterator[WindowSet]:
    """The benchmark's windows in sets of about ``at_most``, so that each fits into a broadcast."""
    found = settle(benchmark_windows(benchmark, window))
    parts = -(-found.count() // at_most) or 1
    for part in range(parts):
        rows = found.filter(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        yield WindowSet([(r["size"], r["code"], r["words"], r["item"]) for r in rows])


def _scan(known, report: Callable) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            words = Words(data, offsets)
            hit, items = known.value.search(words)
            yield report(rows, words, hit, items)
    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       at_most: int = BROADCAST_WINDOWS) -> DataFrame:
    """For each document: its words, how many repeat a benchmark window, where they stand, and the items found.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the ids found,
    sorted and comma-joined), ``contaminated``, ``hits`` (runs of word positions, end exclusive)
    and ``items``.
    """

    def report(rows: pa.RecordBatch, words: Words, hit: np.ndarray, items: dict[int, set[str]]) -> pa.RecordBatch:
        before = zip(rows.column(2).to_pylist(), rows.column(3).to_pylist())
        runs, listed = [], []
        for i, (old_runs, old_items) in enumerate(before):
            first, last = words.first[i:i + 2]
            here = hit[first:last]
            if old_runs:
                here = here.copy()
                for run in old_runs:
                    here[run["first"]:run["last"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[0], here.view(np.int8), [0]]))).tolist() if here.any() else []
            runs.append([{"first": a, "last": b} for a, b in zip(edges[::2], edges[1::2])])
            listed.append(sorted(items.get(i, set()).union(old_items)))
        return pa.RecordBatch.from_arrays([
            rows.column(0), rows.column(1), pa.array(runs, RUNS), pa.array(listed, pa.list_(pa.string())),
            pa.array(np.diff(words.first), pa.int64())], ["doc_id", "text", "hits", "items", "n_words"])

    RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    columns = "hits array<struct<first:int,last:int>>, items array<string>, n_words long"
    spark, found = docs.sparkSession, docs.select(
        "doc_id", "text", F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    for k, known in enumerate(window_sets(benchmark, window, at_most)):
        if k:
            found = settle(found.drop("n_words"))
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(known), report),
                                 f"doc_id {kind}, text string, {columns}")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "hits", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      at_most: int = BROADCAST_WINDOWS) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""

    def report(rows: pa.RecordBatch, words: Words, hit: np.ndarray, items: dict[int, set[str]]) -> pa.RecordBatch:
        dirty = np.zeros(rows.num_rows, bool)
        dirty[words.text[hit]] = True
        return rows.filter(pa.array(~dirty))

    for known in window_sets(benchmark, window, at_most):
        docs = docs.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(known), report), docs.schema)
    return docs


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                     at_most: int = BROADCAST_WINDOWS) -> DataFrame:
    """All documents, with every passage that repeats a benchmark window cut out of ``text``.

    A passage runs from its first word's first byte to its last word's last.
    """

    def report(rows: pa.RecordBatch, words: Words, hit: np.ndarray, items: dict[int, set[str]]) -> pa.RecordBatch:
        place = rows.schema.get_field_index("text")
        if not hit.any():
            return rows
        data, offsets = texts.flatten(rows.column(place))
        linked = hit[1:] & hit[:-1] & (words.text[1:] == words.text[:-1])
        begins = np.flatnonzero(hit & ~np.concatenate([[False], linked]))
        ends = np.flatnonzero(hit & ~np.concatenate([linked, [False]]))
        depth = np.zeros(len(data) + 1, np.int8)
        np.add.at(depth, words.starts[begins], 1)
        np.add.at(depth, words.starts[ends] + words.lengths[ends], -1)
        keep = np.cumsum(depth[:-1], dtype=np.int8) == 0
        left = np.concatenate([[0], np.cumsum(keep)])[offsets]
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), rows.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[keep])])
        column = pa.compute.if_else(rows.column(place).is_null(), None, column.cast(pa.binary()))
        return rows.set_column(place, "text", column.cast(rows.schema.field(place).type))

    for known in window_sets(benchmark, window, at_most):
        docs = docs.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(known), report), docs.schema)
    return docs


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages, with all their columns.

    A document that repeats a whole window is dropped.  Items shorter than a window may be common words
    that clean documents hold too, so these are only cut out of ``text``.
    """
    items = settle(long_enough(benchmark, window))
    short = items.filter(~F.col("whole"))
    docs = drop_contaminated(docs, items.filter("whole"), window)
    return docs if short.isEmpty() else cut_contaminated(docs, short, window)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document under ``base`` held against every benchmark item."""
    found = find_contamination(spark.read.parquet(f"{base}/documents.parquet"),
                               spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.drop("hits", "items")
