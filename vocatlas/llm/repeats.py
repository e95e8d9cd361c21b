"""Removing long passages that stand in a corpus more than once, with run-compressed suffix indexes.

Every string of ``length`` bytes contains one anchor: its 48 bytes with the
smallest hash.  Equal strings have equal anchors, so only stretches around
anchors that occur again can hold repeats; the rest of the corpus is done after
one pass.  Equal stretches repeat as a whole.  Where stretches around an anchor
differ, one of each kind goes to a task that joins them into one text and builds
its Burrows-Wheeler transform, kept as runs with the suffixes at run ends.
Between run ends a match only grows shorter by a byte from one position to the
next, so the longest match of every position is streamed from those samples.
An anchor with very many kinds of stretches around it (a passage common to much
of the corpus) is instead spread over tasks string by string.

Texts are UTF-8 bytes, matches never cross documents, and a string counts as
repeated when it also starts anywhere else, be it in the same document.  Defined
results for odd input: a null text counts as empty; rows that share a ``doc_id``
are judged one by one; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts
from vocatlas.llm.exact_dedup import read_from_files
from vocatlas.llm.work import settle

LENGTH = 200
ANCHOR = 48
#: Bytes of text in one index; it takes about 60 times as much memory while it is built.
INDEX_BYTES = 2_000_000
#: Kinds of stretches around one anchor that go to a single index at most: 2 MB of text.
KINDS = 6000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = 31  # bits that hold a position; the others hold a hash

PLACES = "file long, line long"
RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class Digests:
    """Hashes of any stretches of a text, from sums over its bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[data] * powers[:-1], dtype=np.uint64)])
        powers[1:] = _INVERSE
        self.inverse = np.multiply.accumulate(powers)

    def of(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        return texts.mix((self.sums[last] - self.sums[first]) * self.inverse[first])


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with the same anchor.

    Returns for each run its text, first string, number of strings, the anchor's hash and that of all its bytes.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    digests = Digests(data)
    grams = digests.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    ranked = (grams >> np.uint64(_PLACE) << np.uint64(_PLACE)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (window_minimum(ranked, length - ANCHOR + 1) & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(anchor)] == text[length - 1:]
    begins = whole.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    first = np.flatnonzero(begins)
    ends = whole.copy()
    ends[:-1] &= (anchor[1:] != anchor[:-1]) | ~whole[1:]
    last = np.flatnonzero(ends)
    return (text[first], first - offsets[text[first]], last - first + 1, grams[anchor[first]].view(np.int64),
            digests.of(first, last + length).view(np.int64))


class RunIndex:
    """Suffixes of a text in order, of which the transform's run ends are kept with their neighbours."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.size, self.words = len(data), np.zeros(len(data) + 8, np.uint64)
        for j in range(8):
            self.words[:self.size] = (self.words[:self.size] << np.uint64(8)) | padded[j:self.size + j]
        order = self._sort()
        before = np.where(order > 0, data[order - 1].astype(np.int16), -1)
        change = np.flatnonzero(before[1:] != before[:-1])
        self.first = (order[change + 1], order[change])  # a run's first suffix and the one above it
        self.last = (order[change], order[change + 1])   # a run's last suffix and the one below it

    def _sort(self) -> np.ndarray:
        """Suffix order by doubling the length compared; a suffix that ends comes before those that go on."""
        key, step = np.zeros(self.size, np.uint64), 7
        for j in range(step):  # nine bits a byte: 0 stands for the end of the text
            key <<= np.uint64(9)
            key[:max(self.size - j, 0)] |= (self.words[j:self.size] >> np.uint64(56)) + np.uint64(1)
        order = np.argsort(key)
        key = key[order]
        rows, rank = np.arange(self.size), np.empty(self.size, np.uint64)
        begins = np.ones(self.size, bool)  # rows that differ from the one above in the bytes compared so far
        while len(rows):
            some = order[rows]
            begins[rows[1:]] = fresh = key[1:] != key[:-1]
            rank[some] = np.maximum.accumulate(np.where(np.concatenate([[True], fresh]), rows, 0))
            rows = rows[~begins[rows] | ~np.append(begins, True)[rows + 1]]
            some = order[rows]
            after = np.minimum(some + step, self.size - 1)
            key = (rank[some] << np.uint64(32)) | np.where(some + step < self.size, rank[after] + np.uint64(1), np.uint64(0))
            by = np.argsort(key)
            order[rows], key = some[by], key[by]
            step *= 2
        return order

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of suffixes ``a`` and ``b``."""
        out, active = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(active):
            x, y = a[active] + out[active], b[active] + out[active]
            differ = self.words[x] ^ self.words[y]
            alike = np.full(len(active), 8)
            for j in range(8):
                alike[(differ >> np.uint64(56 - 8 * j)) > 0] = np.minimum(
                    alike[(differ >> np.uint64(56 - 8 * j)) > 0], j)
            alike = np.minimum(alike, self.size - np.maximum(x, y))
            out[active] += alike
            active = active[alike == 8]
        return out

    def matches(self) -> np.ndarray:
        """For each position, how far the text from there on also stands elsewhere."""
        longest = np.zeros(self.size, np.int64)
        for at, near in (self.first, self.last):
            reach = np.full(self.size, -1)
            reach[at] = at + self._common(at, near)
            known = np.maximum.accumulate(np.where(reach >= 0, np.arange(self.size), 0))
            longest = np.maximum(longest, reach[known] - np.arange(self.size))
        return longest


def _runs(marks: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]]))).tolist()
    return [{"first": a, "last": b} for a, b in zip(edges[::2], edges[1::2])]


def repeated_strings(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, which of its strings of ``length`` bytes start anywhere else in the pieces."""
    data = np.frombuffer(b"\xff".join(pieces), np.uint8)  # no UTF-8 text holds this byte
    found, at, out = RunIndex(data).matches() >= length, 0, []
    for piece in pieces:
        out.append(found[at:at + len(piece) - length + 1])
        at += len(piece) + 1
    return out


def _located(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"),
                       "doc_id", "text")


def find_stretches(placed: DataFrame, length: int) -> DataFrame:
    """Every stretch around an anchor: place, ``begin``, number of ``strings``, hashes ``anchor`` and ``digest``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            text, *columns = stretches(data, offsets, length)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(at), rows.column(1).take(at), *(pa.array(c, pa.int64()) for c in columns)],
                ["file", "line", "begin", "strings", "anchor", "digest"])

    return placed.select("file", "line", "text").mapInArrow(
        find, f"{PLACES}, begin long, strings long, anchor long, digest long")


def cut_pieces(placed: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The text of one stretch of each kind; for ``common`` anchors the hashes of its strings instead."""
    wanted = kinds.groupBy("file", "line").agg(
        F.collect_list(F.struct("anchor", "digest", "begin", "strings", "common")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            out: list[tuple] = []
            for wanted, start in zip(rows.column(0).to_pylist(), offsets.tolist()):
                for w in wanted:
                    piece = data[start + w["begin"]:start + w["begin"] + w["strings"] + length - 1]
                    hashes = None
                    if w["common"]:
                        hashes = Digests(piece).of(slice(0, w["strings"]), slice(length, None)).view(np.int64)
                    out.append((w["anchor"], w["digest"], None if w["common"] else piece.tobytes(), hashes))
                    if len(out) == 5000:
                        yield batch(out)
                        out = []
            yield batch(out)

    def batch(out: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate(types)],
                                          ["anchor", "digest", "piece", "hashes"])

    return placed.join(wanted, ["file", "line"]).select("wanted", "text").mapInArrow(
        cut, "anchor long, digest long, piece binary, hashes array<long>")


def search_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``digest`` and ``runs`` of strings that occur again, by an index over all pieces of an anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0

        def found() -> pa.RecordBatch:
            runs = [_runs(marks) for marks in repeated_strings([piece for *_, piece in held], length)]
            return pa.RecordBatch.from_arrays(
                [pa.array([a for a, *_ in held]), pa.array([d for _, d, _ in held]), pa.array(runs, RUNS)],
                ["anchor", "digest", "runs"])

        for rows in batches:
            for row in zip(*(column.to_pylist() for column in rows.columns)):
                if size > INDEX_BYTES and row[0] != held[-1][0]:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found()

    return (pieces.filter("piece is not null").select("anchor", "digest", "piece")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor long, digest long, runs array<struct<first:int,last:int>>"))


def find_repeats(placed: DataFrame, length: int = LENGTH, most_kinds: int = KINDS) -> DataFrame:
    """Stretches of bytes (``first``, ``last``, end exclusive; they may overlap) that repeat, by place of the text."""
    found = settle(find_stretches(placed, length), "stretches")
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("a"),
                                        F.max("digest").alias("b")).filter("n > 1")
    # Settled first, so that the join can split an anchor that much of the corpus shares.
    again = settle(again.select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "anchors")
    again = settle(found.join(again, "anchor"), "again")
    kinds = again.groupBy("anchor", "digest", "mixed").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("file", "line", "begin", "strings")).alias("one"))
    whole = kinds.filter("n > 1").select("anchor", "digest", F.lit(True).alias("whole"))

    mixed = settle(kinds.filter("mixed").select("anchor", "digest", "one.*"), "kinds")
    common = mixed.groupBy("anchor").count().filter(F.col("count") > most_kinds).select("anchor", F.lit(True).alias("c"))
    mixed = mixed.join(common, "anchor", "left").withColumn("common", F.coalesce("c", F.lit(False)))
    pieces = settle(cut_pieces(placed, mixed, length), "pieces")
    strings = pieces.filter("hashes is not null").select("anchor", "digest", F.posexplode("hashes").alias("at", "string"))
    twice = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    spread = strings.join(twice, ["anchor", "string"]).groupBy("anchor", "digest").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("last"))).alias("runs"))
    runs = search_pieces(pieces, length).union(spread).filter(F.size("runs") > 0)

    part = again.join(runs, ["anchor", "digest"]).select("file", "line", "begin", F.explode("runs").alias("run")).select(
        "file", "line", (F.col("begin") + F.col("run.first")).alias("first"),
        (F.col("begin") + F.col("run.last") + length - 1).alias("last"))
    return again.join(whole, ["anchor", "digest"]).select(
        "file", "line", F.col("begin").alias("first"),
        (F.col("begin") + F.col("strings") + length - 1).alias("last")).union(part)


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_kinds: int = KINDS) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that stand anywhere else too.

    Columns: ``doc_id``, ``n_bytes``, ``removed`` (runs of byte positions, end exclusive) and ``kept``,
    the remaining bytes; a cut may fall inside a character.
    """
    placed = _located(read_from_files(docs))
    repeats = find_repeats(placed, length, most_kinds).groupBy("file", "line").agg(
        F.collect_list(F.struct("first", "last")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            removed, kept = [], []
            for repeats, a, b in zip(rows.column(1).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                if not repeats:
                    removed.append([])
                    kept.append(data[a:b].tobytes())
                    continue
                depth = np.zeros(b - a + 1, np.int64)
                np.add.at(depth, [r["first"] for r in repeats], 1)
                np.add.at(depth, [r["last"] for r in repeats], -1)
                marks = np.cumsum(depth[:-1]) > 0
                removed.append(_runs(marks))
                kept.append(data[a:b][~marks].tobytes())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(offsets)), pa.array(removed, RUNS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.join(repeats, ["file", "line"], "left").select("doc_id", "repeats", "text").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<first:int,last:int>>, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document under ``base`` without passages of 200 bytes that repeat."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
