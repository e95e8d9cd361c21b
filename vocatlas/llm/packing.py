"""Packing tokenized documents into sequences of a fixed length with hardly any padding.

Each task packs the documents it reads as they come.  A document's full
windows are complete at once; its rest goes to the fill level that keeps the
sum of squared counts of partly filled windows smallest, which keeps all levels
in supply and lets windows close exactly full.  When the task's input ends, the
windows still open are cut together into full ones, and the last one into
sequences whose lengths are powers of two, which need no padding.

Defined results for odd input: a null or empty text is the end token alone;
rows that share a ``doc_id`` are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vocatlas.llm.texts import blocks
from vocatlas.llm.tokenizing import WordTokenizer

LENGTH = 2048
END = 1

#: A stretch of one document's ids: the document's place in the task, its first id, the ids, and the document's length.
Piece = tuple[object, int, bytes, int]


class LevelPacker:
    """Online packing of pieces into windows of ``length`` ids, with the open windows counted by fill level."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, size: int) -> int:
        """Fill level to put ``size`` ids on: the one after which the squared counts sum to the least."""
        before, after = self.counts[:self.length - size + 1], self.counts[size:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1]
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document's ids; yields the windows that this completes."""
        total, window = len(ids) // 4, 4 * self.length
        whole = len(ids) // window * window
        for at in range(0, whole, window):
            yield [(doc, at // 4, ids[at:at + window], total)]
        size = (len(ids) - whole) // 4
        if not size:
            return
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        pieces.append((doc, whole // 4, ids[whole:], total))
        self.counts[level] -= level > 0
        if level + size == self.length:
            yield pieces
        else:
            self.counts[level + size] += 1
            self.open[level + size].append(pieces)

    def close(self) -> Iterator[list[Piece]]:
        """Cut the open windows together, fullest first, into full ones and at last into powers of two."""
        left = [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]
        remaining = sum(len(ids) for _, _, ids, _ in left) // 4
        self.open.clear()
        self.counts[:] = 0
        room, pieces = 0, []
        for doc, start, ids, total in left:
            while ids:
                if not room:
                    room = self.length if remaining >= self.length else 1 << remaining.bit_length() - 1
                part, ids = ids[:4 * room], ids[4 * room:]
                pieces.append((doc, start, part, total))
                size = len(part) // 4
                start, room, remaining = start + size, room - size, remaining - size
                if not room:
                    yield pieces
                    pieces = []


def pack(docs: DataFrame, definition: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset where it stands.

    ``definition`` is the tokenizer's JSON.  Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``, and with
    ``with_ids`` the ``ids`` themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordTokenizer(shared.value), LevelPacker(length)
        sequence = TaskContext.get().partitionId() << 40
        end = END.to_bytes(4, "little")
        id_type = None

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out: list[list] = [[] for _ in names]
            for pieces in windows:
                offset = 0
                for doc, start, ids, total in pieces:
                    size = len(ids) // 4
                    for column, value in zip(out, (doc, start, size, zlib.crc32(ids), total, sequence, offset, ids)):
                        column.append(value)
                    offset += size
                sequence += 1
            types = [id_type, *[pa.int64()] * 6, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)

        for batch, _, _ in blocks(batches):
            id_type = batch.schema.field(0).type
            ids = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            yield rows([window for doc, found in zip(batch.column(0).to_pylist(), ids)
                        for window in packer.add(doc, found + end)])
        if id_type is not None:
            yield rows(list(packer.close()))

    return docs.select("doc_id", "text").mapInArrow(
        place, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
        "offset long" + ", ids binary" * with_ids)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` packed into sequences of 2048 ids."""
    return pack(spark.read.parquet(f"{base}/documents.parquet"), read_tokenizer())
