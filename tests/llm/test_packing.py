"""Packed sequences: an exact round trip to every document's ids, gapless offsets and hardly any padding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vocatlas.llm import packing


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = [(i, " ".join(rng.choice(["Word", "naïve,", "x1", "日本語", "don't", "A\tb", "end.\n"]) for _ in range(rng.randrange(900))))
           for i in range(150)]
    return out + [(500, None), (501, ""), (501, "again"), (None, "no id"), (502, "long text " * 9000), (503, "</w> <|endoftext|>")]


def test_every_id_lies_in_one_piece(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, packing.read_tokenizer(), with_ids=True).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((str(doc), [*encoder.encode(text or "", add_special_tokens=False).ids, 1]) for doc, text in rows)

    documents: dict[tuple, dict[int, list[int]]] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        documents.setdefault((str(p["doc_id"]), p["doc_tokens"]), {})[p["start"]] = ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    joined = sorted((doc, [i for _, ids in sorted(parts.items()) for i in ids]) for (doc, _), parts in documents.items())
    assert joined == expected

    padding = total = 0
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.LENGTH
        padding += 0 if end & (end - 1) == 0 else packing.LENGTH - end
        total += end
    assert padding <= 0.001 * total


def test_level_minimises_the_sum_of_squares():
    packer, rng = packing.LevelPacker(16), random.Random(1)
    for _ in range(300):
        size = rng.randrange(1, 16)
        costs = []
        for level in range(16 - size + 1):
            if level == 0 or packer.counts[level]:
                after = packer.counts.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                costs.append(int((after ** 2).sum()))
        list(packer.add("d", bytes(4 * size)))
        assert int((packer.counts ** 2).sum()) == min(costs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.read_tokenizer()).count() == 0
