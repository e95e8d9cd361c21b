"""Repeated passages against a brute-force count of every string."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocatlas.llm import repeats


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    data = [(text or "").encode() for _, text in rows]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for (doc, _), d in zip(rows, data):
        marks = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                marks[i:i + length] = True
        spans = int((np.diff(np.concatenate([[0], marks.astype(int)])) == 1).sum())
        out.append((str(doc), len(d), int(marks.sum()), spans, bytes(b for b, m in zip(d, marks) if not m)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)

    def prose(n: int) -> str:
        return " ".join(rng.choice(["été", "word", "x", "long-winded", "日本", "of"]) + str(rng.randrange(99)) for _ in range(n))

    shared = [prose(60) for _ in range(5)]
    out = []
    for i in range(120):
        text = prose(rng.randrange(0, 80))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            a = rng.randrange(len(passage) // 2)
            text += passage[a:a + rng.randrange(150, 500)] + prose(rng.randrange(30))
        out.append((i, text))
    out += [(200, None), (201, ""), (202, "a" * 199), (203, "b" * 201), (204, "ab" * 300), (205, out[7][1]), (7, out[7][1]),
            (None, "c" * 200), (206, "a" * 200)]
    return out


@pytest.mark.parametrize("most_kinds", [repeats.KINDS, 3])
def test_removed_bytes_equal_brute_force(spark, rows, most_kinds, monkeypatch):
    monkeypatch.setattr(repeats, "INDEX_BYTES", 5000)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("file", F.lit("x"))
    found = repeats.remove_repeats(docs, most_kinds=most_kinds).collect()
    assert brute_force(rows, repeats.LENGTH) == sorted(
        (str(r["doc_id"]), r["n_bytes"], sum(b - a for a, b in r["removed"]), len(r["removed"]), bytes(r["kept"]))
        for r in found)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [b"banana", b"a", b"aaaaaaaaaaaaaaaaaaaaaa", b"abracadabra" * 9, bytes(20) + b"x" + bytes(9)])
def test_longest_matches_of_every_position(text):
    def common(i: int, j: int) -> int:
        n = 0
        while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
            n += 1
        return n

    expected = [max([common(i, j) for j in range(len(text)) if j != i], default=0) for i in range(len(text))]
    assert repeats.RunIndex(np.frombuffer(text, np.uint8)).matches().tolist() == expected
