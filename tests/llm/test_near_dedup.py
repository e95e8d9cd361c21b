"""Near-duplicate groups against a brute-force comparison of all pairs of shingle sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from vocatlas.llm import near_dedup


def shingles(text: str | None, words: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {doc: shingles(text, words) for doc, text in rows}
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def edited(words: list[str], rng: random.Random, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 200))]
        out += [edited(base, rng, rng.randrange(0, 6)) for _ in range(rng.randrange(1, 9))]
    out += ["", None, "   \n", "one", "ONE", "one two", "Éa one two", "éa one two", "x " * 500, "X " * 80, out[0].upper()]
    rng.shuffle(out)
    return list(zip(rng.sample(range(-50, 1000), len(out)), out))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
@pytest.mark.parametrize("block", [near_dedup.BLOCK, 200])
def test_groups_equal_brute_force(spark, rows, words, percent, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # small blocks: families compared in many tasks
    monkeypatch.setattr(near_dedup, "PART", block)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_dedup.near_copies(docs, words, percent).collect()}
    assert found == brute_force(rows, words, percent)


def test_one_document_of_each_group_stays_with_all_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit(1).alias("id"), F.lit("a").alias("key"), F.lit("b").alias("family"))
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {
        doc for doc, (_, root) in brute_force(rows, 5, 80).items() if doc == root}


def test_rows_without_id_and_repeated_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (3, text), (3, "other words stand here in this text"), (None, None),
                                  (9, "other words stand here in this text"), (7, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_dedup.near_copies(docs).collect()}
    assert found == {(None, 4, 3), (3, 4, 3), (3, 3, 3), (9, 3, 3), (None, 0, None), (7, 0, 7)}
    assert near_dedup.near_copies(docs.limit(0)).count() == 0


def test_groups_held_together_by_chains(spark):
    """Neighbours in a chain are alike, its ends have nothing in common: every document must find its own links."""
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[3 * i:3 * i + 60])) for i in range(100)]
    found = near_dedup.near_copies(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {
        doc: root for doc, (_, root) in brute_force(chain, 5, 80).items()}


def test_long_words_that_differ_stay_apart(spark):
    swapped = str.maketrans("ab", "ba")
    word = "a"
    for _ in range(11):
        word += word.translate(swapped)
    docs = spark.createDataFrame([(1, word), (2, word.translate(swapped)), (3, word.upper())], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_copies(docs).collect()} == {1: 1, 2: 2, 3: 1}
