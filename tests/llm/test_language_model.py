"""Language-model scores: counts against brute force, probabilities that add up, and held-out texts better than by counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vocatlas.llm import language_model


def read(text: str | None) -> list[str | None]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)]
    out = []
    for i in range(400):  # each word is mostly followed by its successor
        at, text = rng.integers(60), []
        for _ in range(rng.integers(1, 60)):
            at = (at + 1) % 60 if rng.random() < 0.8 else rng.integers(60)
            text.append(words[at].upper() if rng.random() < 0.1 else words[at])
        out.append((i, " ".join(text)))
    return out + [(400, None), (401, ""), (402, "never seen words É"), (402, "w1 \t w2"), (None, "w3")]


def dealt(doc: int | None) -> bool:
    return zlib.crc32(("" if doc is None else str(doc)).encode()) % 7 == 2


@pytest.mark.parametrize("frequent, listed", [(1000, 200_000), (30, 45)])
def test_counts_equal_brute_force_and_model_beats_counts(spark, rows, frequent, listed):
    counts = Counter(token for doc, text in rows if not dealt(doc) for token in read(text))
    total, every = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    expected = sorted((str(doc), dealt(doc), len(read(text)), sum(t in counts for t in read(text)), total,
                       round(sum(math.log10((counts[t] + 1) / every) for t in read(text)), 6)) for doc, text in rows)
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), frequent, listed).collect()
    assert expected == sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"],
                               round(r["base_score"], 6)) for r in found)
    held = [r for r in found if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > (0.5 if frequent > 60 else 0.1)


def test_rare_words_are_told_apart_by_what_they_follow(spark):
    rng = np.random.default_rng(4)
    docs = []
    for i in range(600):  # two made-up languages, each with two common words and 200 rare ones
        name = "ab"[i % 2]
        docs.append((i, " ".join(f"{name}{rng.integers(2)} {name}rare{rng.integers(200)}" for _ in range(20))))
    found = language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), 5, 100).filter("held_out").collect()
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert gain > 0.45  # the order of common and rare words alone gives 0.3, the language as much again


def test_contexts_of_a_word_are_counted_once_for_each_class(spark):
    the, of = (language_model.tokens(np.frombuffer(w, np.uint8), np.array([0, len(w)]))[0][0] for w in (b"the", b"of"))
    words = spark.sparkContext.broadcast(language_model.WordList.of(
        np.array([the, of]).view(np.int64), np.array([9, 9]), np.array([0, 1]), 2))
    docs = spark.createDataFrame([("The cat cat of cat",), ("cat",), (None,), ("the dog",)] * 50, "text string").repartition(7)
    found = language_model.find_contexts(docs, words, 2).toArrow().combine_chunks()
    contexts, times, begin = language_model.read_contexts(found["contexts"].chunk(0))
    rows = sorted(tuple(zip(contexts[a:b].tolist(), times[a:b].tolist())) for a, b in zip(begin[:-1], begin[1:]))
    # The dog, the end of a text, and the cat.
    assert rows == sorted([((0, 50),), ((0, 50), (1, 50), (2, 100)), ((0, 100), (1, 50), (2, 50))])


def test_pairs_get_classes_and_only_those_of_two_rare_words_are_joined_twice(spark, tmp_path):
    rest = {1: (20, 5), 2: (21, 4)}
    # Word 9 is unknown; some pairs come twice, one has no word to look up.
    rows = [(before, 7, word, 8, n) for n, (before, word) in enumerate(
        [(1, None), (None, 1), (None, 2), (None, 2), (1, 2), (2, 1), (2, 2), (9, 1), (1, 9), (9, None), (None, 9), (None, None)])] * 2
    spark.createDataFrame(rows, f"{language_model.PAIR_COLUMNS}, n long").write.parquet(f"{tmp_path}/pairs")
    known = spark.createDataFrame([(code, *found) for code, found in rest.items()], "code long, class long, count long")
    joined = language_model.join_classes(spark.read.parquet(f"{tmp_path}/pairs"), known)
    found = Counter(tuple(r) for r in joined.select("n", "before_class", "word_class", "size").collect())
    assert found == Counter((n, rest.get(before, (7,))[0], *rest.get(word, (8, None))) for before, _, word, _, n in rows)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter \(isnotnull\(before#\d+L\) AND isnotnull\(word#\d+L\)\)", plan)


def test_probabilities_after_each_word_add_up():
    pairs = np.random.default_rng(1).integers(0, 50, (11, 10))
    assert np.allclose(np.exp(language_model.train(pairs, steps=50)).sum(axis=1), 1)


def test_no_training_documents(spark):
    docs = spark.createDataFrame([(next(i for i in range(99) if dealt(i)), "a b")], "doc_id long, text string")
    row = language_model.score_texts(docs).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0, 0)
    assert language_model.score_texts(docs.limit(0)).count() == 0
