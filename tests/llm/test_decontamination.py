"""Benchmark passages: every word against a brute-force search for all windows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from vocatlas.llm import decontamination


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    items = [(f"q{i}", " ".join(rng.choice("abcdeé") + str(rng.randrange(30)) for _ in range(rng.choice([3, 10, 25]))))
             for i in range(30)]
    items += [("none", " ,; "), ("null", None), ("q0", items[1][1]), ("twin", items[2][1].upper())]
    docs = []
    for i in range(150):
        text = " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(40)))
        if rng.random() < 0.5:
            passage = words(rng.choice(items)[1])
            at = rng.randrange(max(1, len(passage) - 8))
            text += " -- " + ", ".join(passage[at:at + rng.randrange(8, 14)]).upper() + " " + text
        docs.append((i, text))
    docs += [(200, None), (201, ""), (201, items[3][1])]
    return docs, items


def brute_force(docs, items):
    windows = [(item, words(text)[i:i + 10]) for item, text in items if words(text)
               for i in range(max(1, len(words(text)) - 9))]
    for doc, text in docs:
        found, hit, ids = words(text), set(), set()
        for item, window in windows:
            for i in range(len(found) - len(window) + 1):
                if found[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(item)
        yield (doc, len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))


@pytest.mark.parametrize("at_most", [decontamination.BROADCAST_WINDOWS, 50])
def test_hits_equal_brute_force(spark, tables, at_most):
    docs, items = tables
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit(1))
    items_df = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contamination(docs_df, items_df, at_most=at_most).drop("hits", "items")
    expected = sorted(brute_force(docs, items))
    assert expected == sorted(map(tuple, found.collect()))

    clean = decontamination.drop_contaminated(docs_df, items_df, at_most=at_most)
    assert clean.columns == docs_df.columns
    assert clean.count() == sum(not row[-1] for row in expected)

    cut = decontamination.cut_contaminated(docs_df, items_df)
    left = {(r["doc_id"], len(words(r["text"]))) for r in cut.collect()}
    assert left == {(doc, n - hit) for doc, n, hit, *_ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_contamination(docs, none).first()["contaminated"] is False
    assert decontamination.drop_contaminated(docs.limit(0), none).count() == 0


def test_short_items_are_cut_and_long_ones_drop_the_document(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "a clean text of the day"), (2, f"so {passage} it is"), (3, "nothing here")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("short", "of the"), ("long", f"{passage} eleven"), ("none", None)],
                                  "item_id string, text string")
    left = decontamination.remove_contamination(docs, items)
    assert left.columns == docs.columns
    assert {r["doc_id"]: words(r["text"]) for r in left.collect()} == {
        1: ["a", "clean", "text", "day"], 3: ["nothing", "here"]}
