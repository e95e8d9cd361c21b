"""Exact copies: groups against a plain dictionary, colliding digests, and a stream that continues."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vocatlas.llm import exact_dedup

ROWS = [(1, "Same TEXT"), (5, "same text"), (3, "same text "), (2, None), (9, ""), (4, "ÀB"), (6, "àb"), (8, "Àb"),
        (7, "x" * 50_000), (7, "X" * 50_000), (None, "alone"), (10, "ALONE")]


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("at", F.lit(0)).withColumn("doc", F.lit(1))


def test_groups_equal_a_dictionary(docs):
    groups: dict[str, list] = {}
    for doc, text in ROWS:
        groups.setdefault(lowered(text), []).append(doc)
    expected = sorted((str(doc), max((d for d in groups[lowered(text)] if d is not None), default=None),
                       len(groups[lowered(text)]), hashlib.sha256(lowered(text).encode()).hexdigest())
                      for doc, text in ROWS)
    found = exact_dedup.group_copies(docs)
    assert expected == sorted((str(r["doc_id"]), r["keep"]["doc_id"], r["group_size"], r["digest"]) for r in found.collect())
    assert found.filter("at = keep.at").count() == len(groups)


def test_colliding_digests_are_told_apart_by_the_texts(docs):
    by_text = exact_dedup.group_copies(docs).select("doc_id", "keep.doc_id", "group_size").collect()
    by_length = exact_dedup.group_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert sorted(map(str, by_text)) == sorted(map(str, by_length.select("doc_id", "keep.doc_id", "group_size").collect()))


def test_one_row_of_each_group_stays_with_all_columns(docs):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(["5", "3", "9", "6", "8", "7", "10"])
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_stream_continues_with_what_it_has_seen(spark, tmp_path):
    state = str(tmp_path / "state")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    exact_dedup.group_copies(first, state=state)
    second = spark.createDataFrame([(3, "A")], "doc_id long, text string")
    prints = exact_dedup.located(second).select(
        F.col("doc.doc_id"), "at", exact_dedup.sha256(exact_dedup.normalised(F.col("doc.text"))).alias("digest"))
    prints.write.mode("append").parquet(f"{state}/arrivals")
    entries = exact_dedup.stream_entries(spark, f"{state}/arrivals", state)
    assert {(r["keep"]["doc_id"], r["size"]) for r in entries.collect()} == {(3, 2), (2, 1)}
