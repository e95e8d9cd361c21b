"""Rule statistics against plain counts, and the forest's verdicts on documents it never saw."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vocatlas.llm import rules, texts

TEXTS = [
    None, "", " \n ", "one two three", "a b c d e f a b c d e x a b c d e", "é#é ü$ <b>|&| 10% *", "a a a a a a a",
    "line one\n\nline two\nline one\nline one \n\t\nline one", "x y\x0bz\x1cw", "word " * 40_000, "A1!? " * 6 + "end.",
    "漢字 " * 3, "a b c d e\na b c d e\n", "nothing said twice here at all, is there?"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    stretches = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if stretches[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_and_limits(spark):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    found = rules.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == {i: plain_counts(text) for i, text in enumerate(TEXTS)}
    for r in found:
        failed = r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]
        assert (r["base_failed"], r["kept"], r["path"]) == (failed, not failed, None)
    assert rules.judge(docs.limit(0), docs.select("doc_id", F.lit(1).alias("quality")).limit(0)).count() == 0


def test_long_words_that_powers_would_confuse():
    swapped = str.maketrans("ab", "ba")
    word = "a"
    for _ in range(11):
        word += word.translate(swapped)
    data = np.frombuffer(f"{word} {word.translate(swapped)} {word}".encode(), np.uint8)
    starts, lengths, _ = texts.find_words(data, np.array([0, len(data)]), texts.WHITE_SPACE)
    a, b, c = texts.word_codes(data, starts, lengths)
    assert a == c != b


def test_documents_that_the_forest_never_saw(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).filter("quality is not null")
    found = rules.judge(docs, labels.filter("doc_id % 2 = 0")).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    kept = {r["quality"]: r["share"] for r in found.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.93 and kept[0] < 0.1
