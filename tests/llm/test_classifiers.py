"""Language identification and quality votes: accuracy on documents they never learned from, and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocatlas.llm import language, quality


@pytest.fixture(scope="module")
def docs(spark, sf001):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 34 !!"), (-4, "the " * 40_000)], "doc_id long, text string")
    return spark.read.parquet(os.path.join(sf001, "documents.parquet")).unionByName(odd, allowMissingColumns=True)


def test_language_of_held_out_documents(docs):
    found = language.identify(docs).cache()
    assert found.count() == docs.count()
    odd = {r["doc_id"]: r["lang_pred"] for r in found.filter("doc_id < 0").collect()}
    assert (odd[-1], odd[-2], odd[-3]) == (language.UNKNOWN,) * 3 and odd[-4] == "en"
    right = found.filter("held_out and lang_pred != 'und'").join(docs.filter("lang is not null"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9


def test_clean_documents_pass_the_language_filter(docs):
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id < 0").count() == 1
    assert kept.count() > 0.9 * docs.count()


def test_backpropagation_equals_numerical_gradient():
    rng = np.random.default_rng(0)
    unit = language.GatedUnit(rng.normal(0, 1, (6, 256)), rng.normal(0, 1, (6, 2)))
    codes, above = rng.integers(0, 4, (5, 3)), rng.normal(0, 1, (5, 2, 3))

    def loss() -> float:
        return float((unit.run(codes).astype(np.float64) * above).sum())

    trace: list = []
    unit.run(codes, trace)
    for parameter, gradient in zip((unit.table, unit.weights), unit.gradients(trace, above)):
        for at in [(0, 1), (3, 0), (5, 1)]:
            parameter[at] += 1e-2
            high = loss()
            parameter[at] -= 2e-2
            low = loss()
            parameter[at] += 1e-2
            assert gradient[at] == pytest.approx((high - low) / 2e-2, rel=0.05, abs=2e-3)


def test_quality_of_held_out_documents(spark, docs, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = quality.score_quality(docs, labels).cache()
    assert found.count() == docs.count() and found.filter("score between 0 and 1").count() == docs.count()
    right = found.filter("held_out").join(labels.filter("quality is not null"), "doc_id").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.75


def test_votes_equal_those_of_all_neighbours_one_by_one():
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.05, (120, quality.PATTERNS)).astype(np.float32)
    counts[40:80] = counts[0]  # forty equal documents: more than there are nearest ones
    labels = rng.integers(0, 2, 120)
    known = quality.Neighbours.learn(counts, labels)
    asked = np.vstack([counts[:50], rng.poisson(0.05, (50, quality.PATTERNS)), np.zeros((1, quality.PATTERNS))])
    vectors = known.project(asked.astype(np.float32)).astype(float)
    for vector, score in zip(vectors, known.vote(asked.astype(np.float32))):
        near = sorted(((float(vector @ other), label) for other, label in zip(known.vectors.astype(float), labels)), reverse=True)
        voters = [(max(cosine, 0) ** 4, label) for cosine, label in near if cosine >= near[quality.NEIGHBOURS - 1][0] - 1e-6]
        total = sum(weight for weight, _ in voters)
        expected = sum(weight * label for weight, label in voters) / total if total > 1e-9 else labels.mean()
        assert score == pytest.approx(expected, abs=1e-3)


def test_no_documents(spark, docs, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    assert quality.score_quality(docs.limit(0), labels).count() == 0
    assert language.identify(docs.limit(0)).count() == 0


def test_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.score_quality(docs.limit(5), labels).collect()} == {0.5}
    unknown = language.identify(docs.limit(5).withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in unknown.collect()} == {language.UNKNOWN}


def test_unlabelled_texts_pass_the_language_filter(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.keep_identified(docs).collect()] == [1]
