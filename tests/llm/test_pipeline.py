"""The corpus pipeline: which documents its stages keep, and how a stopped run goes on."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def text(start: int, words: int = 60) -> str:
    return " ".join(f"word{i}" for i in range(start, start + words))


@pytest.fixture
def base(spark, tmp_path):
    rows = [
        (1, text(0)), (2, text(0)), (3, text(0).upper()),              # equal texts: the last one stays
        (4, text(100, 100)), (5, text(100, 100) + " more"),            # near copies: the first one stays
        (6, text(300) + " " + text(1000, 20)),                         # holds a benchmark item
        (7, text(400)), (8, "word " * 5000), (9, text(430, 60)), (10, None), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit(None).cast("string").alias("lang"), F.lit("web").alias("source"), F.length("text").alias("n_chars"))
    docs.write.parquet(f"{tmp_path}/in/documents.parquet")
    spark.createDataFrame([("a", text(1000, 20))], "item_id string, text string").write.parquet(
        f"{tmp_path}/in/benchmark.parquet")
    return tmp_path


def test_copies_and_benchmark_texts_go_and_others_stay(spark, base):
    found = corpus_pipeline.run(spark, f"{base}/in").cache()
    assert {r["doc_id"] for r in found.select("doc_id").distinct().collect()} == {3, 4, 7, 8, 9}
    tokens = found.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert tokens.filter("n != all").count() == 0


def test_a_stopped_run_goes_on_after_its_last_stage(spark, base, monkeypatch):
    started = []

    def counted(name, stage, fails=False):
        def run(*args):
            started.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, run

    stages = corpus_pipeline.STAGES[1:4]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=s is stages[2]) for s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, f"{base}/in", f"{base}/run")
    names = [name for name, _ in stages]
    assert started == names
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    first = corpus_pipeline.run(spark, f"{base}/in", f"{base}/run").count()
    assert started == names + names[2:]

    # Other documents: every stage runs again.
    spark.createDataFrame([(20, text(5000))], "doc_id long, text string").write.mode("append").parquet(
        f"{base}/in/documents.parquet")
    assert corpus_pipeline.run(spark, f"{base}/in", f"{base}/run").count() == first + 1
    assert started == names + names[2:] + names


def test_no_documents(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string, lang string"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
