"""Exact deduplication as a stream with keyed state that never expires.

Documents arrive as fingerprints: the digest of the normalised text, the
document's id and a locator of its content (file and row).  A streaming
aggregation keeps one entry per digest on disk, in RocksDB with its changes
checkpointed to shared storage, so a restarted stream knows every text it has
ever seen.  Equal digests are only a hint: the texts behind each are fetched by
their locators and compared in full.

Texts are equal when identical after lower-casing A-Z only; null counts as
empty.  Of equal texts the one with the largest ``doc_id`` stays.  Defined
results for odd input: a null id ranks below all others; among rows with the
same id and text the last by locator stays, so exactly one row of a group does;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm.work import new_folder, settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Without preallocated files, thousands of small state stores take only the disk they fill.  All stores of an
#: executor share one bounded piece of memory outside the heap.
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def normalised(text: str | Column = "text") -> Column:
    """The text with A-Z in lower case; null becomes empty.  All-ASCII texts take the faster function."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc`` (all columns) and ``at``, the file and row that hold them.

    Only rows read straight from files have such a place; others are first written to the shared folder.
    """
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at")
    return read_from_files(docs).select(F.struct("*").alias("doc"), at)


def read_from_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows can be located in files, else a written copy."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return settle(docs, "located")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stream_entries(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Take in the fingerprints that are new in folder ``arrivals``; returns the entry of each digest seen so far.

    ``state`` holds the stream's checkpoint and the entries as they change; a later call with the same
    folders continues where this one ended.  Entry: ``digest``, ``keep`` (id and locator of the text
    that stays) and ``size``, the number of texts seen.
    """
    arriving = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
    entries = arriving.groupBy("digest").agg(
        F.max(F.struct("doc_id", "at")).alias("keep"), F.count(F.lit(1)).alias("size"))
    changes = f"{state}/changes"

    def record(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    with _settings(spark, STATE):
        (entries.writeStream.outputMode("update").foreachBatch(record)
         .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    # Sizes only grow, so the largest is the latest.
    return (spark.read.parquet(changes).groupBy("digest")
            .agg(F.max(F.struct("size", "keep")).alias("last")).select("digest", "last.keep", "last.size"))


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state: str | None = None) -> DataFrame:
    """Each row's group of equal texts.

    Columns: ``doc_id``, ``at``, ``keep`` (id and locator of the row that stays), ``group_size`` and
    ``digest``.  ``digest`` may be any function of the text: texts it confuses are told apart in full.
    """
    spark = docs.sparkSession
    state = state or new_folder(spark, "exact-dedup")
    placed = located(docs).select(F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"), "at")
    arrivals = f"{state}/arrivals"
    prints = placed.select("doc_id", "at", digest(normalised()).alias("digest"))
    prints.write.mode("append").parquet(arrivals)
    entries = stream_entries(spark, arrivals, state)
    grouped = spark.read.parquet(arrivals).join(entries, "digest")

    hits = grouped.filter("size > 1").select("at", "digest", "doc_id")
    copies = placed.select("at", normalised().alias("text")).join(hits, "at")
    differing = settle(copies.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                       .filter("a != b").select("digest"), "differing")
    grouped = grouped.select("doc_id", "at", "keep", F.col("size").alias("group_size"), "digest")
    if differing.isEmpty():
        return grouped
    confused = copies.join(differing, "digest")
    exact = confused.groupBy("text").agg(F.max(F.struct("doc_id", "at")).alias("keep"),
                                         F.count(F.lit(1)).alias("group_size"))
    told_apart = confused.join(exact, "text").select("doc_id", "at", "keep", "group_size", "digest")
    return grouped.join(differing, "digest", "left_anti").select(told_apart.columns).union(told_apart)


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns."""
    docs = read_from_files(docs)
    stays = group_copies(docs).filter("at = keep.at").select("at")
    return located(docs).join(stays, "at", "left_semi").select("doc.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document under ``base`` with the copy that stays in its place."""
    grouped = group_copies(spark.read.parquet(f"{base}/documents.parquet"))
    return grouped.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                          (F.col("at") == F.col("keep.at")).alias("kept"), F.col("digest").alias("text_sha256"))
