"""From raw documents to training sequences, in five stages.

Each stage reads the documents that the one before it kept, as a written table,
so a lost executor costs work of one stage at most.  So does a stopped run, if it named its folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from vocatlas.llm.decontamination import remove_contamination
from vocatlas.llm.exact_dedup import drop_copies
from vocatlas.llm.language import keep_identified
from vocatlas.llm.near_dedup import drop_near_copies
from vocatlas.llm.packing import pack, read_tokenizer
from vocatlas.llm.work import find_finished, new_folder, tidied
from vocatlas.plans.cards import source_states


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one known language."""
    return keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share at least 80 percent of their five-word shingles."""
    return drop_near_copies(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark, and cut out its items of a few words."""
    return remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents left into sequences of 2048, ids included."""
    return pack(docs, read_tokenizer(), with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_copies),
    ("near deduplication", remove_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over ``documents`` under ``sf_dir``; returns the packed pieces.

    The stages' tables stay in ``folder``, by default a new one under the session's checkpoint folder.
    A run over unchanged tables that names the folder of a stopped run goes on after its last finished
    stage.  Take another folder after changing a stage.
    """
    if folder:
        states = source_states(spark, sf_dir, ("documents", "benchmark"))
        folder = f"{folder.rstrip('/')}/{hashlib.sha256(repr(sorted(states.items())).encode()).hexdigest()}"
    else:
        folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = find_finished(spark, f"{folder}/{number}-*")
        if not path:
            path = f"{folder}/{number}-{uuid.uuid4().hex}"
            with tidied(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
