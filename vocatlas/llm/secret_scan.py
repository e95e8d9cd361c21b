"""Secret scanning of every version of every document, with a ledger of what has been scanned.

A text is addressed by its SHA-256, so copies and returning versions are one
blob.  The ledger, a Parquet folder that runs append to, records for each blob
the rule versions applied and the places found.  A run scans only pairs of
blob and rule version that the ledger lacks, each once, and joins the findings
back to all documents that hold the blob.

Defined results for odd input: a null text counts as empty; documents that
share an id are reported row by row; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.llm import texts
from vocatlas.llm.work import new_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: re.Pattern
    group: int
    least: int
    hints: tuple[bytes, ...]  # a text, lower-cased, without any of these can't match

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                                 r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6,
         (b"passw", b"secret", b"token", b"api")),
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]+"), 0, 20, (b"akia",)),
    Rule("hex", 1, re.compile(r"[0-9a-f]+"), 0, 24, ()),
)

_NOT_HEX = np.ones(256, bool)
_NOT_HEX[[*b"0123456789abcdef"]] = False

FOUND = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))


def find(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end, in code points, of the rule's matches in ``text``."""
    return [m.span() for m in rule.pattern.finditer(text) if len(m[rule.group]) >= rule.least]


def _candidates(rule: Rule, data: np.ndarray, offsets: np.ndarray, lowered: list[bytes]) -> list[int]:
    """Texts that may match: those with one of the rule's hints, or with a long enough run of hex digits."""
    if rule.hints:
        return [i for i, text in enumerate(lowered) if any(hint in text for hint in rule.hints)]
    starts, lengths, _ = texts.find_words(data, offsets, _NOT_HEX)
    return np.unique(np.searchsorted(offsets, starts[lengths >= rule.least], "right") - 1).tolist()


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Apply to each ``text`` the rules named in ``wanted``; gives ``blob``, ``rules`` and the places ``found``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in texts.blocks(batches):
            whole, column = texts.LOWER[data].tobytes(), rows.column(2)
            lowered = [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            wanted = rows.column(1).to_pylist()
            found: list[list[dict]] = [[] for _ in wanted]
            for rule in rules:
                for i in _candidates(rule, data, offsets, lowered):
                    if rule.name in wanted[i]:
                        found[i] += [{"kind": rule.kind, "first": a, "last": b}
                                     for a, b in find(column[i].as_py(), rule)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(found, FOUND)],
                                             ["blob", "rules", "found"])

    return blobs.select("blob", "wanted", "text").mapInArrow(
        scan, "blob binary, rules array<string>, found array<struct<kind:string,first:int,last:int>>")


def _read(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the places ``found`` of every document, after bringing the ``ledger`` folder up to date."""
    spark = docs.sparkSession
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256)))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    # One holder of each blob stands for all: only its text travels on, and no blob gathers in one task.
    unseen = versions.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    known = _read(spark, ledger)
    if known is None:
        unseen = unseen.withColumn("wanted", names)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        unseen = (unseen.join(seen, "blob", "left")
                  .withColumn("wanted", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
                  .filter(F.size("wanted") > 0).drop("seen"))
    chosen = versions.join(unseen.withColumnRenamed("blob", "address"),
                           (F.col("blob") == F.col("address")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    scan_blobs(chosen, rules).write.mode("append").parquet(ledger)

    current = F.array(*(F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.name).alias("rule")) for rule in rules))
    findings = (spark.read.parquet(ledger)
                .select("blob", F.explode(F.filter(
                    "found", lambda f: F.exists(current, lambda c: (c["kind"] == f["kind"])
                                                & F.array_contains("rules", c["rule"])))).alias("place"))
                .groupBy("blob").agg(F.collect_set("place").alias("found")))
    return versions.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", F.coalesce("found", F.array().cast("array<struct<kind:string,first:int,last:int>>")).alias("found"))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda found: found == kind


def document_secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document under ``base``: how many of each kind, and all places as ``kind:start:end``.

    Without a ``ledger`` folder to continue, the run keeps one of its own.
    """
    found = scan_secrets(spark.read.parquet(f"{base}/documents.parquet"), ledger or new_folder(spark, "secret-ledger"))
    order = F.array(*(F.lit(rule.kind) for rule in RULES))
    places = F.transform(
        F.array_sort(F.transform("found", lambda f: F.struct(
            f["first"].alias("first"), F.array_position(order, f["kind"]).alias("place"), f["last"].alias("last"),
            f["kind"].alias("kind")))),
        lambda f: F.concat_ws(":", f["kind"], f["first"], f["last"]))
    spans = F.array_join(places, ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter(F.col("found")["kind"], _is(rule.kind))).cast("long").alias(f"n_{rule.kind}")
          for rule in RULES),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
