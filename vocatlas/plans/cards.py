"""Written cards of indicators, found again as long as their sources stay the same.

A build writes each indicator's card rows as soon as they are computed, and
then notes them in a record: which indicator, from which state of which
sources, and where.  A build that was stopped, or that runs again over
unchanged sources, takes those cards from the record and computes only the
others.  A card counts as finished only once it is in the record, and nothing
is ever written over, so a build that dies half-way can't leave a broken card.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.schemas import SOURCES
from vocatlas.sources.scan import source_path

RECORD_SCHEMA = "name string, key string, path string"


def source_states(spark: SparkSession, base: str, names: Iterable[str] = tuple(SOURCES)) -> dict[str, str]:
    """A fingerprint of each source's files: their paths, sizes and times of change; absent sources are left out."""
    states = {}
    known = F.regexp_extract("path", r"/(\w+)\.parquet(?:/|$)", 1)
    for found in _listings(spark, [source_path(base, name) for name in names]):
        rows = found.groupBy(known.alias("name")).agg(
            F.count(F.lit(1)).alias("files"), F.sum(F.xxhash64("path", "length", "modificationTime").cast(
                "decimal(38,0)")).alias("hash"))
        states |= {r["name"]: f"{r['files']}:{r['hash']}" for r in rows.collect()}
    return states


def _listings(spark: SparkSession, paths: Sequence[str]) -> Iterable[DataFrame]:
    """File listings of all paths at once, or of each one that exists."""
    def listing(some: Sequence[str]) -> DataFrame:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(some))
                .select("path", "length", "modificationTime"))

    try:
        return [listing(paths)]
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return [] if len(paths) == 1 else [found for path in paths for found in _listings(spark, [path])]


class CardStore:
    """Finished tables under ``folder``, by name and state of the sources under ``base``.

    ``view`` names what else decides their content, such as the code that
    makes them and the states that the sources are restricted to.
    """

    def __init__(self, spark: SparkSession, folder: str, base: str, view: str = ""):
        self.spark, self.folder, self.base, self.view = spark, folder.rstrip("/"), base, view

    @cached_property
    def states(self) -> dict[str, str]:
        return source_states(self.spark, self.base)

    @cached_property
    def finished(self) -> dict[tuple[str, str], str]:
        """Paths of the tables in the record; of several for one key any will do."""
        try:
            rows = (self.spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(f"{self.folder}/record"))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return {}
        return {(r["name"], r["key"]): r["path"] for r in rows.groupBy("name", "key").agg(
            F.max("path").alias("path")).collect()}

    def key(self, sources: Sequence[str]) -> str:
        parts = [self.view, *(f"{name}={self.states.get(name)}" for name in sorted(sources))]
        return hashlib.sha256("\n".join([self.base, *parts]).encode()).hexdigest()

    def find(self, name: str, sources: Sequence[str]) -> str | None:
        """Where the finished table is, if there is one for the current state of its sources."""
        path = self.finished.get((name, self.key(sources)))
        if path:
            try:
                self.spark.read.schema("uf string").parquet(path)
            except AnalysisException as error:  # somebody cleaned up
                if "PATH_NOT_FOUND" not in str(error):
                    raise
                return None
        return path

    def write(self, name: str, sources: Sequence[str], table: DataFrame) -> str:
        """Write a table to a folder of its own, then enter it in the record."""
        entry = f"{name}-{uuid.uuid4().hex}"
        path = f"{self.folder}/tables/{entry}"
        table.write.parquet(path)
        # Entries have folders of their own, so that cards finished at the same time don't get in each other's way.
        row = {"name": name, "key": self.key(sources), "path": path}
        self.spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(field) for field, value in row.items()]).write.parquet(
            f"{self.folder}/record/{entry}")
        return path
