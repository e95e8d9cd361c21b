"""Written tables that cut a job's lineage, in the folder that the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from vocatlas.session import checkpoint_dir

#: Folders made so far inside ``tidied``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this run's own under the session's checkpoint folder; not yet made."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def settle(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps survive lost executors without recomputing it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Remove at the end the folders that the steps inside made for themselves.

    A result that reads them must be written, to a path of the caller's own, before the end.
    """
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in made:
            files, place = _locate(spark, path)
            files.delete(place, True)


def find_finished(spark: SparkSession, pattern: str) -> str | None:
    """Path of a table that matches ``pattern`` and was written to its end, if there is one."""
    files, place = _locate(spark, f"{pattern}/_SUCCESS")
    found = files.globStatus(place)
    return found[0].getPath().getParent().toString() if found else None
