"""Releases of the reports, kept side by side, and what changed from one to another.

Sources are revised: a register adds late declarations and a survey a quarter.
Every release has a folder of its own that is never written again, and two of
them are compared by what they published, not by the tables behind them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.catalog import SCOPES
from vocatlas.plans.reports import build_state_reports, read_reports, stored_rows

KEYS = ["uf", "indicator", "recorte"]


def publish_release(spark: SparkSession, base: str, folder: str, name: str, built_at: str | None = None,
                    only: Mapping[str, str] | None = None) -> str:
    """Build all reports from the sources under ``base`` and store them as release ``name``; returns its path.

    ``only`` restricts sources to rows that meet an SQL condition, such as
    what had been loaded by the day of the release.  An existing release is
    never changed: its name is taken.
    """
    path = f"{folder.rstrip('/')}/{name}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        raise ValueError(f"release {name!r} exists already")
    build_state_reports(spark, base, path, built_at=built_at, only=only)
    return path


def _change(before: Column, after: Column) -> Column:
    return (F.when(before.isNull() & after.isNull(), "sem_dado").when(before.isNull(), "novo")
            .when(after.isNull(), "perdido").when(before == after, "igual").otherwise("mudou"))


def release_changes(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Every value found in either of two stored releases, with its value, data year and rank in both.

    ``situacao`` is 'novo' or 'perdido' where only one release has a value,
    'igual' or 'mudou' where both do, and 'sem_dado' where neither does.
    """
    sides = []
    for path, suffix in ((earlier, "_antes"), (later, "_depois")):
        rows = stored_rows(read_reports(spark, path, SCOPES))
        sides.append(rows.select(*KEYS, *[F.col(c).alias(c + suffix) for c in ("valor", "vintage", "posicao")]))
    before, after = F.col("valor_antes"), F.col("valor_depois")
    return sides[0].join(sides[1], KEYS, "full").select(
        *KEYS, "valor_antes", "valor_depois", (after - before).alias("variacao"), "vintage_antes", "vintage_depois",
        "posicao_antes", "posicao_depois", _change(before, after).alias("situacao"))
