"""Codes in the sources that their directories don't know.

Indicators join towns, occupations and schools by code, and a row with an
unknown code would silently drop out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocatlas.functions import safe_percent
from vocatlas.sources.scan import Sources

# Table, column and the directory that must know its codes.
REFERENCES = (
    ("escola", "id_municipio", "municipio"),
    ("saeb", "id_municipio", "municipio"),
    ("caged", "id_municipio", "municipio"),
    ("caged", "cbo_2002", "cbo"),
    ("turma", "id_escola", "escola"),
    ("indicadores", "id_escola", "escola"),
    ("ideb", "id_escola", "escola"),
)


def code_counts(table: DataFrame, column: str, directory: DataFrame) -> DataFrame:
    """Rows per code of ``column`` (null included) and whether ``directory`` knows it."""
    known = directory.select(column).distinct().withColumn("known", F.lit(True))
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("n")).join(known, column, "left")


def source_references(sources: Sources, aside: str) -> DataFrame:
    """Null and orphan codes of each reference; orphan rows are written under ``aside``.

    Codes are counted before they meet the directory, so a hot code is one
    row there.  The orphan rows of a reference go to
    ``aside/<table>.<column>`` with two more columns naming it.
    """
    reports = []
    for table, column, directory in REFERENCES:
        codes = code_counts(sources[table], column, sources[directory])
        orphan = F.col(column).isNotNull() & F.col("known").isNull()
        fault = [F.lit(table).alias("tabela"), F.lit(column).alias("coluna")]
        sources[table].join(codes.filter(orphan).select(column), column, "left_semi").select(*fault, "*") \
            .write.mode("overwrite").parquet(f"{aside}/{table}.{column}")
        total = codes.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orfas"),
            F.count_if(orphan).alias("valores_orfaos"))
        reports.append(total.select(*fault, "*", safe_percent(
            "orfas", F.col("linhas") - F.col("nulos"), 2).alias("pct_orfas")))
    return reduce(DataFrame.unionByName, reports)
