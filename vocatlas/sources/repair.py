"""Copies of the sources in which misspelt codes and blank labels are repaired.

The indicators compare codes exactly, so a row that says ``ESTADUAL `` instead of
``estadual`` would drop out of them without a word.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.catalog import constant_table
from vocatlas.functions import clean_label
from vocatlas.sources.scan import source_path

NETWORKS = {code: () for code in ("federal", "estadual", "municipal", "privada")}
SUBJECTS = {"matematica": ("MT",), "portugues": ("LP", "lingua_portuguesa")}
POSITIONS = {f"{i:02}": (str(i),) for i in range(1, 11)}


@dataclass(frozen=True)
class Repair:
    """A column to repair: free text, or codes with their other spellings."""
    table: str
    column: str
    codes: dict[str, tuple[str, ...]] | None = None


REPAIRS = (
    Repair("indicadores", "rede", NETWORKS),
    Repair("saeb", "rede", NETWORKS),
    Repair("saeb", "disciplina", SUBJECTS),
    Repair("pnad", "VD4009", POSITIONS),
    Repair("turma", "id_curso_educacao_profissional"),
    Repair("municipio", "nome"),
    Repair("cbo", "descricao"),
)

#: Latin letters with an accent and the plain letters below them.
ACCENTED = {chr(c): base for c in range(0xC0, 0x250) if (base := unicodedata.normalize("NFD", chr(c))[0]).isascii()}


def fold(c: Column) -> Column:
    """A text without case and accents, to compare spellings."""
    plain = F.translate(c, "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.lower(F.regexp_replace(plain, r"\p{M}", ""))


def known_code(repair: Repair, value: Column) -> Column:
    """The code that a value spells in some way; null if none."""
    spellings = {other.lower(): code for code, others in repair.codes.items() for other in (code, *others)}
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair]), fold(value))


def repaired(repair: Repair) -> Column:
    """The column's repaired value; repairing it again changes nothing."""
    label = clean_label(repair.column)
    return F.coalesce(known_code(repair, label), label) if repair.codes else label


def _counts(table: DataFrame, repairs: list[Repair]) -> DataFrame:
    measures = []
    for repair in repairs:
        before, after = F.col(repair.column), repaired(repair)
        unknown = after.isNotNull() & known_code(repair, after).isNull() if repair.codes else F.lit(False)
        measures.append(F.struct(
            F.lit(repair.table).alias("tabela"), F.lit(repair.column).alias("coluna"), F.count(F.lit(1)).alias("linhas"),
            F.count_if(before != after).alias("reparados"), F.count_if(before.isNotNull() & after.isNull()).alias("anulados"),
            F.count_if(unknown).alias("desconhecidos")))
    return table.agg(F.array(*measures).alias("found")).select(F.inline("found"))


def repair_sources(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write repaired copies of the sources under ``out_path`` and count what was repaired in each column.

    All rows and other columns are copied as they are; the sources themselves aren't touched.
    """
    if out_path.rstrip("/") == base.rstrip("/"):
        raise ValueError("repaired copies must go to a new location")
    counts = None
    for name in dict.fromkeys(repair.table for repair in REPAIRS):
        own = [repair for repair in REPAIRS if repair.table == name]
        table = spark.read.parquet(source_path(base, name))
        table.withColumns({repair.column: repaired(repair) for repair in own}).write.mode("overwrite").parquet(
            source_path(out_path, name))
        found = _counts(table, own)
        counts = found if counts is None else counts.unionByName(found)
    order = constant_table(spark, [(r.table, r.column) for r in REPAIRS], "tabela string, coluna string")
    return order.join(counts, ["tabela", "coluna"])
