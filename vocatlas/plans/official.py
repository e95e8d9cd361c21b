"""Comparison of computed values with published official figures.

A computed value passes when it lies within 2 points, or within 10 percent,
of the official figure for the same scope, indicator, cut and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.catalog import constant_table

# Published figures used as the default comparison set: upper-secondary IDEB
# 2023 of the state network per state (INEP), the NEET rate of people aged
# 15-29 in 2024 for Brazil and Paraná (IBGE), and the technical share of
# upper-secondary enrolment in 2024 for Brazil (INEP).
OFFICIAL_FIGURES: tuple[tuple[str, str, str, int, float], ...] = (
    ("ES", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.8),
    ("TO", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.2),
    ("AC", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.0),
    ("AL", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.1),
    ("RS", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.2),
    ("GO", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.8),
    ("SE", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.0),
    ("MT", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.4),
    ("MG", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.2),
    ("BA", "qua_ideb_escolas_ept", "rede_estadual", 2023, 3.9),
    ("PA", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.4),
    ("PB", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.0),
    ("PR", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.9),
    ("SP", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.5),
    ("PI", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.5),
    ("RN", "qua_ideb_escolas_ept", "rede_estadual", 2023, 3.7),
    ("MA", "qua_ideb_escolas_ept", "rede_estadual", 2023, 3.8),
    ("MS", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.0),
    ("SC", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.2),
    ("RJ", "qua_ideb_escolas_ept", "rede_estadual", 2023, 3.7),
    ("PE", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.5),
    ("DF", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.2),
    ("CE", "qua_ideb_escolas_ept", "rede_estadual", 2023, 4.3),
    ("BR", "mer_neet_rate", "total_estado", 2024, 18.5),
    ("PR", "mer_neet_rate", "total_estado", 2024, 14.55),
    ("BR", "pne_m12a", "total_estado", 2024, 17.2),
)

OFFICIAL_SCHEMA = "uf string, indicator string, recorte string, ano bigint, valor_oficial double"


def official_df(spark: SparkSession) -> DataFrame:
    return constant_table(spark, list(OFFICIAL_FIGURES), OFFICIAL_SCHEMA)


def yearly_values(named: dict[str, DataFrame]) -> DataFrame:
    """Long ``uf, indicator, recorte, ano, valor`` from per-year indicator results."""
    out = None
    for code, df in named.items():
        recorte = F.col("recorte") if "recorte" in df.columns else F.lit("total_estado")
        part = df.select("uf", F.lit(code).alias("indicator"), recorte.alias("recorte"), "ano",
                         F.col("valor").cast("double").alias("valor"))
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_official(values: DataFrame, official: DataFrame, points: float = 2.0,
                       relative: float = 0.10) -> DataFrame:
    """One row per official figure: our value, the deltas and whether it passes.

    A figure we cannot compute (no value that year) is reported as not passing.
    """
    out = official.join(values, ["uf", "indicator", "recorte", "ano"], "left")
    delta = F.col("valor") - F.col("valor_oficial")
    rel = F.try_divide(delta, F.abs(F.col("valor_oficial")))
    passes = (F.abs(delta) <= points) | (F.abs(rel) <= relative)
    return out.select("uf", "indicator", "recorte", "ano", "valor", "valor_oficial",
                      F.round(delta, 4).alias("delta"), F.round(rel, 4).alias("delta_relativo"),
                      F.coalesce(passes, F.lit(False)).alias("passa"))
