"""Indicator catalog and the small constant dimensions.

These are fixed, bounded tables (25 indicators, 27 states, 3 targets); they
are built as literal DataFrames so that joins against them broadcast.  A
caller can pass replacements wherever a function accepts them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = "total_estado"
STATE_NETWORK = "rede_estadual"
NATION = "BR"
UNAVAILABLE = "indisponível"


@dataclass(frozen=True)
class Indicator:
    code: str
    name: str
    cuts: tuple[str, ...]          # cuts that the catalog declares; a card may hold others
    inverse: bool                  # lower values are better
    rankable: bool
    lag_months: int
    sources: tuple[str, ...]

    @property
    def domain(self) -> str:
        return DOMAINS[self.code.split("_", 1)[0]]


DOMAINS = {
    "cob": "cobertura",
    "qua": "qualidade",
    "inf": "infraestrutura",
    "mer": "mercado",
    "din": "dinamismo",
    "pne": "pne",
}

_BOTH = (TOTAL, STATE_NETWORK)
_ONE = (TOTAL,)

# The 25 published indicators, in catalog order.
INDICATORS: tuple[Indicator, ...] = (
    Indicator("cob_distribuicao_dependencia", "Matrículas EPT por rede", _ONE, False, True, 12, ("escola",)),
    Indicator("cob_municipios_com_ept", "Municípios com oferta EPT", _BOTH, False, True, 12, ("escola", "municipio")),
    Indicator("cob_eixos_cobertos", "Cursos EPT ofertados", _BOTH, False, True, 12, ("turma",)),
    Indicator("cob_distribuicao_modalidade", "Matrículas EPT e etapas", _BOTH, False, True, 12, ("turma",)),
    Indicator("cob_perfil_alunos", "Perfil dos estudantes EPT", _ONE, False, False, 12, ("escola",)),
    Indicator("cob_alcance_ponderado", "Alcance da oferta EPT ponderado pelo EM", _ONE, False, True, 12, ("escola", "municipio")),
    Indicator("qua_taxas_rendimento_ept", "Rendimento escolar das escolas EPT", _BOTH, True, True, 12, ("escola", "indicadores")),
    Indicator("qua_ideb_escolas_ept", "IDEB das escolas EPT", _BOTH, False, True, 24, ("escola", "ideb")),
    Indicator("qua_razao_aluno_professor_ept", "Estudantes por docente EPT", _BOTH, True, True, 12, ("escola",)),
    Indicator("qua_saeb_proficiencia_ept", "SAEB em municípios com e sem EPT", _ONE, False, True, 24, ("escola", "saeb")),
    Indicator("qua_abandono_em_ept", "Abandono no EM com e sem EPT", _ONE, True, True, 12, ("escola", "indicadores")),
    Indicator("inf_conectividade_ept", "Conectividade das escolas EPT", _BOTH, False, True, 12, ("escola",)),
    Indicator("mer_saldo_caged_tecnicos", "Saldo de empregos técnicos", _ONE, False, False, 3, ("caged",)),
    Indicator("mer_premio_salarial_escolaridade", "Prêmio salarial por escolaridade", _ONE, False, True, 12, ("rais",)),
    Indicator("mer_neet_rate", "Jovens que não estudam nem trabalham", _ONE, True, True, 6, ("pnad",)),
    Indicator("mer_demanda_cbo_top", "Ocupações técnicas em alta", _ONE, False, False, 3, ("caged", "cbo")),
    Indicator("mer_demanda_mesorregiao", "Saldo técnico por mesorregião", _ONE, False, False, 3, ("caged", "municipio")),
    Indicator("mer_aderencia_eixo_cbo", "Oferta EPT contra demanda por eixo", _ONE, False, False, 3, ("turma", "caged")),
    Indicator("mer_coorte_sintetica_pnad", "Trajetórias de estudo e trabalho", _ONE, False, False, 6, ("pnad",)),
    Indicator("mer_desfecho_29_pnad", "Desfecho aos 29 anos", _ONE, False, False, 6, ("pnad",)),
    Indicator("din_crescimento_matriculas_5y", "Crescimento de matrículas EPT em 5 anos", _BOTH, False, True, 12, ("turma",)),
    Indicator("din_cursos_novos_ept", "Cursos EPT abertos e fechados", _BOTH, False, False, 12, ("turma",)),
    Indicator("pne_m12a", "PNE 12.a: participação técnica no EM", _BOTH, False, True, 12, ("escola",)),
    Indicator("pne_m12b", "PNE 12.b: matrículas subsequentes", _BOTH, False, False, 12, ("escola",)),
    Indicator("pne_m12c", "PNE 12.c: EJA articulada à EPT", _ONE, False, True, 12, ("escola",)),
)

BY_CODE = {ind.code: ind for ind in INDICATORS}
CODES = tuple(ind.code for ind in INDICATORS)
RANKABLE = tuple(ind.code for ind in INDICATORS if ind.rankable)
NOT_RANKABLE = tuple(ind.code for ind in INDICATORS if not ind.rankable)
INVERSE = tuple(ind.code for ind in INDICATORS if ind.inverse)

# The 27 states: code, name and population aged 15-29 in millions (the
# default benchmark weight).
STATES: tuple[tuple[str, str, float], ...] = (
    ("AC", "Acre", 0.25), ("AL", "Alagoas", 0.84), ("AP", "Amapá", 0.25),
    ("AM", "Amazonas", 1.15), ("BA", "Bahia", 3.41), ("CE", "Ceará", 2.10),
    ("DF", "Distrito Federal", 0.74), ("ES", "Espírito Santo", 0.89),
    ("GO", "Goiás", 1.76), ("MA", "Maranhão", 1.80), ("MT", "Mato Grosso", 0.88),
    ("MS", "Mato Grosso do Sul", 0.64), ("MG", "Minas Gerais", 4.69),
    ("PA", "Pará", 2.30), ("PB", "Paraíba", 0.90), ("PR", "Paraná", 2.60),
    ("PE", "Pernambuco", 2.20), ("PI", "Piauí", 0.77), ("RJ", "Rio de Janeiro", 3.54),
    ("RN", "Rio Grande do Norte", 0.81), ("RS", "Rio Grande do Sul", 2.29),
    ("RO", "Rondônia", 0.44), ("RR", "Roraima", 0.16), ("SC", "Santa Catarina", 1.68),
    ("SP", "São Paulo", 9.90), ("SE", "Sergipe", 0.58), ("TO", "Tocantins", 0.40),
)
STATE_CODES = tuple(code for code, _, _ in STATES)
NATION_NAME = "Brasil"
SCOPES = (*STATE_CODES, NATION)

# National education-plan targets: indicator, meta_2036, meta_growth, meta_2028.
TARGETS: tuple[tuple[str, float | None, float | None, float | None], ...] = (
    ("cob_distribuicao_modalidade", 50.0, None, None),
    ("din_crescimento_matriculas_5y", None, 60.0, None),
    ("inf_conectividade_ept", 100.0, None, 50.0),
)

CATALOG_SCHEMA = T.StructType([
    T.StructField("indicator", T.StringType(), False),
    T.StructField("domain", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("recortes", T.ArrayType(T.StringType(), False), False),
    T.StructField("polaridade_inversa", T.BooleanType(), False),
    T.StructField("ranking_aplicavel", T.BooleanType(), False),
    T.StructField("lag_months", T.IntegerType(), False),
    T.StructField("source", T.ArrayType(T.StringType(), False), False),
])

STATES_SCHEMA = "uf string, uf_nome string, pop_15_29 double"
TARGETS_SCHEMA = "indicator string, meta_2036 double, meta_growth double, meta_2028 double"


def constant_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """Constant rows as a table whose size the optimizer knows.

    ``createDataFrame`` hands Spark an RDD of unknown size; here the rows are
    one JSON literal parsed in the plan and expanded from a one-row range, so
    the plan is estimated as tiny and joins against it are broadcast without
    a hint.  One literal keeps planning fast even for a thousand rows.
    """
    struct = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    if not rows:
        return spark.createDataFrame([], struct)
    names = struct.fieldNames()
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), T.ArrayType(struct))))


def catalog_df(spark: SparkSession) -> DataFrame:
    rows = [(i.code, i.domain, i.name, list(i.cuts), i.inverse, i.rankable, i.lag_months,
             list(i.sources)) for i in INDICATORS]
    return constant_table(spark, rows, CATALOG_SCHEMA)


def states_df(spark: SparkSession, include_nation: bool = False) -> DataFrame:
    rows = list(STATES)
    if include_nation:
        rows.append((NATION, NATION_NAME, None))
    return constant_table(spark, rows, STATES_SCHEMA)


def targets_df(spark: SparkSession) -> DataFrame:
    return constant_table(spark, list(TARGETS), TARGETS_SCHEMA)


def scopes_df(spark: SparkSession) -> DataFrame:
    """The 28 scopes: the 27 states and the nation."""
    return constant_table(spark, [(c,) for c in SCOPES], "uf string")


def cuts_df(spark: SparkSession) -> DataFrame:
    """(indicator, recorte) pairs that the catalog declares."""
    rows = [(i.code, cut) for i in INDICATORS for cut in i.cuts]
    return constant_table(spark, rows, "indicator string, recorte string")
