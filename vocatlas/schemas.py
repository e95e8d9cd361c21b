"""Explicit schemas of the raw sources.

Codes are strings because their padding matters ('07' is not '7'); counts,
years and 0/1 flags are 64-bit integers; rates, wages and weights are
doubles.  Sources are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Enrolment counters of the school census, each prefixed with
# ``quantidade_matricula_``.
ENROLMENT_COUNTERS = [
    "medio", "medio_tecnico", "profissional_tecnica", "eja_medio_tecnico",
    "profissional_tecnica_concomitante", "profissional_tecnica_subsequente",
    "educacao_basica", "feminino", "masculino", "nao_declarada", "branca",
    "preta", "parda", "amarela", "indigena", "idade_15_17", "idade_18",
    "eja_medio", "eja_medio_nao_profissionalizante", "eja_fundamental",
    "eja_fundamental_fic",
]

ESCOLA = _schema(
    ("ano", L), ("sigla_uf", S), ("id_municipio", S), ("id_escola", S), ("rede", S),
    ("internet", L), ("banda_larga", L), ("internet_alunos", L),
    ("etapa_ensino_profissional_tecnica", L),
    ("quantidade_docente_profissional_tecnica", L),
    *[(f"quantidade_matricula_{c}", L) for c in ENROLMENT_COUNTERS],
)

TURMA = _schema(
    ("ano", L), ("sigla_uf", S), ("rede", S), ("id_escola", S), ("etapa_ensino", S),
    ("id_curso_educacao_profissional", S), ("quantidade_matriculas", L),
)

INDICADORES = _schema(
    ("ano", L), ("id_escola", S), ("rede", S), ("taxa_aprovacao_em", D),
    ("taxa_reprovacao_em", D), ("taxa_abandono_em", D),
)

IDEB = _schema(("ano", L), ("sigla_uf", S), ("id_escola", S), ("ensino", S), ("ideb", D))

SAEB = _schema(
    ("ano", L), ("sigla_uf", S), ("id_municipio", S), ("rede", S), ("disciplina", S),
    ("serie", L), ("media", D),
)

CAGED = _schema(
    ("ano", L), ("mes", L), ("sigla_uf", S), ("id_municipio", S), ("cbo_2002", S),
    ("saldo_movimentacao", L), ("salario_mensal", D), ("competencia_declarada", L),
    ("data_carga", T.TimestampType()),
)

RAIS = _schema(
    ("ano", L), ("sigla_uf", S), ("grau_instrucao_apos_2005", S),
    ("vinculo_ativo_3112", S), ("valor_remuneracao_media", D),
)

PNAD = _schema(
    ("ano", L), ("trimestre", L), ("sigla_uf", S), ("V1028", D), ("V2007", S),
    ("V2009", L), ("V2010", S), ("V3002", S), ("V3003A", S), ("VD4001", S),
    ("VD4002", S), ("V4029", S), ("VD4009", S), ("V4010", S),
)

PNAD_EDUCACAO = _schema(
    ("ano", L), ("sigla_uf", S), ("V1028", D), ("V2007", S), ("V2009", L), ("V2010", S), ("VD3004", S),
    ("concluiu_tecnico", S), ("renda_mensal", D))

MUNICIPIO = _schema(
    ("id_municipio", S), ("nome", S), ("sigla_uf", S), ("id_mesorregiao", S),
    ("nome_mesorregiao", S),
)

CBO = _schema(("cbo_2002", S), ("descricao", S))

SOURCES: dict[str, T.StructType] = {
    "escola": ESCOLA,
    "turma": TURMA,
    "indicadores": INDICADORES,
    "ideb": IDEB,
    "saeb": SAEB,
    "caged": CAGED,
    "rais": RAIS,
    "pnad": PNAD,
    "municipio": MUNICIPIO,
    "cbo": CBO,
}
