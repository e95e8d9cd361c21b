"""Coverage indicators from the school census (``escola``) and classes (``turma``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.catalog import STATE_NETWORK, TOTAL
from vocatlas.functions import c0, half_up, safe_percent
from vocatlas.operators.scope import (
    add_counts, latest_period, mcount, mcount_distinct, msum, network_cuts, scope_rollup,
    within,
)
from vocatlas.plans.indicators.census import Census, census_indicator

M = "quantidade_matricula_"


def m(counter: str) -> Column:
    return F.col(M + counter)


def ept_a() -> Column:
    """Technical secondary plus its adult-education form, nulls as 0."""
    return c0(m("medio_tecnico")) + c0(m("eja_medio_tecnico"))


def ept_e() -> Column:
    """The four vocational counters; one null voids the school's count."""
    return (m("medio_tecnico") + m("profissional_tecnica_concomitante")
            + m("profissional_tecnica_subsequente") + m("eja_medio_tecnico"))


def qualifying_courses(turma: DataFrame, first_year: int = 0, last_year: int = 9999) -> DataFrame:
    return turma.filter(F.col("ano").between(first_year, last_year)
                        & F.col("id_curso_educacao_profissional").isNotNull()
                        & F.col("quantidade_matriculas").isNotNull())


@census_indicator
def cob_distribuicao_dependencia(first_year: int = 2020, last_year: int = 2024) -> Census:
    """Share of vocational enrolment held by each network, latest year per scope."""
    nets = {"federal": "1", "estadual": "2", "municipal": "3", "privada": "4"}
    measures = {"total": msum(ept_a())}
    for name, code in nets.items():
        measures[name] = msum(F.when(F.col("rede") == code, ept_a()))

    def finish(rows: DataFrame) -> DataFrame:
        return latest_period(rows, ["uf"]).select(
            "uf", "ano",
            *[F.coalesce(safe_percent(name, "total", 2, on_zero=0.0), F.lit(0.0)).alias(name)
              for name in nets],
            F.col("total").alias("total_matriculas"))

    return Census(F.col("ano").between(first_year, last_year), measures, finish, cuts=False)


def cob_municipios_com_ept(escola: DataFrame, municipio: DataFrame, first_year: int = 2020,
                           last_year: int = 2024) -> DataFrame:
    """Percent of the directory's towns with at least one vocational school, per year."""
    schools = escola.filter(F.col("ano").between(first_year, last_year) & (ept_a() > 0))
    # One row per town first: the distinct counts then copy towns, not schools.
    served_towns = schools.groupBy("sigla_uf", "ano", "id_municipio").agg(
        F.max(F.col("rede") == "2").alias("_state_network"))
    served = scope_rollup(served_towns, ["ano"], {"municipios_com_ept": mcount_distinct("id_municipio")},
                          {TOTAL: None, STATE_NETWORK: F.col("_state_network")})
    towns = scope_rollup(municipio, [], {"total_municipios": mcount_distinct("id_municipio")})
    out = served.join(towns.select("uf", "total_municipios"), "uf", "left")
    total = F.coalesce(F.col("total_municipios"), F.lit(0))
    return out.select(
        "uf", "recorte", "ano", "municipios_com_ept", total.alias("total_municipios"),
        F.when(total > 0, safe_percent("municipios_com_ept", total, 2)).alias("valor"),
    )


def cob_eixos_cobertos(turma: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Distinct vocational courses and their enrolment in each scope's latest year."""
    rows = qualifying_courses(turma, first_year, last_year)
    agg = scope_rollup(rows, ["ano"], {
        "cursos_distintos": mcount_distinct("id_curso_educacao_profissional"),
        "total_matriculas": msum("quantidade_matriculas"),
    })
    return latest_period(agg, ["uf"]).select(
        "uf", "ano", "cursos_distintos", "total_matriculas", F.lit(None).cast("double").alias("valor"))


def cob_distribuicao_modalidade(turma: DataFrame, first_year: int = 2020,
                                last_year: int = 2024) -> DataFrame:
    """Vocational enrolment and distinct teaching stages in each scope's latest year."""
    rows = qualifying_courses(turma, first_year, last_year)
    agg = scope_rollup(rows, ["ano"], {
        "total_matriculas_ept": msum("quantidade_matriculas"),
        "etapas_distintas": mcount_distinct("etapa_ensino"),
    })
    return latest_period(agg, ["uf"]).select(
        "uf", "ano", "total_matriculas_ept", "etapas_distintas",
        F.lit(None).cast("double").alias("valor"))


PROFILE_BLOCKS = {
    "sexo": ["feminino", "masculino", "nao_declarada"],
    "raca_cor": ["branca", "preta", "parda", "amarela", "indigena"],
    "faixa_etaria": ["15_17", "18"],
}


def _profile_counter(name: str) -> str:
    return "idade_" + name if name[0].isdigit() else name


@census_indicator
def cob_perfil_alunos() -> Census:
    """Sex, race and age profile of vocational students in the scope's latest census year."""
    q = (F.col("etapa_ensino_profissional_tecnica") == 1) & (m("educacao_basica") > 0)
    measures = {
        "valor": within(q, lambda k: F.sum(F.when(k, ept_e()))),
        "qtd_escolas_ept": within(q, F.count_if, add_counts),
    }
    for block in PROFILE_BLOCKS.values():
        for part in block:
            col = m(_profile_counter(part))
            measures["s_" + part] = within(q, lambda k, col=col: F.sum(F.when(k, col)))
    has = F.col("qtd_escolas_ept") > 0
    shares = []
    for block in PROFILE_BLOCKS.values():
        total = sum((F.coalesce(F.col("s_" + p), F.lit(0)) for p in block), F.lit(0))
        for part in block:
            pct = F.coalesce(safe_percent(F.coalesce(F.col("s_" + part), F.lit(0)), total, 1,
                                          on_zero=0.0), F.lit(0.0))
            shares.append(F.when(has, pct).alias("pct_" + part))
    def finish(rows: DataFrame) -> DataFrame:
        return latest_period(rows, ["uf"]).select(
            "uf", "recorte", "ano", F.when(has, F.col("valor")).alias("valor"),
            F.when(has, F.col("qtd_escolas_ept")).alias("qtd_escolas_ept"), *shares)

    return Census(F.lit(True), measures, finish, empty_cuts=True)


def cob_alcance_ponderado(escola: DataFrame, municipio: DataFrame, k: int = 5) -> DataFrame:
    """Share of upper-secondary enrolment in towns with vocational supply.

    Also lists the ``k`` largest towns without supply.  Schools are reduced
    to scope x year x town (a table bounded by the directory) in one
    aggregation; each scope's latest year, its share and its list then come
    from windows and one grouping over that small table, so the census is
    read once.
    """
    ept_d = c0(m("profissional_tecnica")) + c0(m("medio_tecnico")) + c0(m("eja_medio_tecnico"))
    # Every school row counts towards the scope's latest year, so rows
    # without a town stay in as a town-less group.
    towns = scope_rollup(escola, ["ano", "id_municipio"], {
        "em": msum(c0(m("medio"))), "ept": msum(ept_d)})
    towns = latest_period(towns, ["uf"])
    directory = municipio.select("id_municipio", "nome", F.lit(True).alias("_known"))
    in_directory = towns.join(directory, "id_municipio", "left") \
        .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
    unserved = F.col("_known") & (F.col("ept") == 0) & (F.col("em") > 0)
    order = Window.partitionBy("uf").orderBy(unserved.desc(), F.col("em").desc(), F.col("id_municipio"))
    ranked = in_directory.withColumn("_r", F.row_number().over(order))
    entry = F.struct(F.col("_r"), F.coalesce(F.trim(F.col("nome")), F.lit("—")).alias("municipio"),
                     F.col("em").alias("pop_em_proxy"))
    per_scope = ranked.groupBy("uf").agg(
        F.max("ano").alias("ano"),
        F.sum(F.when(F.col("_known") & (F.col("ept") > 0), F.col("em"))).alias("_served"),
        F.sum(F.when(F.col("_known"), F.col("em"))).alias("_all"),
        F.sort_array(F.collect_list(F.when(unserved & (F.col("_r") <= k), entry))).alias("_top"))
    return per_scope.select(
        "uf", "ano",
        F.coalesce(safe_percent(F.coalesce(F.col("_served"), F.lit(0)), F.col("_all"), 1,
                                on_zero=0.0), F.lit(0.0)).alias("valor"),
        F.transform("_top", lambda x: F.struct(x["municipio"].alias("municipio"),
                                               x["pop_em_proxy"].alias("pop_em_proxy"))).alias("top5_sem_oferta"),
    )
