"""Quality indicators: school flow rates, IDEB, SAEB and teacher ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocatlas.catalog import TOTAL
from vocatlas.functions import c0, exact, half_up, ratio_diff, ratio_mean2, round_ratio
from vocatlas.operators.scope import (
    add_counts, latest_period, mcount, msum, network_cuts, scope_rollup, within,
)
from vocatlas.plans.indicators.census import Census, census_indicator
from vocatlas.plans.indicators.coverage import ept_a, ept_e, m

RATES = {"aprovacao": "taxa_aprovacao_em", "reprovacao": "taxa_reprovacao_em",
         "abandono": "taxa_abandono_em"}

MATH_ALIASES = ["MT", "matematica", "Matemática", "MATEMATICA"]
PORTUGUESE_ALIASES = ["LP", "lingua_portuguesa", "portugues", "PORTUGUES"]


def qua_taxas_rendimento_ept(escola: DataFrame, indicadores: DataFrame, first_year: int = 2020,
                             last_year: int = 2024) -> DataFrame:
    """Pass, fail and dropout rates of vocational schools, weighted by vocational enrolment.

    Each rate has its own denominator: the weight of schools whose rate is known.
    """
    schools = escola.filter(F.col("ano").between(first_year, last_year)).withColumn("_w", ept_a()) \
        .filter(F.col("_w") > 0)
    rates = indicadores.filter(F.col("ano").between(first_year, last_year)).select(
        "id_escola", "ano", *RATES.values())
    rows = schools.join(rates, ["id_escola", "ano"], "left")
    aggs = {}
    for name, col in RATES.items():
        aggs["num_" + name] = msum(exact(col) * F.col("_w"))
        aggs["den_" + name] = msum(F.when(F.col(col).isNotNull(), F.col("_w")))
    agg = scope_rollup(rows, ["ano"], aggs, network_cuts())
    cols = {name: round_ratio("num_" + name, "den_" + name, 2) for name in RATES}
    return agg.select("uf", "recorte", "ano", *[c.alias(n) for n, c in cols.items()],
                      cols["abandono"].alias("valor"))


def qua_ideb_escolas_ept(escola: DataFrame, ideb: DataFrame,
                         years: tuple[int, ...] = (2017, 2019, 2021, 2023)) -> DataFrame:
    """Unweighted mean upper-secondary IDEB of schools with technical secondary enrolment."""
    idx = ideb.filter(F.col("ano").isin(list(years)) & (F.col("ensino") == "medio")
                      & F.col("ideb").isNotNull()).select("ano", "sigla_uf", "id_escola", "ideb")
    schools = escola.filter(F.col("ano").isin(list(years)) & (c0(m("medio_tecnico")) > 0)).select(
        "ano", F.col("sigla_uf").alias("_uf_escola"), "id_escola", "rede")
    rows = idx.join(schools, ["id_escola", "ano"]).filter(F.col("sigla_uf") == F.col("_uf_escola"))
    agg = scope_rollup(rows, ["ano"], {"_sum": msum(exact("ideb")), "n_escolas": mcount()},
                       network_cuts())
    return agg.select("uf", "recorte", "ano", round_ratio("_sum", "n_escolas", 2).alias("valor"), "n_escolas")


@census_indicator
def qua_razao_aluno_professor_ept() -> Census:
    """Vocational students per vocational teacher in each scope's latest census year."""
    q = F.col("etapa_ensino_profissional_tecnica") == 1
    measures = {
        "_n_q": within(q, F.count_if, add_counts),
        "matriculas": within(q, lambda k: F.sum(F.when(k, ept_e()))),
        "docentes": within(q, lambda k: F.sum(F.when(k, F.col("quantidade_docente_profissional_tecnica")))),
    }

    def finish(rows: DataFrame) -> DataFrame:
        return latest_period(rows, ["uf"]).filter(F.col("_n_q") > 0).select(
            "uf", "recorte", "ano", "matriculas", "docentes", round_ratio("matriculas", "docentes", 2).alias("valor"))

    return Census(F.lit(True), measures, finish, empty_cuts=True)


def towns_with_ept(escola: DataFrame) -> DataFrame:
    """Towns where any school, in any year, has vocational or technical enrolment."""
    flag = (c0(m("profissional_tecnica")) + c0(m("medio_tecnico"))) > 0
    return escola.filter(flag & F.col("id_municipio").isNotNull()).select("id_municipio").distinct()


def qua_saeb_proficiencia_ept(escola: DataFrame, saeb: DataFrame, serie: int = 12,
                              rede: str = "estadual") -> DataFrame:
    """State-network grade-12 scores in towns with vocational supply against towns without."""
    subject = (F.when(F.col("disciplina").isin(MATH_ALIASES), F.lit("mat"))
               .when(F.col("disciplina").isin(PORTUGUESE_ALIASES), F.lit("por")))
    qualifying = ((F.col("serie") == serie) & (F.col("rede") == rede) & F.col("media").isNotNull()
                  & subject.isNotNull())
    # One partial, map-side aggregation per town and year with a score sum
    # and count per alias, so a town holding many rows is one small group,
    # never one task.  Non-qualifying rows still mark the year as present.
    aliases = {"mat": sorted(MATH_ALIASES), "por": sorted(PORTUGUESE_ALIASES)}
    per_alias = []
    for s, names in aliases.items():
        for i, a in enumerate(names):
            hit = qualifying & (F.col("disciplina") == a)
            per_alias += [F.sum(F.when(hit, exact("media"))).alias(f"_{s}{i}_s"), F.count_if(hit).alias(f"_{s}{i}_n")]
    per_town = saeb.groupBy("sigla_uf", "ano", "id_municipio").agg(*per_alias)
    # Several aliases of one subject in one town and year: the first alias in
    # sort order stands for the subject.
    first = {s: F.coalesce(*[F.when(F.col(f"_{s}{i}_n") > 0, F.struct(F.col(f"_{s}{i}_s").alias("s"),
                                                                       F.col(f"_{s}{i}_n").alias("n")))
                             for i in range(len(names))]) for s, names in aliases.items()}
    per_town = per_town.select("sigla_uf", "ano", "id_municipio", *[c.alias(f"_{s}") for s, c in first.items()])
    served = towns_with_ept(escola).withColumn("_ept", F.lit(True))
    rows = per_town.join(served, "id_municipio", "left").withColumn("_ept", F.coalesce("_ept", F.lit(False)))
    # Means are exact ratios (sum of decimal scores, count), so differences
    # and their mean round correctly on true ties.
    aggs = {}
    for s in ("mat", "por"):
        for side, cond in (("com", F.col("_ept")), ("sem", ~F.col("_ept"))):
            aggs[f"{s}_{side}_s"] = msum(F.when(cond, F.col(f"_{s}.s")))
            aggs[f"{s}_{side}_n"] = msum(F.when(cond, F.col(f"_{s}.n")))
    # All saeb rows take part, so each scope's latest year is chosen before
    # the grade, network and subject filters.
    out = latest_period(scope_rollup(rows, ["ano"], aggs), ["uf"])

    def mean(s: str, side: str) -> tuple:
        n = F.col(f"{s}_{side}_n").cast("decimal(12,0)")  # products of four counts outgrow a bigint
        return F.col(f"{s}_{side}_s"), F.when(n > 0, n)

    d_mat = ratio_diff(mean("mat", "com"), mean("mat", "sem"))
    d_por = ratio_diff(mean("por", "com"), mean("por", "sem"))
    both = ratio_mean2(d_mat, d_por)
    has_mat, has_por = d_mat[1].isNotNull() & d_mat[0].isNotNull(), d_por[1].isNotNull() & d_por[0].isNotNull()
    valor = (F.when(has_mat & has_por, round_ratio(*both, 1))
             .when(has_mat, round_ratio(*d_mat, 1)).when(has_por, round_ratio(*d_por, 1)))
    return out.select(
        "uf", "ano",
        round_ratio(*mean("mat", "com"), 1).alias("mat_com_ept"),
        round_ratio(*mean("mat", "sem"), 1).alias("mat_sem_ept"),
        round_ratio(*d_mat, 1).alias("mat_diferenca"),
        round_ratio(*mean("por", "com"), 1).alias("por_com_ept"),
        round_ratio(*mean("por", "sem"), 1).alias("por_sem_ept"),
        round_ratio(*d_por, 1).alias("por_diferenca"),
        valor.alias("valor"),
    )


def qua_abandono_em_ept(escola: DataFrame, indicadores: DataFrame, first_year: int = 2020,
                        last_year: int = 2024) -> DataFrame:
    """Dropout of state upper-secondary schools with vocational enrolment against those without."""
    schools = escola.filter(F.col("ano").between(first_year, last_year) & (F.col("rede") == "2")
                            & (c0(m("medio")) > 0))
    rates = indicadores.filter(F.col("ano").between(first_year, last_year)
                               & (F.col("rede") == "estadual")
                               & F.col("taxa_abandono_em").isNotNull()
                               ).select("id_escola", "ano", "taxa_abandono_em")
    rows = schools.join(rates, ["id_escola", "ano"])
    with_ept = (c0(m("profissional_tecnica")) + c0(m("medio_tecnico"))) > 0
    medio = m("medio")
    agg = scope_rollup(rows, ["ano"], {
        "num_com": msum(F.when(with_ept, exact("taxa_abandono_em") * medio)),
        "den_com": msum(F.when(with_ept, medio)),
        "num_sem": msum(F.when(~with_ept, exact("taxa_abandono_em") * medio)),
        "den_sem": msum(F.when(~with_ept, medio)),
    })
    com = (F.col("num_com"), F.when(F.col("den_com") != 0, F.col("den_com")))
    sem = (F.col("num_sem"), F.when(F.col("den_sem") != 0, F.col("den_sem")))
    rates = agg.select("uf", "ano", round_ratio(*com, 2).alias("com_ept_pct"), round_ratio(*sem, 2).alias("sem_ept_pct"))
    return rates.select("*", half_up(F.col("sem_ept_pct") - F.col("com_ept_pct")).alias("diferenca_pp"),
                        F.col("com_ept_pct").alias("valor"))
