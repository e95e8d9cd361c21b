"""Survey indicators over a person table with education history and income.

The person table has one row per respondent and survey period:
``ano, sigla_uf, idade, sexo ('1' men, '2' women), raca (survey race code),
peso (survey weight), tem_ept (completed vocational education),
concluiu_em (completed upper secondary), cursou_superior (reached higher
education), renda (monthly income)``.  The household survey provides these
in its education and income modules; the jobs take them as columns so the
flag definitions stay with the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocatlas.functions import half_up, trunc_long
from vocatlas.operators.scope import latest_period, mcount_if, msketch, msum, scope_rollup, sketch_quantiles

PEOPLE_SCHEMA = ("ano bigint, sigla_uf string, idade bigint, sexo string, raca string, peso double, "
                 "tem_ept boolean, concluiu_em boolean, cursou_superior boolean, renda double")


def people_from_supplement(pnad_educacao: DataFrame) -> DataFrame:
    """One person per respondent of the yearly education supplement, whose weights add up to the population each year."""
    level = F.col("VD3004").cast("int")
    return pnad_educacao.select(
        "ano", "sigla_uf", F.col("V2009").alias("idade"), F.col("V2007").alias("sexo"), F.col("V2010").alias("raca"),
        F.col("V1028").alias("peso"), (F.col("concluiu_tecnico") == "1").alias("tem_ept"),
        (level >= 5).alias("concluiu_em"), (level >= 6).alias("cursou_superior"), F.col("renda_mensal").alias("renda"))


def _yes(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _wpct(num: str, den: str) -> Column:
    """Weighted percent; a group with weight but no matching rows is 0, an empty group null."""
    return F.lit(100.0) * F.try_divide(F.coalesce(F.col(num), F.lit(0.0)), F.col(den))


def pne_m12f(people: DataFrame, min_age: int = 18, max_age: int = 24, target: float = 10.0,
             years_to_target: int = 12) -> DataFrame:
    """Percent of people aged 18-24 with vocational education, by sex and race, per year.

    Also the gap to the target in points and in people (weighted population
    times the gap, truncated; 0 once the target is met) and the yearly pace
    needed to close it.
    """
    rows = people.filter(F.col("idade").between(min_age, max_age) & F.col("peso").isNotNull())
    ept = _yes("tem_ept")
    groups = {"total": F.lit(True), "homens": F.col("sexo") == "1", "mulheres": F.col("sexo") == "2",
              "brancos": F.col("raca") == "1", "pretos_pardos": F.col("raca").isin("2", "4")}
    aggs = {}
    for g, cond in groups.items():
        aggs[f"_w_{g}"] = msum(F.when(cond, F.col("peso")))
        aggs[f"_e_{g}"] = msum(F.when(cond & ept, F.col("peso")))
    agg = scope_rollup(rows, ["ano"], aggs)
    pct = {g: F.coalesce(half_up(_wpct(f"_e_{g}", f"_w_{g}"), 2), F.lit(0.0)) for g in groups}
    valor = pct["total"]
    gap = F.lit(target) - valor
    people_gap = F.when(valor < target, trunc_long(F.col("_w_total") * gap / 100)).otherwise(F.lit(0))
    out = agg.select("uf", "ano", valor.alias("valor"), F.col("_w_total").alias("pop_18_24_total"),
                     half_up(gap, 2).alias("gap_pp"), people_gap.alias("gap_absoluto_jovens"),
                     *[pct[g].alias(f"pct_{g}") for g in groups if g != "total"])
    return out.withColumn("ritmo_anual_necessario",
                          F.when(F.col("gap_absoluto_jovens") > 0,
                                 (F.col("gap_absoluto_jovens") / years_to_target).cast("bigint")).otherwise(F.lit(0)))


def qua_ingresso_es_pnad(people: DataFrame, first_year: int = 2021, last_year: int = 2025,
                         min_age: int = 18, max_age: int = 29) -> DataFrame:
    """Among upper-secondary graduates, weighted % reaching higher education, with against without EPT.

    Years of the window are pooled.  ``valor`` is the difference in points
    (with minus without), from unrounded rates, at 1 dp.
    """
    rows = people.filter(F.col("ano").between(first_year, last_year) & F.col("idade").between(min_age, max_age)
                         & _yes("concluiu_em") & F.col("peso").isNotNull())
    ept, higher = _yes("tem_ept"), _yes("cursou_superior")
    agg = scope_rollup(rows, [], {
        "_wc": msum(F.when(ept, F.col("peso"))), "_hc": msum(F.when(ept & higher, F.col("peso"))),
        "_ws": msum(F.when(~ept, F.col("peso"))), "_hs": msum(F.when(~ept & higher, F.col("peso"))),
        "n_amostra_com_ept": mcount_if(ept), "n_amostra_sem_ept": mcount_if(~ept),
    })
    com, sem = _wpct("_hc", "_wc"), _wpct("_hs", "_ws")
    return agg.select("uf", half_up(com, 1).alias("com_ept_pct"), half_up(sem, 1).alias("sem_ept_pct"),
                      half_up(com - sem, 1).alias("diferenca_pp"), half_up(com - sem, 1).alias("valor"),
                      "n_amostra_com_ept", "n_amostra_sem_ept",
                      F.lit(f"{first_year}-{last_year}").alias("vintage"))


INCOME_BUCKETS = ["sem_em", "em_reg", "tem_ept", "superior_sem_ept"]


def income_bucket() -> Column:
    """Non-overlapping schooling paths; anyone with EPT counts there, even with higher education."""
    return (F.when(_yes("tem_ept"), "tem_ept")
            .when(_yes("cursou_superior"), "superior_sem_ept")
            .when(_yes("concluiu_em"), "em_reg")
            .otherwise("sem_em"))


def _premium(a: str, b: str) -> Column:
    ok = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != 0) & (F.col(b) != 0)
    return F.when(ok, half_up((F.col(a) / F.col(b) - 1) * 100, 1))


def mer_renda_jovens_pnad(people: DataFrame, first_year: int = 2021, last_year: int = 2025,
                          min_age: int = 18, max_age: int = 29) -> DataFrame:
    """Unweighted median income per schooling path at 18-29 and the premiums between paths."""
    rows = people.filter(F.col("ano").between(first_year, last_year) & F.col("idade").between(min_age, max_age)
                         & F.col("renda").isNotNull()).withColumn("_b", income_bucket())
    aggs = {}
    for b in INCOME_BUCKETS:
        aggs[f"mediana_{b}"] = msketch(F.when(F.col("_b") == b, F.col("renda")))
        aggs[f"n_{b}"] = mcount_if(F.col("_b") == b)
    agg = scope_rollup(rows, [], aggs)
    for b in INCOME_BUCKETS:
        agg = agg.withColumn(f"mediana_{b}", sketch_quantiles(f"mediana_{b}", [0.5])[0])
    return agg.select(
        "uf", *[half_up(f"mediana_{b}", 2).alias(f"mediana_{b}") for b in INCOME_BUCKETS],
        *[F.col(f"n_{b}") for b in INCOME_BUCKETS],
        _premium("mediana_em_reg", "mediana_sem_em").alias("em_reg_vs_sem_em"),
        _premium("mediana_tem_ept", "mediana_em_reg").alias("valor"),
        _premium("mediana_superior_sem_ept", "mediana_em_reg").alias("superior_sem_ept_vs_em_reg"),
        F.lit(f"{first_year}-{last_year}").alias("vintage"))
