"""Tables for planning new courses and for refreshing the benchmark weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.catalog import STATE_CODES, constant_table
from vocatlas.functions import c0
from vocatlas.operators.scope import global_latest, latest_period
from vocatlas.plans.indicators.coverage import m
from vocatlas.plans.indicators.market import technicians


def town_supply_demand(municipio: DataFrame, escola: DataFrame, caged: DataFrame) -> DataFrame:
    """Students, vocational enrolment and technician hiring of every town.

    Schools count in their state's latest census year, hires in the
    register's latest year.  ``posicao`` ranks the towns of a state that have
    upper-secondary students but no vocational supply, most students first.
    Both facts are reduced to one row per town before they meet the directory.
    """
    supply = ["profissional_tecnica", "medio_tecnico", "eja_medio_tecnico"]
    per_year = escola.groupBy("sigla_uf", "ano", "id_municipio").agg(
        F.sum(m("medio")).alias("em"), F.sum(m("profissional_tecnica")).alias("ept"),
        F.max(F.greatest(*[c0(m(c)) for c in supply]) > 0).alias("oferta"))
    schools = latest_period(per_year, ["sigla_uf"]).groupBy("id_municipio").agg(
        F.sum("em").alias("em"), F.sum("ept").alias("ept"), F.max("oferta").alias("oferta"))
    hires = technicians(caged).filter(F.col("ano") == global_latest(caged)).groupBy("id_municipio").agg(
        F.count_if(F.col("saldo_movimentacao") == 1).alias("admissoes"), F.sum("saldo_movimentacao").alias("saldo"))
    towns = municipio.select("id_municipio", F.col("sigla_uf").alias("uf"), F.trim("nome").alias("nome")) \
        .join(schools, "id_municipio", "left").join(hires, "id_municipio", "left").select(
        "id_municipio", "uf", "nome", c0("em").alias("matriculas_em"), c0("ept").alias("matriculas_ept"),
        F.coalesce("oferta", F.lit(False)).alias("tem_oferta"), c0("admissoes").alias("admissoes"),
        c0("saldo").alias("saldo"))
    unserved = (F.col("matriculas_em") > 0) & ~F.col("tem_oferta")
    by_need = Window.partitionBy("uf", unserved).orderBy(F.col("matriculas_em").desc())
    return towns.withColumn("posicao", F.when(unserved, F.rank().over(by_need)))


def youth_population_weights(pnad: DataFrame, year: int = 2024) -> DataFrame:
    """Millions of people aged 15-29 in each state, as ``national_mean`` takes its weights.

    Every quarter of the survey represents the whole population, so the sum
    is divided by the quarters the year has.
    """
    rows = pnad.filter(F.col("ano") == year)
    quarters = rows.select(F.count_distinct("trimestre")).scalar()
    youth = rows.filter(F.col("V2009").between(15, 29)).groupBy(F.col("sigla_uf").alias("uf")).agg(
        F.sum("V1028").alias("people"), F.count("V1028").alias("n"))
    states = constant_table(pnad.sparkSession, [(s,) for s in STATE_CODES], "uf string")
    return states.join(youth, "uf", "left").select(
        "uf", F.coalesce(F.try_divide("people", quarters) / 1_000_000, F.lit(0.0)).alias("pop_15_29"),
        c0("n").cast("bigint").alias("n_amostra"))
