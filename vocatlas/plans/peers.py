"""Towns compared with their peers: towns of like size, schooling and technician hiring anywhere in the country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.functions import c0, clean_label, half_up
from vocatlas.operators.scope import global_latest, latest_period
from vocatlas.plans.indicators.coverage import m
from vocatlas.plans.indicators.market import technicians
from vocatlas.plans.towns import CENSUS, census_indicators, latest_values, rank_latest

#: What makes towns alike, most important first, and into how many bands each splits the towns.
BANDS = (("alunos", 4), ("pct_medio", 3), ("admissoes_mil", 3))


def town_profile(municipio: DataFrame, escola: DataFrame, caged: DataFrame) -> DataFrame:
    """Size, schooling and hiring of every town.

    ``alunos`` counts students of basic education in the state's latest census year, ``pct_medio`` is the
    percentage of them in upper-secondary classes, and ``admissoes_mil`` the technicians hired in the
    register's latest year per thousand students.  The last two are null in a town without students.
    """
    per_year = escola.groupBy("sigla_uf", "ano", "id_municipio").agg(
        F.sum(m("educacao_basica")).alias("alunos"), F.sum(m("medio")).alias("medio"))
    schools = latest_period(per_year, ["sigla_uf"]).groupBy("id_municipio").agg(
        F.sum("alunos").alias("alunos"), F.sum("medio").alias("medio"))
    hires = technicians(caged).filter((F.col("ano") == global_latest(caged)) & (F.col("saldo_movimentacao") == 1)) \
        .groupBy("id_municipio").agg(F.count(F.lit(1)).alias("admissoes"))
    return municipio.join(schools, "id_municipio", "left").join(hires, "id_municipio", "left").select(
        "id_municipio", F.col("sigla_uf").alias("uf"), clean_label("nome").alias("nome"), c0("alunos").alias("alunos"),
        F.try_divide(100 * c0("medio"), c0("alunos")).alias("pct_medio"),
        F.try_divide(1000 * c0("admissoes"), c0("alunos")).alias("admissoes_mil"))


def group_alike(towns: DataFrame, bands: Sequence[tuple[str, int]] = BANDS) -> DataFrame:
    """Add ``grupo``, a number from 1 up, and ``n_grupo``, how many towns share it.

    The first measure splits all towns at its quantiles, the next one splits each of these bands at
    quantiles of its own, and so on, so groups are about equally large.  Towns equal in all measures
    share a group.  A town where the first measure is 0 or null has none.  The first split takes one
    row per town in one task; a country has some thousands.
    """
    towns = towns.withColumn("grupo", F.when(F.col(bands[0][0]) > 0, F.lit(0)))
    for measure, parts in bands:
        cuts = F.percentile(measure, F.array(*[F.lit(i / parts) for i in range(1, parts)]))
        towns = towns.withColumn("_cuts", cuts.over(Window.partitionBy("grupo"))).withColumn(
            "grupo", F.col("grupo") * parts + F.size(F.filter("_cuts", lambda cut: F.col(measure) > cut)))
    return towns.drop("_cuts").withColumn("grupo", F.col("grupo") + 1).withColumn(
        "n_grupo", F.when(F.col("grupo").isNotNull(), F.count("grupo").over(Window.partitionBy("grupo"))).cast("int"))


def town_peer_groups(municipio: DataFrame, escola: DataFrame, caged: DataFrame) -> DataFrame:
    """Every town with its group and, for each census indicator, its place among the towns of that group.

    ``mediana`` is the middle value of the towns compared and ``dif_mediana`` how far a town compared lies above it.
    """
    towns = group_alike(town_profile(municipio, escola, caged))
    ranked = rank_latest(latest_values(towns, census_indicators(escola), CENSUS), "grupo")
    middle = F.median("_ranked").over(Window.partitionBy("indicator", "grupo"))
    return ranked.withColumn("mediana", middle).select(
        "id_municipio", "uf", "nome", "alunos", half_up("pct_medio").alias("pct_medio"),
        half_up("admissoes_mil").alias("admissoes_mil"), "grupo", "n_grupo", "indicator", "ano", "valor", "posicao",
        "n_ranqueados", half_up("mediana").alias("mediana"), half_up(F.col("_ranked") - F.col("mediana")).alias("dif_mediana"))
