"""Reports below state level: the census-based indicators of every town, ranked within its state."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocatlas.catalog import INVERSE, NATION, TOTAL
from vocatlas.functions import clean_label
from vocatlas.plans.benchmarks import position_rank
from vocatlas.plans.indicators import infrastructure, quality, targets
from vocatlas.plans.indicators.census import group, part
from vocatlas.sources.scan import Sources

#: Indicators that take all they need from the grouped census.
CENSUS = {
    "qua_razao_aluno_professor_ept": quality.qua_razao_aluno_professor_ept,
    "inf_conectividade_ept": infrastructure.inf_conectividade_ept,
    "pne_m12a": targets.pne_m12a,
    "pne_m12c": targets.pne_m12c,
}
TOWN_INDICATORS = ("qua_taxas_rendimento_ept", "qua_ideb_escolas_ept", "qua_razao_aluno_professor_ept",
                   "qua_abandono_em_ept", "inf_conectividade_ept", "pne_m12a", "pne_m12c")


def census_indicators(escola: DataFrame) -> dict[str, DataFrame]:
    """Results of the indicators in ``CENSUS`` with towns as their scopes, from one pass over the schools.

    An indicator groups schools by the column ``sigla_uf``; here that column holds the school's town.
    """
    described = {code: indicator.describe() for code, indicator in CENSUS.items()}
    grouped = group(escola.withColumn("sigla_uf", F.col("id_municipio")), described)
    return {code: part(grouped, code, census) for code, census in described.items()}


def town_indicators(escola: DataFrame, indicadores: DataFrame, ideb: DataFrame) -> dict[str, DataFrame]:
    """Results of all ``TOWN_INDICATORS`` with towns as their scopes."""
    schools = escola.withColumn("sigla_uf", F.col("id_municipio"))
    placed = escola.select("id_escola", "ano", "sigla_uf", "id_municipio").distinct()
    scores = ideb.join(placed, ["id_escola", "ano", "sigla_uf"]).withColumn("sigla_uf", F.col("id_municipio"))
    return {
        "qua_taxas_rendimento_ept": quality.qua_taxas_rendimento_ept(schools, indicadores),
        "qua_ideb_escolas_ept": quality.qua_ideb_escolas_ept(schools, scores),
        "qua_abandono_em_ept": quality.qua_abandono_em_ept(schools, indicadores),
    } | census_indicators(escola)


def latest_values(towns: DataFrame, results: Mapping[str, DataFrame], indicators: Iterable[str]) -> DataFrame:
    """``towns`` with a row for each of the ``indicators``: its latest year (``ano``) and ``valor`` there."""
    latest = None
    for code, result in results.items():
        rows = result.filter(F.col("uf") != NATION)
        if "recorte" in result.columns:
            rows = rows.filter(F.col("recorte") == TOTAL)
        own = rows.groupBy(F.col("uf").alias("id_municipio")).agg(
            F.lit(code).alias("indicator"), F.max_by(F.struct("ano", F.col("valor").cast("double").alias("valor")), "ano").alias("now"))
        latest = own if latest is None else latest.unionByName(own)
    rows = towns.withColumn("indicator", F.explode(F.array(*[F.lit(code) for code in indicators])))
    return rows.join(latest, ["id_municipio", "indicator"], "left").select(*rows.columns, "now.ano", "now.valor")


def rank_latest(rows: DataFrame, among: str) -> DataFrame:
    """Position of each town among those with the same ``among``, and how many have one.

    Towns are compared within the latest year of these; one whose data end earlier has a null ``_ranked`` and no position.
    """
    peers = Window.partitionBy("indicator", among)
    current = F.col("ano") == F.max("ano").over(peers)
    ranked = position_rank(rows.withColumn("_ranked", F.when(current, F.col("valor"))), INVERSE,
                           by=("indicator", among), value="_ranked")
    return ranked.withColumn("n_ranqueados", F.count("posicao").over(peers).cast("int"))


def town_values(municipio: DataFrame, results: Mapping[str, DataFrame]) -> DataFrame:
    """Every town with the latest value of each indicator and its position among the towns of its state."""
    towns = municipio.select("id_municipio", F.col("sigla_uf").alias("uf"), clean_label("nome").alias("nome"))
    return rank_latest(latest_values(towns, results, TOWN_INDICATORS), "uf").drop("_ranked")


def write_town_reports(values: DataFrame, path: str) -> None:
    """One UTF-8 JSON document per town, a line each in its state's folder, with its name and all its indicators.

    Towns are too many for a file each.  Lines stand in the order of the towns' codes, so a rerun writes the same.
    """
    fields = F.struct("ano", "valor", "posicao", "n_ranqueados")
    reports = values.groupBy("uf", "id_municipio").agg(
        F.first("nome").alias("nome"), F.map_from_entries(F.sort_array(F.collect_list(F.struct("indicator", fields.alias("v")))))
        .alias("indicators"))
    (reports.repartition("uf").sortWithinPartitions("uf", "id_municipio").select("uf", F.to_json(
        F.struct("id_municipio", "uf", "nome", "indicators"), {"ignoreNullFields": "false"}).alias("json"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("uf").text(path))


def build_town_reports(spark: SparkSession, base: str, out_path: str, work: str) -> DataFrame:
    """Compute and publish the reports of all towns; returns their values.  ``work`` is a new folder for them."""
    sources = Sources(spark, base)
    values = town_values(sources.municipio, town_indicators(sources.escola, sources.indicadores, sources.ideb))
    values.write.parquet(work)
    values = spark.read.schema(values.schema).parquet(work)
    write_town_reports(values, out_path)
    return values
