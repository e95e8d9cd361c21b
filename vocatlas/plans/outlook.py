"""Where the indicators are heading: positions over the years, the reach of targets, and how sure a ranking is."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.catalog import INVERSE, NATION, TOTAL, constant_table
from vocatlas.plans.benchmarks import position_rank
from vocatlas.plans.indicators.survey import is_neet, young_people


def position_history(yearly: Mapping[str, DataFrame]) -> DataFrame:
    """Each state's position among the states in every year, and how far it has climbed since the last one.

    ``yearly`` holds results of rankable indicators with a row per year.  States are compared within one
    year only: one whose data end earlier has no row for the later year.
    """
    rows = None
    for indicator, result in yearly.items():
        cut = F.col("recorte") if "recorte" in result.columns else F.lit(TOTAL)
        part = result.filter(F.col("uf") != NATION).select(
            "uf", F.lit(indicator).alias("indicator"), cut.alias("recorte"), "ano", F.col("valor").cast("double").alias("valor"))
        rows = part if rows is None else rows.unionByName(part)
    year = ["indicator", "recorte", "ano"]
    ranked = position_rank(rows, INVERSE, by=year).withColumn(
        "n_estados", F.count("posicao").over(Window.partitionBy(*year)).cast("int"))
    before = Window.partitionBy("uf", "indicator", "recorte").orderBy("ano").rowsBetween(Window.unboundedPreceding, -1)
    has = F.col("posicao").isNotNull()
    last = F.when(has, F.last(F.when(has, F.struct("ano", "posicao")), ignorenulls=True).over(before))
    return ranked.withColumn("_last", last).select(
        "uf", "indicator", "recorte", "ano", "valor", "posicao", "n_estados", F.col("_last.ano").alias("ano_anterior"),
        (F.col("_last.posicao") - F.col("posicao")).alias("variacao"))


#: Targets by indicator and year; without a number, the indicator carries its own.
OUTLOOK_TARGETS = [
    ("pne_m12a", 2036, 50.0), ("pne_m12b", 2036, None), ("pne_m12c", 2031, 25.0), ("pne_m12c", 2036, 50.0),
    ("inf_conectividade_ept", 2028, 50.0), ("inf_conectividade_ept", 2036, 100.0),
]


def target_outlook(yearly: Mapping[str, DataFrame]) -> DataFrame:
    """Whether each scope reaches the national targets in time if it goes on at its pace so far.

    The pace is that of the straight line from the first year above 0 to the latest one.  Projections are
    neither capped nor rounded.
    """
    points = None
    for indicator, result in yearly.items():
        whole = result.filter(F.col("recorte") == TOTAL) if "recorte" in result.columns else result
        own = F.max("meta_2036").cast("double") if "meta_2036" in result.columns else F.lit(None).cast("double")
        point = F.struct(F.col("ano"), F.col("valor").cast("double").alias("valor"))
        part = whole.filter(F.col("valor").isNotNull()).groupBy("uf").agg(
            F.lit(indicator).alias("indicator"), F.max_by(point, "ano").alias("now"),
            F.min_by(point, F.when(F.col("valor") > 0, F.col("ano"))).alias("start"), own.alias("own"))
        points = part if points is None else points.unionByName(part)
    targets = constant_table(points.sparkSession, OUTLOOK_TARGETS, "indicator string, ano_meta bigint, meta double")
    rows = points.join(targets, "indicator").select(
        "uf", "indicator", "ano_meta", F.coalesce("meta", "own").alias("meta"), "now.ano", "now.valor",
        F.try_divide(F.col("now.valor") - F.col("start.valor"), F.col("now.ano") - F.col("start.ano")).alias("ritmo_atual"))
    left = F.col("ano_meta") - F.col("ano")
    reached = F.col("valor") >= F.col("meta")
    rows = rows.select("*", F.when(reached, 0.0).otherwise(F.try_divide(F.col("meta") - F.col("valor"), left))
                       .alias("ritmo_necessario"), (F.col("valor") + F.col("ritmo_atual") * left).alias("projecao"))
    return rows.withColumn("situacao", F.when(F.col("meta").isNull(), "sem_dado").when(reached, "cumprida")
                           .when(F.col("projecao").isNull(), "sem_dado")
                           .when(F.col("projecao") >= F.col("meta"), "no_ritmo").otherwise("atrasada"))


def survey_rank_range(pnad: DataFrame, min_n: int = 50) -> DataFrame:
    """Each state's NEET rate with its 95% sampling margin, and the best and worst position it could really hold.

    Margins take respondents as drawn independently.  A state with fewer than ``min_n`` of them could
    stand anywhere.  Two states swap places only if their intervals don't overlap; touching ones do.
    """
    w = F.col("V1028")
    rows = young_people(pnad).filter(F.col("sigla_uf").isNotNull())
    sums = rows.groupBy(F.col("sigla_uf").alias("uf"), "ano").agg(
        F.count(F.lit(1)).alias("n_amostra"), F.sum(w).alias("_w"), F.sum(F.when(is_neet(), w).otherwise(0.0)).alias("_neet"),
        F.sum(F.when(is_neet(), w * w).otherwise(0.0)).alias("_in"), F.sum(F.when(is_neet(), 0.0).otherwise(w * w)).alias("_out"))
    p = F.col("_neet") / F.col("_w")
    # The squared deviations of the two groups around the rate, from sums of squared weights alone.
    deviation = F.sqrt((1 - p) * (1 - p) * F.col("_in") + p * p * F.col("_out"))
    rates = sums.filter("_w > 0").select(
        "uf", "ano", "n_amostra", (100 * p).alias("valor"),
        F.when(F.col("n_amostra") >= min_n, 196 * deviation / F.col("_w")).alias("margem"))
    low, high = (F.coalesce(F.col("valor") + sign * F.col("margem"), F.lit(end)) for sign, end in ((-1, 0.0), (1, 100.0)))
    rates = rates.withColumn("_low", low).withColumn("_high", high)
    # At most 27 states a year.
    year = Window.partitionBy("ano")
    rates = rates.withColumn("_all", F.collect_list(F.struct("_low", "_high")).over(year))
    below = F.size(F.filter("_all", lambda x: x["_high"] < F.col("_low")))
    above = F.size(F.filter("_all", lambda x: x["_low"] > F.col("_high")))
    return rates.select("uf", "ano", "n_amostra", "valor", "margem",
                        F.rank().over(year.orderBy("valor")).cast("int").alias("posicao"),
                        (below + 1).alias("melhor_posicao"), (F.size("_all") - above).alias("pior_posicao"))
