"""Progress toward the national education-plan targets for vocational education (``escola``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocatlas.catalog import TOTAL
from vocatlas.functions import c0, clamp, half_up, safe_percent, trunc_long
from vocatlas.operators.scope import msum, scope_rollup
from vocatlas.operators.windows import lag_change, linear_projection
from vocatlas.plans.indicators.census import Census, census_indicator
from vocatlas.plans.indicators.coverage import m


@census_indicator
def pne_m12a(first_year: int = 2020, last_year: int = 2024, target: float = 50.0) -> Census:
    """Technical share of upper-secondary enrolment, its two-year change and gap to target.

    Concurrent vocational students count on both sides of the ratio.  The
    share is capped at 100 and is null (not 100) when there is no
    upper-secondary enrolment.
    """
    k = c0(m("profissional_tecnica_concomitante"))
    share = safe_percent("_num", "_den")

    def finish(rows: DataFrame) -> DataFrame:
        out = rows.withColumn("valor", clamp(share, high=100.0))
        return out.select(
            "uf", "recorte", "ano", "valor",
            half_up(lag_change(out, ["uf", "recorte"], "valor"), 2).alias("var_bienio_pp"),
            half_up(F.lit(target) - F.col("valor"), 2).alias("gap_pp"))

    return Census(F.col("ano").between(first_year, last_year), {
        "_num": msum(c0(m("medio_tecnico")) + k), "_den": msum(c0(m("medio")) + k)}, finish)


NETWORKS = {"1": "federal", "2": "estadual", "3": "municipal", "4": "privada"}


def technical_share_by_network(escola: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Technical share of upper-secondary enrolment in each school network, per year.

    Shows which network carries the 50 percent target.  All four networks
    appear in every year that has schools, with 0 where they have no students.
    """
    k = c0(m("profissional_tecnica_concomitante"))
    rows = escola.filter(F.col("ano").between(first_year, last_year))
    sums = {}
    for code, name in NETWORKS.items():
        sums[f"{name}_num"] = msum(F.when(F.col("rede") == code, c0(m("medio_tecnico")) + k))
        sums[f"{name}_den"] = msum(F.when(F.col("rede") == code, c0(m("medio")) + k))
    shares = [F.struct(F.lit(name).alias("rede"), F.least(
        F.lit(100.0), F.coalesce(safe_percent(f"{name}_num", f"{name}_den", 2), F.lit(0.0))).alias("valor"))
        for name in NETWORKS.values()]
    return scope_rollup(rows, ["ano"], sums).select("uf", "ano", F.inline(F.array(*shares)))


@census_indicator
def pne_m12b(first_year: int = 2020, last_year: int = 2024,
             horizon: int = 2036, target_factor: float = 1.6) -> Census:
    """Post-secondary technical enrolment per year, the 2036 target and a linear projection.

    The target is ``target_factor`` times the first positive year; the
    projection extends the line from that year through the last one.  Both
    sit on the total cut only.
    """

    def finish(rows: DataFrame) -> DataFrame:
        # Base (first positive year) and end (last year) of the total cut, spread
        # over the scope's rows with window aggregates: no join back.
        on_total = F.col("recorte") == TOTAL
        base, _, projection = linear_projection(rows, ["uf"], "valor", horizon, where=on_total)
        target = F.round(F.lit(target_factor) * base["v"]).cast("bigint")
        return rows.select("uf", "recorte", "ano", "valor",
                           F.when(on_total, target).alias("meta_2036"),
                           F.when(on_total, trunc_long(projection)).alias("projecao_2036"))

    return Census(F.col("ano").between(first_year, last_year),
                  {"valor": msum(c0(m("profissional_tecnica_subsequente")))}, finish)


@census_indicator
def pne_m12c(first_year: int = 2020, last_year: int = 2024, target_2031: float = 0.25) -> Census:
    """Share of adult-education enrolment articulated with vocational training.

    Articulated upper-secondary adult education is total minus the
    non-vocational part (never negative); at primary level it is the
    initial-training (FIC) enrolment.
    """
    measures = {
        "_em": msum(c0(m("eja_medio"))),
        "_em_np": msum(c0(m("eja_medio_nao_profissionalizante"))),
        "_ef": msum(c0(m("eja_fundamental"))),
        "articulada_ef": msum(c0(m("eja_fundamental_fic"))),
    }
    art_em = F.greatest(F.col("_em") - F.col("_em_np"), F.lit(0))
    total = F.col("_em") + F.col("_ef")
    articulated = F.col("articulada_em") + F.col("articulada_ef")

    def finish(rows: DataFrame) -> DataFrame:
        return rows.withColumn("articulada_em", art_em).select(
            "uf", "ano", "articulada_em", "articulada_ef",
            safe_percent("articulada_em", "_em", 2, on_zero=0.0).alias("pct_em"),
            safe_percent("articulada_ef", "_ef", 2, on_zero=0.0).alias("pct_ef"),
            safe_percent(articulated, total, 2, on_zero=0.0).alias("valor"),
            trunc_long(F.lit(target_2031) * total - articulated).alias("gap_absoluto_2031"))

    return Census(F.col("ano").between(first_year, last_year), measures, finish, cuts=False)
