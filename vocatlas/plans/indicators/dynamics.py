"""Dynamics of vocational supply: enrolment growth and course churn (``turma``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.catalog import NATION, STATE_NETWORK, TOTAL, scopes_df
from vocatlas.functions import half_up
from vocatlas.operators.scope import MaskedAgg, msum, network_cuts, scope_rollup
from vocatlas.operators.windows import period_growth


def din_crescimento_matriculas_5y(turma: DataFrame, base_year: int = 2019, end_year: int = 2024,
                                  min_base: int = 1000) -> DataFrame:
    """Growth and compound annual growth of course enrolment between two census years.

    Both growth figures are suppressed (null, ``base_insuficiente`` true) when
    the base-year enrolment is under ``min_base``.
    """
    rows = turma.filter(F.col("ano").isin(base_year, end_year)
                        & F.col("id_curso_educacao_profissional").isNotNull()
                        & F.col("quantidade_matriculas").isNotNull())
    q = F.col("quantidade_matriculas")
    agg = scope_rollup(rows, [], {
        "_base": msum(F.when(F.col("ano") == base_year, q)),
        "_end": msum(F.when(F.col("ano") == end_year, q)),
    }, network_cuts())
    base = F.coalesce(F.col("_base"), F.lit(0))
    end = F.coalesce(F.col("_end"), F.lit(0))
    growth, cagr, insufficient = period_growth(base, end, end_year - base_year, min_base)
    return agg.select(
        "uf", "recorte", base.alias("matriculas_base"), end.alias("matriculas_atual"),
        half_up(growth, 2).alias("valor"), half_up(cagr, 2).alias("cagr_5y_pct"),
        insufficient.alias("base_insuficiente"),
    )


def din_cursos_novos_ept(turma: DataFrame, first_year: int = 2020, current_year: int = 2024) -> DataFrame:
    """Course offerings opened in the current year and closed since the previous one.

    An offering is a (school, course) pair; the network is ignored when
    matching it against other years.  New: offered now and in none of the
    earlier years of the window.  Closed: offered last year, not now.  Every
    state and the nation appear, with zeros when there is nothing to count.
    """
    previous_year = current_year - 1
    offers = (turma.filter(F.col("ano").between(first_year, current_year)
                           & F.col("id_curso_educacao_profissional").isNotNull())
              .select("ano", "sigla_uf", "rede", "id_escola",
                      F.col("id_curso_educacao_profissional").alias("curso")))
    # One pass: per offering and state, which years and networks it appears
    # in; then, per offering across states, whether it existed before or now.
    is_state = F.col("rede") == "2"
    per_state = offers.groupBy("id_escola", "curso", "sigla_uf").agg(
        F.max(F.col("ano") == current_year).alias("_cur"),
        F.max((F.col("ano") == current_year) & is_state).alias("_cur_st"),
        F.max(F.col("ano") == previous_year).alias("_prev"),
        F.max((F.col("ano") == previous_year) & is_state).alias("_prev_st"),
        F.max(F.col("ano") < current_year).alias("_hist"))
    pair = Window.partitionBy("id_escola", "curso")
    flagged = per_state.withColumn("_cur_any", F.max("_cur").over(pair)) \
        .withColumn("_hist_any", F.max("_hist").over(pair))
    opened = F.col("_cur") & ~F.col("_hist_any")
    closed = F.col("_prev") & ~F.col("_cur_any")
    flags = {"_new": opened, "_new_st": opened & F.col("_cur_st"),
             "_gone": closed, "_gone_st": closed & F.col("_prev_st")}
    # An offering is one row per state.  For the nation its first row stands
    # for all of them, so plain counts do and no row is copied per distinct count.
    first = F.row_number().over(pair.orderBy("sigla_uf")) == 1
    flagged = flagged.select("sigla_uf", first.alias("_first"), *[c.alias(n) for n, c in flags.items()],
                             *[F.max(c).over(pair).alias(f"{n}_any") for n, c in flags.items()])

    def count(flag: str, suffix: str = "") -> MaskedAgg:
        keep = F.col("_first") if suffix else F.lit(True)
        return lambda m: F.count_if(keep & F.col(flag + ("" if m is None else "_st") + suffix))

    counts = scope_rollup(flagged, [], {
        "_novos": count("_new"), "_novos_br": count("_new", "_any"),
        "_fechados": count("_gone"), "_fechados_br": count("_gone", "_any"),
    }, {TOTAL: None, STATE_NETWORK: F.lit(True)}, drop_empty_cuts=False)
    for name in ("novos", "fechados"):
        counts = counts.withColumn(name, F.when(F.col("uf") == NATION, F.col(f"_{name}_br"))
                                   .otherwise(F.col(f"_{name}")))
    spine = scopes_df(turma.sparkSession).withColumn(
        "recorte", F.explode(F.array(F.lit(TOTAL), F.lit(STATE_NETWORK))))
    out = spine.join(counts.select("uf", "recorte", "novos", "fechados"), ["uf", "recorte"], "left")
    novos = F.coalesce(F.col("novos"), F.lit(0)).cast("bigint")
    fechados = F.coalesce(F.col("fechados"), F.lit(0)).cast("bigint")
    return out.select("uf", "recorte", novos.alias("novos"), fechados.alias("fechados"),
                      (novos - fechados).alias("valor"))
