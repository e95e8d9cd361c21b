"""Indicators from the household survey (weighted by ``V1028``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocatlas.functions import code_major_group, half_up, safe_percent
from vocatlas.operators.scope import latest_period, mcount, msum, scope_rollup


def _w() -> Column:
    return F.col("V1028")


def _rate(num: str, den: str, digits: int = 2) -> Column:
    """Weighted rate in percent, 0.0 on an empty base."""
    return F.coalesce(safe_percent(num, den, digits), F.lit(0.0))


def young_people(pnad: DataFrame, first_year: int = 2020, last_year: int = 2025,
                 min_age: int = 15, max_age: int = 29) -> DataFrame:
    """Weighted respondents of the ages and years that the NEET rate covers."""
    return pnad.filter(F.col("ano").between(first_year, last_year)
                       & F.col("V2009").between(min_age, max_age)
                       & F.col("V1028").isNotNull())


def is_neet() -> Column:
    """Neither at school nor employed; a null answer counts as "not"."""
    return ~_is("V3002", "1") & ~_is("VD4002", "1")


def mer_neet_rate(pnad: DataFrame, first_year: int = 2020, last_year: int = 2025,
                  min_age: int = 15, max_age: int = 29) -> DataFrame:
    """Weighted share of young people neither studying nor employed.

    NEET: not at school (``V3002`` not '1') and not employed (``VD4002`` not
    '1'); a null answer counts as "not".  Quarters of a year are pooled.
    """
    rows = young_people(pnad, first_year, last_year, min_age, max_age)
    neet = is_neet()
    age, sex = F.col("V2009"), F.col("V2007")
    seeking = F.coalesce(F.col("VD4001") == "1", F.lit(False))
    groups = {
        "all": F.lit(True),
        "15_17": age.between(15, 17),
        "18_24": age.between(18, 24),
        "25_29": age.between(25, 29),
        "homens": sex == "1",
        "mulheres": sex == "2",
    }
    aggs = {}
    for g, cond in groups.items():
        aggs[f"w_{g}"] = msum(F.when(cond, _w()))
        aggs[f"n_{g}"] = msum(F.when(cond & neet, _w()))
    aggs["w_seek"] = msum(F.when(neet & seeking, _w()))
    agg = scope_rollup(rows, ["ano"], aggs)
    procurando = safe_percent(F.coalesce("w_seek", F.lit(0.0)), "n_all")
    return agg.select(
        "uf", "ano",
        _rate("n_all", "w_all").alias("valor"),
        _rate("n_15_17", "w_15_17").alias("pct_15_17"),
        _rate("n_18_24", "w_18_24").alias("pct_18_24"),
        _rate("n_25_29", "w_25_29").alias("pct_25_29"),
        _rate("n_homens", "w_homens").alias("pct_homens"),
        _rate("n_mulheres", "w_mulheres").alias("pct_mulheres"),
        F.coalesce(procurando, F.lit(0.0)).alias("procurando"),
        F.coalesce(half_up(F.lit(100.0) - procurando), F.lit(0.0)).alias("inativo"),
    )


def _is(col: str, *values: str) -> Column:
    """Null-safe membership: a null answer is never a match."""
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


COHORT_PATHS = ["formal_estuda", "informal_estuda", "so_estuda", "so_formal", "so_informal",
                "neet", "outro_estuda"]
COHORT_SUBTOTALS = {
    "trabalha_estuda": ["formal_estuda", "informal_estuda"],
    "estuda_total": ["formal_estuda", "informal_estuda", "so_estuda"],
    "trabalha_total": ["formal_estuda", "informal_estuda", "so_formal", "so_informal"],
    "formal_total": ["so_formal", "formal_estuda"],
}


def cohort_path() -> Column:
    """Study and work path of a respondent, first match wins."""
    higher = _is("V3002", "1") & _is("V3003A", "8", "9", "10", "11")
    works = _is("VD4002", "1")
    formal = _is("V4029", "1") | _is("VD4009", "07")
    return (F.when(higher & works & formal, "formal_estuda")
            .when(higher & works, "informal_estuda")
            .when(higher, "so_estuda")
            .when(works & formal, "so_formal")
            .when(works, "so_informal")
            .when(~_is("V3002", "1"), "neet")
            .otherwise("outro_estuda"))


def _suppressed_shares(df: DataFrame, parts: list[str], min_n: int) -> tuple[Column, list[Column]]:
    """Small-sample flag and per-part weighted shares (2 dp), null when flagged."""
    small = (F.col("n_amostral") < min_n) | F.coalesce(F.col("_w") <= 0, F.lit(True))
    shares = [F.when(~small, F.coalesce(safe_percent("_w_" + p, "_w"), F.lit(0.0))).alias(p)
              for p in parts]
    return small, shares


def mer_coorte_sintetica_pnad(pnad: DataFrame, ages: tuple[int, ...] = (17, 21, 25, 29),
                              min_n: int = 50) -> DataFrame:
    """Weighted distribution of young people over seven study and work paths.

    One cell per scope, age and sex ('total', '1' men, '2' women) in the
    scope's latest survey year, quarters pooled.  Cells with fewer than
    ``min_n`` respondents or no positive weight are flagged and carry no
    shares.  The four subtotals add already rounded shares.
    """
    rows = pnad.filter(F.col("V2009").isin(list(ages)) & F.col("V1028").isNotNull()) \
        .withColumn("_path", cohort_path()).withColumnRenamed("V2009", "idade")
    aggs = {"_w": msum("V1028"), "n_amostral": mcount()}
    for p in COHORT_PATHS:
        aggs["_w_" + p] = msum(F.when(F.col("_path") == p, F.col("V1028")))
    cells = scope_rollup(rows, ["ano", "idade"], aggs,
                         {"total": None, "1": F.col("V2007") == "1", "2": F.col("V2007") == "2"})
    cells = latest_period(cells, ["uf"]).withColumnRenamed("recorte", "sexo")
    small, shares = _suppressed_shares(cells, COHORT_PATHS, min_n)
    out = cells.select("uf", "ano", "idade", "sexo", "n_amostral", small.alias("insuficiente"), *shares)
    subtotals = [F.when(~F.col("insuficiente"), half_up(sum((F.col(p) for p in parts[1:]), F.col(parts[0])), 2))
                 .alias(name) for name, parts in COHORT_SUBTOTALS.items()]
    return out.select("*", *subtotals)


OUTCOMES_29 = ["alta", "media", "baixa", "estudando", "neet"]
GROUPS_29 = ["HB", "MB", "HN", "MN"]


def outcome_at_29() -> Column:
    """Skill level of the job (by major occupation group), else studying, else neither."""
    g = code_major_group("V4010", 4)
    employed = _is("VD4002", "1")
    return (F.when(employed & g.between(1, 2), "alta")
            .when(employed & g.between(3, 4), "media")
            .when(employed, "baixa")
            .when(_is("V3002", "1"), "estudando")
            .otherwise("neet"))


def mer_desfecho_29_pnad(pnad: DataFrame, age: int = 29, min_n: int = 50) -> DataFrame:
    """Weighted outcomes at one age by sex and race group (HB, MB, HN, MN).

    The year is the scope's latest among all respondents of that age, chosen
    before respondents outside the two race groups are dropped.  All four
    groups appear; an empty group is flagged with a sample of 0.
    """
    rows = pnad.filter((F.col("V2009") == age) & F.col("V1028").isNotNull()).withColumn("_out", outcome_at_29())
    race = F.when(F.col("V2010") == "1", "B").when(F.col("V2010").isin("2", "4"), "N")
    sex = F.when(F.col("V2007") == "1", "H").when(F.col("V2007") == "2", "M")
    group = F.concat(sex, race)
    aggs = {"_w": msum("V1028"), "n_amostral": mcount()}
    for o in OUTCOMES_29:
        aggs["_w_" + o] = msum(F.when(F.col("_out") == o, F.col("V1028")))
    # The four groups are masked aggregates over all rows of the age, so each
    # appears for every scope and year (empty ones with n = 0), and the
    # latest year is chosen over all respondents before the race filter.
    cells = scope_rollup(rows, ["ano"], aggs, {g: F.coalesce(group == g, F.lit(False)) for g in GROUPS_29},
                         drop_empty_cuts=False)
    cells = latest_period(cells, ["uf"]).withColumnRenamed("recorte", "grupo")
    small, shares = _suppressed_shares(cells, OUTCOMES_29, min_n)
    return cells.select("uf", "ano", "grupo", "n_amostral", small.alias("insuficiente"), *shares)
