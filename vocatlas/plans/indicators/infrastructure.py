"""Infrastructure: connectivity of schools with technical secondary enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocatlas.functions import c0, safe_percent
from vocatlas.operators.scope import mcount, mcount_if
from vocatlas.plans.indicators.census import Census, census_indicator
from vocatlas.plans.indicators.coverage import m


def connectivity_tier() -> F.Column:
    """First match: 1 broadband for students, 2 broadband, 3 any internet, 4 the rest."""
    return (F.when((F.col("banda_larga") == 1) & (F.col("internet_alunos") == 1), 1)
            .when(F.col("banda_larga") == 1, 2)
            .when(F.col("internet") == 1, 3)
            .otherwise(4))


@census_indicator
def inf_conectividade_ept(first_year: int = 2020, last_year: int = 2024) -> Census:
    """Percent of technical secondary schools in each connectivity tier, per year."""
    measures = {"n_escolas": mcount()}
    for t in range(1, 5):
        measures[f"_t{t}"] = mcount_if(connectivity_tier() == t)
    tiers = [safe_percent(f"_t{t}", "n_escolas", 2).alias(f"tier_{t}") for t in range(1, 5)]

    def finish(rows: DataFrame) -> DataFrame:
        return rows.select("uf", "recorte", "ano", "n_escolas", *tiers,
                           safe_percent("_t1", "n_escolas", 2).alias("valor"))

    return Census(F.col("ano").between(first_year, last_year) & (c0(m("medio_tecnico")) > 0), measures, finish)
