"""How the supply of vocational courses is made up and how long it lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.functions import c0, half_up, safe_percent
from vocatlas.operators.scope import msum, network_cuts, scope_rollup, with_scopes
from vocatlas.operators.windows import period_growth
from vocatlas.plans.indicators.coverage import m

MODALITIES = {
    "integrada": "medio_tecnico",
    "concomitante": "profissional_tecnica_concomitante",
    "subsequente": "profissional_tecnica_subsequente",
    "eja": "eja_medio_tecnico",
}


def enrolment_by_modality(escola: DataFrame, years: int = 5, min_base: int = 1000) -> DataFrame:
    """Vocational enrolment in integrated, concurrent, post-secondary and adult courses, with its growth.

    All four appear in every year that a scope and cut has schools in.  Growth is over ``years`` years and
    suppressed on a base under ``min_base`` students.
    """
    sums = scope_rollup(escola, ["ano"], {name: msum(c0(m(counter))) for name, counter in MODALITIES.items()},
                        network_cuts())
    total = sum((F.col(name) for name in MODALITIES), F.lit(0))
    rows = sums.select("uf", "recorte", "ano", total.alias("_total"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("modalidade"), F.col(name).alias("matriculas")) for name in MODALITIES])))
    earlier = Window.partitionBy("uf", "recorte", "modalidade").orderBy("ano").rangeBetween(-years, -years)
    rows = rows.withColumn("matriculas_base", F.first("matriculas").over(earlier))
    growth, _, _ = period_growth(F.col("matriculas_base"), F.col("matriculas"), years, min_base)
    return rows.select("uf", "recorte", "ano", "modalidade", "matriculas",
                       safe_percent("matriculas", "_total").alias("pct"), "matriculas_base",
                       half_up(growth).alias("crescimento_5y_pct"))


def course_survival(turma: DataFrame) -> DataFrame:
    """Of the courses that opened in a year, the share still running one, two and more years later.

    A course is a school's offer of one course code in one state, whatever its network.  It runs until
    the last year it appears in, so a pause is no closure.  Courses of a state's first year may be older
    and are left out; a state counts only in years that it has reported.
    """
    rows = turma.filter(F.col("id_curso_educacao_profissional").isNotNull() & F.col("sigla_uf").isNotNull())
    courses = rows.groupBy("sigla_uf", "id_escola", "id_curso_educacao_profissional").agg(
        F.min("ano").alias("ano_abertura"), F.max("ano").alias("_last"))
    spans = courses.groupBy("sigla_uf", "ano_abertura", "_last").agg(F.count(F.lit(1)).alias("_n"))
    reported = rows.select("sigla_uf", "ano").distinct().withColumn(
        "_first", F.min("ano").over(Window.partitionBy("sigla_uf")))
    followed = spans.join(reported, "sigla_uf").filter(
        (F.col("ano_abertura") > F.col("_first")) & (F.col("ano") >= F.col("ano_abertura")))
    counts = with_scopes(followed).groupBy(
        "uf", "ano_abertura", (F.col("ano") - F.col("ano_abertura")).cast("int").alias("anos_depois")).agg(
        F.sum("_n").alias("cursos"), F.sum(F.when(F.col("_last") >= F.col("ano"), F.col("_n")).otherwise(0)).alias("ativos"))
    return counts.withColumn("pct_ativos", safe_percent("ativos", "cursos"))
