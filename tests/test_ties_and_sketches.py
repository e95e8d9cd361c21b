"""Exact ties round away from zero, national figures come from state results, and sketches keep their promise."""

import json
import random

import pytest
from pyspark.sql import functions as F

from vocatlas.operators.scope import mcount, mcount_distinct, mmax, msketch, msum, network_cuts, scope_rollup, sketch_quantiles
from vocatlas.plans import reports
from vocatlas.plans.indicators import dynamics, quality, survey, targets
from vocatlas.schemas import SOURCES
from vocatlas.session import SKETCH_LIMIT_KEY


def rows_of(spark, source, *rows):
    schema = SOURCES[source]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_exact_ties_round_away_from_zero(spark):
    escola = rows_of(spark, "escola", {"ano": 2024, "sigla_uf": "SP", "rede": "1", "quantidade_matricula_medio": 160,
                                       "quantidade_matricula_medio_tecnico": 23})
    assert {r.valor for r in targets.pne_m12a(escola).collect()} == {14.38}
    turma = rows_of(spark, "turma", *[
        {"ano": ano, "sigla_uf": "SP", "rede": "1", "id_escola": "1", "id_curso_educacao_profissional": "3001",
         "quantidade_matriculas": n} for ano, n in ((2019, 1120), (2024, 581))])
    assert {r.valor for r in dynamics.din_crescimento_matriculas_5y(turma).collect()} == {-48.13}
    people = rows_of(spark, "pnad", *[
        {"ano": 2024, "trimestre": 1, "sigla_uf": "SP", "V1028": w, "V2007": "1", "V2009": 29, "V2010": "1", "V3002": study,
         "VD4002": "2"} for w, study in [(23.0, "2"), (137.0, "1")] + [(0.0, "1")] * 60])
    assert {r.valor for r in survey.mer_neet_rate(people).collect()} == {14.38}
    assert {r.neet for r in survey.mer_desfecho_29_pnad(people).filter("grupo = 'HB'").collect()} == {14.38}
    assert {r.neet for r in survey.mer_coorte_sintetica_pnad(people).filter("sexo = '1'").collect()} == {14.38}


def test_dropout_difference_is_that_of_its_columns(spark, sf001):
    from vocatlas.sources.scan import Sources
    s = Sources(spark, sf001)
    for r in quality.qua_abandono_em_ept(s.escola, s.indicadores).collect():
        both = r.com_ept_pct is not None and r.sem_ept_pct is not None
        assert r.diferenca_pp == (pytest.approx(r.sem_ept_pct - r.com_ept_pct, abs=1e-9) if both else None)


def test_results_put_together_from_parts_equal_those_from_rows(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["SP", "MG", None]), rng.randrange(2020, 2023), rng.choice(["1", "2", None]), rng.choice([None, 1, 2, 3]))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "sigla_uf string, ano bigint, rede string, x bigint")
    measures = {"s": msum("x"), "n": mcount(), "top": mmax("x")}
    columns = ["uf", "recorte", "ano", "s", "n", "top", "n_linhas"]
    for keep in (True, False):
        parts = scope_rollup(df, ["ano"], measures, network_cuts(), drop_empty_cuts=keep).select(columns)
        # A distinct count can't be put together from parts, so everything beside it comes from rows.
        whole = scope_rollup(df, ["ano"], {**measures, "d": mcount_distinct("x")}, network_cuts(), drop_empty_cuts=keep).select(columns)
        assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


def test_raw_rows_are_not_copied_for_the_nation(spark, sf001):
    df = spark.read.parquet(f"{sf001}/escola.parquet")
    plan = scope_rollup(df, ["ano"], {"n": mcount()})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Aggregate", plan.index("Expand"))  # over aggregated rows only


def test_national_quartiles_from_state_sketches(spark):
    spark.conf.set(SKETCH_LIMIT_KEY, "128")
    df = spark.range(200_000).select(
        F.element_at(F.array(F.lit("SP"), F.lit("MG"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("sigla_uf"),
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("double").alias("x"))
    found = scope_rollup(df, [], {"q": msketch("x"), "none": msketch(F.lit(None).cast("double"))})
    assert int(spark.conf.get(SKETCH_LIMIT_KEY)) >= 4096
    row = found.filter("uf = 'BR'").select(sketch_quantiles("q", [0.25, 0.5, 0.75]).alias("q"), sketch_quantiles("none", [0.5]).alias("n")).first()
    assert row.n is None
    for share, value in zip((0.25, 0.5, 0.75), row.q):
        assert abs(df.filter(F.col("x") <= value).count() / 200_000 - share) < 0.01


def _cut(indicator, valor=None, **payload):
    return ("SP", indicator, "total_estado", valor, json.dumps(payload))


def test_missing_headlines_come_from_the_payload(spark):
    rows = {
        _cut("mer_saldo_caged_tecnicos", saldo_12m=5): 5.0,
        _cut("mer_premio_salarial_escolaridade", superior_vs_em=80.5): 80.5,
        _cut("din_crescimento_matriculas_5y", crescimento_5y_pct=9.5, matriculas_base=1000): 9.5,
        _cut("din_cursos_novos_ept", novos=7, fechados=9): -2.0,
        _cut("cob_perfil_alunos", total_matriculas_ept=33): 33.0,
        _cut("qua_saeb_proficiencia_ept", mat_diferenca=1.0, por_diferenca=2.5): 1.75,
        _cut("qua_abandono_em_ept", com_ept_pct=4.2): 4.2,
        _cut("qua_taxas_rendimento_ept", 50.0, abandono=3.1): 3.1,
        _cut("pne_m12a", gap_pp=1.0): None,
        _cut("pne_m12c", 8.0, pct_em=9.0): 8.0,
    }
    small = {_cut("din_crescimento_matriculas_5y", crescimento_5y_pct=9.5, matriculas_base=999): None,
             _cut("qua_saeb_proficiencia_ept", mat_diferenca=None, por_diferenca=2.5): 2.5}
    for some in (rows, small):
        table = spark.createDataFrame(list(some), "uf string, indicator string, recorte string, valor double, payload string")
        assert {r.indicator: r.valor for r in reports.derive_headline(table).collect()} == {k[1]: v for k, v in some.items()}


def test_source_vintages(spark):
    cards = spark.createDataFrame([("SP", "mer_neet_rate", "2025"), ("SP", "qua_ideb_escolas_ept", "indisponível"),
                                   ("SP", "pne_m12a", "2020"), ("AC", "pne_m12a", "2024")], "uf string, indicator string, vintage string")
    assert {r.uf: tuple(r)[1:] for r in reports.source_vintages(cards).collect()} == {
        "SP": (None, None, None, "2025", None), "AC": (None,) * 5}
