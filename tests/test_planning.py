"""Gap summaries, hiring taken in over several runs, orphan rows set aside, exact percentages."""

import datetime

from pyspark.sql import functions as F

from vocatlas.functions import safe_percent
from vocatlas.plans.benchmarks import national_mean
from vocatlas.plans.indicators.market import axis_gap_summary
from vocatlas.plans.planning import youth_population_weights
from vocatlas.schemas import CAGED, PNAD, TURMA
from vocatlas.sources import references
from vocatlas.streaming import hiring


def table(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def hire(**kw):
    return {"ano": 2024, "mes": 12, "sigla_uf": "SP", "cbo_2002": "317110", "saldo_movimentacao": 1,
            "competencia_declarada": 202501, "data_carga": datetime.datetime(2025, 1, 5), **kw}


def test_true_ties_round_away_from_zero(spark):
    got = spark.range(1).select(safe_percent(F.lit(23), F.lit(160)).alias("p")).first().p
    assert got == 14.38


def test_axis_gap_summary(spark):
    courses = table(spark, TURMA, [
        {"ano": 2018, "sigla_uf": "AL", "id_curso_educacao_profissional": "4001", "quantidade_matriculas": 90},
        {"ano": 2018, "sigla_uf": "AL", "id_curso_educacao_profissional": "1001", "quantidade_matriculas": 10}])
    got = {r.uf: r for r in axis_gap_summary(courses, table(spark, CAGED, [hire(sigla_uf="AL")])).collect()}
    al = got["AL"]
    assert (al.ano_oferta, al.ano_demanda, al.total_matriculas, al.total_admissoes) == (2018, 2024, 100, 1)
    assert [(x.eixo, x.gap_pp) for x in al.top_over_supply] == [(4, 90.0), (1, 10.0)]
    assert [(x.eixo, x.nome, x.gap_pp) for x in al.top_under_supply] == [(6, "Informação e Comunicação", -100.0)]
    assert len(al.eixos) == 13 and len(got) == 28 and got["AC"].ano_oferta is None


def test_hiring_is_counted_once_over_several_runs(spark, tmp_path):
    arrivals, store = str(tmp_path / "in"), str(tmp_path / "store")
    table(spark, CAGED, [hire(), hire(competencia_declarada=202502)]).write.parquet(arrivals)
    hiring.take_in(spark, arrivals, store)
    hiring.take_in(spark, arrivals, store)
    table(spark, CAGED, [hire(saldo_movimentacao=-1, sigla_uf=None)]).write.mode("append").parquet(arrivals)
    hiring.take_in(spark, arrivals, store)
    got = {r.uf: (r.admissoes, r.desligamentos, r.saldo, r.saldo_no_prazo, r.saldo_tardio)
           for r in hiring.hiring_revisions(spark, store).collect()}
    assert got == {"SP": (2, 0, 2, 1, 1), "BR": (2, 1, 1, 0, 1)}


def test_orphan_rows_are_set_aside(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(references, "REFERENCES", (("caged", "cbo_2002", "cbo"),))
    sources = {"caged": table(spark, CAGED, [hire(), hire(cbo_2002=" 317110"), hire(cbo_2002=None)]),
               "cbo": spark.createDataFrame([("317110",), ("317110",)], "cbo_2002 string")}
    row = references.source_references(sources, str(tmp_path)).first()
    assert (row.linhas, row.nulos, row.orfas, row.valores_orfaos, row.pct_orfas) == (3, 1, 1, 1, 50.0)
    aside = spark.read.parquet(str(tmp_path / "caged.cbo_2002")).first()
    assert (aside.tabela, aside.coluna, aside.cbo_2002) == ("caged", "cbo_2002", " 317110")


def test_weights_do_not_grow_with_quarters_and_fit_the_mean(spark):
    people = [{"ano": 2024, "trimestre": q, "sigla_uf": "SP", "V1028": 2e6, "V2009": 20} for q in (1, 2)]
    weights = youth_population_weights(table(spark, PNAD, people))
    assert {r.uf: r.pop_15_29 for r in weights.collect()}["SP"] == 2.0 and weights.count() == 27
    values = spark.createDataFrame([("SP", "a", "t", 10.0), ("AC", "a", "t", 90.0)],
                                   "uf string, indicator string, recorte string, valor double")
    assert national_mean(values, weights).first().media == 10.0
