"""Rates and differences whose expected values are worked out by hand, on rows made up for the test."""

from vocatlas import schemas
from vocatlas.plans.indicators import market, quality, survey


def _table(spark, schema, *rows: dict):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_nobody_seeking_work_makes_all_inactive(spark):
    young = {"ano": 2024, "trimestre": 1, "sigla_uf": "AC", "V1028": 2.0, "V2007": "1", "V2009": 20, "V3002": "2",
             "VD4002": "2", "VD4001": "2"}
    row = survey.mer_neet_rate(_table(spark, schemas.PNAD, young)).filter("uf = 'AC'").first()
    assert (row["valor"], row["procurando"], row["inativo"]) == (100.0, 0.0, 100.0)


def test_supply_comes_from_the_latest_year_with_courses_however_old(spark):
    course = {"ano": 2018, "sigla_uf": "AL", "id_escola": "1", "id_curso_educacao_profissional": "1001",
              "quantidade_matriculas": 111}
    hire = {"ano": 2025, "mes": 1, "sigla_uf": "AL", "cbo_2002": "322205", "saldo_movimentacao": 1}
    found = market.mer_aderencia_eixo_cbo(_table(spark, schemas.TURMA, course), _table(spark, schemas.CAGED, hire))
    row = found.filter("uf = 'AL' and eixo = 1").first()
    assert (row["matriculas"], row["oferta_pct"], row["status"]) == (111, 100.0, "match")


def test_score_difference_over_very_many_scores(spark):
    school = {"ano": 2023, "sigla_uf": "SP", "id_municipio": "1", "id_escola": "1",
              "quantidade_matricula_profissional_tecnica": 9, "quantidade_matricula_medio_tecnico": 9,
              "etapa_ensino_profissional_tecnica": 1, "rede": "2"}
    scores = spark.range(100_000).selectExpr(
        "2023L as ano", "'SP' as sigla_uf", "explode(array('1', '2')) as id_municipio", "'estadual' as rede", "12L as serie",
        ).selectExpr("*", "explode(array('MT', 'LP')) as disciplina", "if(id_municipio = '1', 280.5, 270.0) as media")
    found = quality.qua_saeb_proficiencia_ept(_table(spark, schemas.ESCOLA, school), scores).filter("uf = 'SP'").first()
    assert (float(found["mat_diferenca"]), float(found["por_diferenca"]), float(found["valor"])) == (10.5, 10.5, 10.5)
