"""Positions over the years, the reach of targets, hiring windows and town reports, on small made-up results."""

import json
import os
import statistics

import pytest
from pyspark.sql import functions as F

from vocatlas.plans import outlook, towns
from vocatlas.plans.indicators import market
from vocatlas.sources import repair

YEARLY = "uf string, ano bigint, valor double"


def test_position_history_compares_within_a_year(spark):
    rows = [("SP", 2020, 10.0), ("MG", 2020, 20.0), ("RJ", 2020, 20.0), ("SP", 2021, None), ("MG", 2021, 5.0),
            ("SP", 2022, 30.0), ("MG", 2022, 1.0), ("BR", 2022, 99.0)]
    found = outlook.position_history({"pne_m12a": spark.createDataFrame(rows, YEARLY),
                                      "mer_neet_rate": spark.createDataFrame(rows[5:], YEARLY)}).collect()
    assert {(r.indicator, r.uf, r.ano): (r.posicao, r.n_estados, r.ano_anterior, r.variacao) for r in found} == {
        ("pne_m12a", "SP", 2020): (3, 3, None, None), ("pne_m12a", "MG", 2020): (1, 3, None, None),
        ("pne_m12a", "RJ", 2020): (1, 3, None, None), ("pne_m12a", "SP", 2021): (None, 1, None, None),
        ("pne_m12a", "MG", 2021): (1, 1, 2020, 0), ("pne_m12a", "SP", 2022): (1, 2, 2020, 2),
        ("pne_m12a", "MG", 2022): (2, 2, 2021, -1),
        ("mer_neet_rate", "SP", 2022): (2, 2, None, None), ("mer_neet_rate", "MG", 2022): (1, 2, None, None)}


def test_target_outlook(spark):
    rows = [("SP", 2020, 0.0), ("SP", 2021, 10.0), ("SP", 2024, 16.0), ("SP", 2025, None), ("MG", 2024, 60.0),
            ("RJ", 2020, 20.0), ("RJ", 2024, 40.0), ("AC", 2024, 0.0), ("AM", 2024, None)]
    found = outlook.target_outlook({"pne_m12a": spark.createDataFrame(rows, YEARLY)}).collect()
    assert {r.uf: tuple(r)[4:] for r in found} == {
        "SP": (2024, 16.0, 2.0, 34.0 / 12, 40.0, "atrasada"), "MG": (2024, 60.0, None, 0.0, None, "cumprida"),
        "RJ": (2024, 40.0, 5.0, 10.0 / 12, 100.0, "no_ritmo"), "AC": (2024, 0.0, None, 50.0 / 12, None, "sem_dado")}
    own = spark.createDataFrame([("SP", 2020, 100.0, 160), ("SP", 2024, 120.0, 160), ("AC", 2024, 0.0, None)],
                                YEARLY + ", meta_2036 bigint")
    found = {r.uf: (r.meta, r.projecao, r.situacao) for r in outlook.target_outlook({"pne_m12b": own}).collect()}
    assert found == {"SP": (160.0, 180.0, "no_ritmo"), "AC": (None, None, "sem_dado")}


def test_hiring_windows_against_plain_sums(spark, sf001):
    caged = spark.read.parquet(os.path.join(sf001, "caged.parquet"))
    rows = [(r.sigla_uf, r.ano * 12 + r.mes - 1, r.saldo_movimentacao, r.salario_mensal) for r in caged.withColumn(
        "eixo", market.occupation_axis()).filter("eixo = 7").collect()]
    first, last = caged.agg(F.min(F.col("ano") * 12 + F.col("mes") - 1), F.max(F.col("ano") * 12 + F.col("mes") - 1)).first()
    found = {(r.uf, r.ano * 12 + r.mes - 1): r for r in market.hiring_last_12_months(caged).filter("eixo = 7").collect()}
    for uf in ("SP", "BR", "AC"):
        for end in range(first, last + 13):
            own = [r for r in rows if uf in ("BR", r[0]) and end - 11 <= r[1] <= end]
            if end < first + 11 or end > last or not own:
                assert (uf, end) not in found
                continue
            r, wages = found[uf, end], [x[3] for x in own if x[2] == 1 and x[3] and x[3] > 0]
            before = sum(x[2] == 1 for x in rows if uf in ("BR", x[0]) and end - 23 <= x[1] <= end - 12)
            assert (r.admissoes, r.saldo) == (sum(x[2] == 1 for x in own), sum(x[2] for x in own))
            assert r.admissoes_antes == (before if end - 23 >= first else None)
            if wages:
                assert r.salario_mediano in (statistics.median_low(wages), statistics.median_high(wages)) or len(wages) > 1024
            else:
                assert r.salario_mediano is None


def test_repaired_codes_and_labels(spark, tmp_path):
    tables = {"indicadores": ("rede", ["estadual", "ESTADUAL ", "Estadual", "xyz", None]),
              "pnad": ("VD4009", ["07", "7", " 10", "11", " "]), "turma": ("id_curso_educacao_profissional", [" 3001", "x", "", None]),
              "municipio": ("nome", [" São João ", "A", "  "]), "cbo": ("descricao", ["A  b", None])}
    for name, (column, values) in tables.items():
        spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{column} string, other int").write.parquet(
            str(tmp_path / "in" / f"{name}.parquet"))
    spark.createDataFrame([("estadual", "Matemática"), ("FEDERAL", "mt"), (None, "PORTUGUÊS"), ("privada", "CN")],
                          "rede string, disciplina string").write.parquet(str(tmp_path / "in" / "saeb.parquet"))
    expected = {("indicadores", "rede"): (5, 2, 0, 1), ("saeb", "rede"): (4, 1, 0, 0), ("saeb", "disciplina"): (4, 3, 0, 1),
                ("pnad", "VD4009"): (5, 2, 1, 1), ("turma", "id_curso_educacao_profissional"): (4, 1, 1, 0),
                ("municipio", "nome"): (3, 1, 1, 0), ("cbo", "descricao"): (2, 0, 0, 0)}
    found = repair.repair_sources(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected
    again = repair.repair_sources(spark, str(tmp_path / "out"), str(tmp_path / "twice"))
    assert {(r.reparados, r.anulados) for r in again.collect()} == {(0, 0)}
    names = spark.read.parquet(str(tmp_path / "out" / "municipio.parquet")).orderBy("other").collect()
    assert [tuple(r) for r in names] == [("São João", 0), ("A", 1), (None, 2)]
    with pytest.raises(ValueError):
        repair.repair_sources(spark, str(tmp_path / "in"), str(tmp_path / "in"))


def test_towns_are_ranked_in_their_states_latest_year(spark, tmp_path):
    municipio = spark.createDataFrame([("1", "SP", " A "), ("2", "SP", ""), ("3", "SP", None), ("4", "SP", "D"), ("5", "AC", "E")],
                                      "id_municipio string, sigla_uf string, nome string")
    rows = [("1", 2024, 10.0), ("1", 2023, 90.0), ("2", 2024, 20.0), ("3", 2023, 99.0), ("4", 2024, None), ("9", 2024, 1.0), ("BR", 2024, 5.0)]
    values = towns.town_values(municipio, {"pne_m12a": spark.createDataFrame(rows, YEARLY)}).cache()
    assert values.count() == 5 * len(towns.TOWN_INDICATORS)
    found = {r.id_municipio: (r.nome, r.ano, r.valor, r.posicao, r.n_ranqueados) for r in values.filter("indicator = 'pne_m12a'").collect()}
    assert found == {"1": ("A", 2024, 10.0, 2, 2), "2": (None, 2024, 20.0, 1, 2), "3": (None, 2023, 99.0, None, 2),
                     "4": ("D", 2024, None, None, 2), "5": ("E", None, None, None, 0)}
    towns.write_town_reports(values, str(tmp_path / "towns"))
    reports = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "towns")).collect()]
    assert sorted(r["id_municipio"] for r in reports) == ["1", "2", "3", "4", "5"]
    assert all(sorted(r["indicators"]) == sorted(towns.TOWN_INDICATORS) and "nome" in r for r in reports)


def test_town_indicators_equal_those_of_a_census_of_that_town(spark, sf001):
    from vocatlas.plans.indicators import quality, targets
    from vocatlas.sources.scan import Sources
    s = Sources(spark, sf001)
    results = towns.town_indicators(s.escola, s.indicadores, s.ideb)
    town = s.escola.groupBy("id_municipio").count().filter("id_municipio is not null").orderBy(F.desc("count"), "id_municipio").first()[0]
    own = s.escola.filter(F.col("id_municipio") == town)
    for code, alone in {"qua_ideb_escolas_ept": quality.qua_ideb_escolas_ept(own, s.ideb), "pne_m12c": targets.pne_m12c(own),
                        "qua_taxas_rendimento_ept": quality.qua_taxas_rendimento_ept(own, s.indicadores)}.items():
        expected = sorted(map(str, alone.filter("uf = 'BR'").drop("uf").collect()))
        assert sorted(map(str, results[code].filter(F.col("uf") == town).drop("uf").collect())) == expected and expected
