"""Each report check fires on a planted defect and stays quiet on clean rows."""

import json

import pytest
from pyspark.sql import functions as F

from vocatlas.catalog import CODES, STATE_CODES
from vocatlas.plans import checks as C
from vocatlas.plans.reports import stored_cuts

VALUES = ("uf string, indicator string, recorte string, valor double, posicao int, "
          "vs_top_quartile double, vs_media_nacional double")


def test_states_present(spark):
    docs = spark.createDataFrame([(s,) for s in STATE_CODES if s not in ("AC", "TO")], "uf string")
    assert sorted(r.uf for r in C.check_states_present(docs).collect()) == ["AC", "TO"]


def test_catalog_match(spark):
    rows = [("SP", c) for c in CODES if c != "pne_m12a"] + [("SP", "retired_card"), *[("MG", c) for c in CODES]]
    got = {(r.uf, r.indicator, r.kind) for r in C.check_catalog_match(spark.createDataFrame(rows, "uf string, indicator string")).collect()}
    assert got == {("SP", "pne_m12a", "missing"), ("SP", "retired_card", "extra")}


def test_rank_ties_and_range(spark):
    rows = [("AC", "pne_m12a", "total_estado", 10.0, 1, None, None), ("AL", "pne_m12a", "total_estado", 9.0, 1, None, None),
            ("AP", "pne_m12a", "total_estado", 8.0, 28, None, None), ("AM", "mer_neet_rate", "total_estado", 5.0, 1, None, None),
            ("BA", "mer_neet_rate", "total_estado", 5.0000001, 1, None, None)]
    got = {(r.indicator, r.posicao, r.kind) for r in C.check_rank_ties(spark.createDataFrame(rows, VALUES)).collect()}
    assert got == {("pne_m12a", 1, "tie"), ("pne_m12a", 28, "range")}


def test_rank_nullity_unranked_and_polarity(spark):
    rows = [("AC", "pne_m12a", "total_estado", 10.0, None, 1.0, None),
            ("AL", "pne_m12b", "total_estado", 9.0, 2, None, None),
            ("AM", "mer_neet_rate", "total_estado", 30.0, 1, None, None),
            ("AP", "mer_neet_rate", "total_estado", 10.0, 2, None, None),
            ("BA", "pne_m12a", "total_estado", 50.0, 1, None, None),
            ("CE", "pne_m12a", "total_estado", 40.0, 2, None, None)]
    df = spark.createDataFrame(rows, VALUES)
    assert [r.uf for r in C.check_rank_nullity(df).collect()] == ["AC"]
    assert [r.uf for r in C.check_unranked_clean(df).collect()] == ["AL"]
    assert [r.uf for r in C.check_polarity(df).collect()] == ["AM"]


def test_weights(spark):
    w = spark.createDataFrame([(s, 1.0) for s in STATE_CODES if s != "RR"] + [("SP", 0.0)], "uf string, peso double")
    assert sorted(r.uf for r in C.check_weights(spark, w).collect()) == ["RR", "SP"]


def test_shares_sum(spark):
    ok = {"federal": 50.0, "estadual": 30.0, "municipal": 10.0, "privada": 10.2}
    off = {"federal": 50.0, "estadual": 30.0, "municipal": 10.0, "privada": 9.0}
    part = {"federal": 50.0, "estadual": None, "municipal": 10.0, "privada": 9.0}
    zero = {"pct_feminino": 0.0, "pct_masculino": 0.0, "pct_nao_declarada": 0.0}
    rows = [("AC", "cob_distribuicao_dependencia", "total_estado", json.dumps(ok)),
            ("AL", "cob_distribuicao_dependencia", "total_estado", json.dumps(off)),
            ("AP", "cob_distribuicao_dependencia", "total_estado", json.dumps(part)),
            ("AM", "cob_perfil_alunos", "rede_estadual", json.dumps(zero))]
    df = spark.createDataFrame(rows, "uf string, indicator string, recorte string, payload string")
    assert {(r.uf, r.bloco) for r in C.check_shares_sum(df).collect()} == {("AL", "rede"), ("AM", "sexo")}


def test_range(spark):
    rows = [("AC", "pne_m12a", "total_estado", 100.4, None, None, None), ("AL", "pne_m12a", "total_estado", 101.0, None, None, None),
            ("AP", "mer_neet_rate", "total_estado", -0.1, None, None, None), ("AM", "din_crescimento_matriculas_5y", "total_estado", None, None, None, None),
            ("BA", "cob_eixos_cobertos", "total_estado", 1e9, None, None, None)]
    assert sorted(r.uf for r in C.check_range(spark.createDataFrame(rows, VALUES)).collect()) == ["AL", "AP"]


def test_vintage(spark):
    rows = [("AC", "a", "2024"), ("AL", "b", "ND"), ("AP", "c", "indisponível"), ("AM", "d", None), ("BA", "e", ""),
            ("CE", "f", "2026-Q1"), ("DF", "g", "1999"), ("ES", "h", "20x4")]
    got = sorted(r.uf for r in C.check_vintage(spark.createDataFrame(rows, "uf string, indicator string, vintage string")).collect())
    assert got == ["AL", "DF", "ES"]


def test_report_schema(spark):
    good = {"uf": "SP", "uf_nome": "São Paulo", "vintage": {"pnad": "2025"}, "last_built": "x",
            "indicators": {"pne_m12a": {"vintage": "2024", "caveat": "c", "total_estado": {"valor": 1}}}}
    bad_uf = dict(good, uf=35)
    bad_card = dict(good, indicators={"pne_m12a": {"vintage": 2024, "total_estado": 3}})
    quoted = dict(good, vintage={"pnad": 2025})
    docs = [("SP", json.dumps(good)), ("MG", json.dumps(bad_uf)), ("RJ", json.dumps(bad_card)),
            ("BA", json.dumps(quoted)), ("PE", "{not json")]
    got = {(r.documento, r.regra) for r in C.check_report_schema(spark.createDataFrame(docs, "uf string, json string")).collect()}
    assert ("MG", "uf") in got and ("BA", "vintage") in got and ("PE", "documento_objeto") in got
    assert {("RJ", "card_vintage"), ("RJ", "card_caveat"), ("RJ", "recorte_total_estado")} <= got
    assert not any(d == "SP" for d, _ in got)


def test_peer_consistency(spark):
    rows = [("SP", "a"), ("SP", "b"), ("MG", "a"), ("RJ", "a"), ("RJ", "b"), ("RJ", "c")]
    got = {(r.uf, r.indicator) for r in C.check_peer_consistency(spark.createDataFrame(rows, "uf string, indicator string")).collect()}
    assert got == {("MG", "b")}
    no_peer = spark.createDataFrame([("MG", "a")], "uf string, indicator string")
    assert C.check_peer_consistency(no_peer).count() == 0


def test_checks_see_reports_without_cards_and_the_nation(spark):
    card = {"vintage": "1999", "caveat": "c", "total_estado": {"valor": 130.0}}
    docs = spark.createDataFrame(
        [(uf, json.dumps({"uf": uf, "uf_nome": 1 if uf == "BR" else uf, "vintage": {}, "last_built": "x", "indicators": cards}))
         for uf, cards in (("SP", {"pne_m12a": card}), ("MG", {}), ("BR", {"pne_m12a": card}))],
        "uf string, json string").withColumn("doc", F.try_parse_json("json"))
    run = C.report_checks(spark, docs, stored_cuts(docs))
    missing = [r.uf for r in run["check_catalog_match"]().collect()]
    assert missing.count("MG") == len(CODES) and missing.count("SP") == len(CODES) - 1 and "BR" not in missing
    assert [(r.uf, r.indicator) for r in run["check_peer_consistency"]().collect()] == [("MG", "pne_m12a")]
    assert sorted(r.uf for r in run["check_range"]().collect()) == ["BR", "SP"]
    assert sorted(r.uf for r in run["check_vintage"]().collect()) == ["BR", "SP"]
    assert [(r.documento, r.regra) for r in run["check_report_schema"]().collect()] == [("BR", "uf_nome")]


def test_quality_gate_counts_and_isolates_errors(spark):
    def broken():
        raise RuntimeError("boom")

    vint = spark.createDataFrame([("AL", "b", "ND")], "uf string, indicator string, vintage string")
    gate = C.quality_gate(spark, {"check_vintage": lambda: C.check_vintage(vint), "check_broken": broken})
    got = {r.check: r for r in gate.collect()}
    assert got["check_vintage"].n_violations == 1 and not got["check_vintage"].passed
    assert got["check_broken"].erro and got["check_broken"].n_violations is None

    with pytest.raises(C.GateFailed):
        C.enforce(gate)
