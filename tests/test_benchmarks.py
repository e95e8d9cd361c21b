"""Cross-state benchmarks on small hand-built value tables."""

import random
import statistics

import pytest

from vocatlas.plans import benchmarks as B

SCHEMA = "uf string, indicator string, recorte string, valor double"


def values(spark, rows, indicator="pne_m12a", recorte="total_estado"):
    return spark.createDataFrame([(uf, indicator, recorte, v) for uf, v in rows], SCHEMA)


def p75(spark, xs):
    rows = [(f"S{i}", None if x is None else float(x)) for i, x in enumerate(xs)]
    return B.top_quartile(values(spark, rows)).collect()[0]["p75"]


def test_top_quartile_literals(spark):
    assert p75(spark, range(1, 9)) == 6.75
    assert p75(spark, [2, 4, 6, 8]) == 7.5
    assert p75(spark, [1, 2, 3]) is None
    assert p75(spark, [3, None, 1, 2, None]) is None


def test_top_quartile_matches_exclusive_quantiles(spark):
    rng = random.Random(7)
    for n in (4, 5, 9, 27, 60):
        xs = [round(rng.uniform(-50, 150), 2) for _ in range(n)]
        xs += xs[:2]  # repeated values count each time
        expected = statistics.quantiles(xs, n=4, method="exclusive")[2]
        assert p75(spark, xs) == pytest.approx(expected, abs=1e-9)


def test_national_mean_weighted_and_plain(spark):
    df = values(spark, [("AC", 10.0), ("SP", 100.0), ("MG", None)])
    assert round(B.national_mean(df).collect()[0]["media"], 2) == 97.78
    assert B.national_mean(df, weighted=False).collect()[0]["media"] == 55.0
    zero = spark.createDataFrame([("AC", 0.0), ("SP", 0.0)], "uf string, peso double")
    assert B.national_mean(df, zero).collect()[0]["media"] == 55.0
    unknown = values(spark, [("XX", 10.0), ("SP", 100.0)])
    assert B.national_mean(unknown).collect()[0]["media"] == 100.0


def test_position_rank_polarity_ties_and_nulls(spark):
    high = values(spark, [("AC", 10.0), ("MG", 50.0), ("SP", 100.0), ("RJ", 100.0), ("BA", None)])
    got = {r.uf: r.posicao for r in B.position_rank(high).collect()}
    assert got == {"SP": 1, "RJ": 1, "MG": 3, "AC": 4, "BA": None}
    low = values(spark, [("AC", 5.0), ("MG", 15.0), ("SP", 25.0)], indicator="mer_neet_rate")
    got = {r.uf: r.posicao for r in B.position_rank(low).collect()}
    assert got == {"AC": 1, "MG": 2, "SP": 3}


def test_target_distance(spark):
    df = values(spark, [("SP", 52.0)], indicator="inf_conectividade_ept").unionByName(
        values(spark, [("SP", 52.0)], indicator="pne_m12a"))
    got = {r.indicator: (r.meta, r.vs_meta, r.meta_pne_aplicavel) for r in B.target_distance(df).collect()}
    assert got == {"inf_conectividade_ept": (100.0, -48.0, True), "pne_m12a": (None, None, False)}


def test_fill_benchmarks_skips_nation_and_unranked(spark):
    rows = [("AC", 10.0), ("AL", 20.0), ("AP", 30.0), ("AM", 40.0), ("BR", 25.0)]
    df = values(spark, rows, indicator="inf_conectividade_ept").unionByName(
        values(spark, [("AC", 1.0), ("AL", 2.0)], indicator="pne_m12b"))
    out = {(r.uf, r.indicator): r for r in B.fill_benchmarks(df).collect()}
    am = out[("AM", "inf_conectividade_ept")]
    assert am.posicao == 1 and am.vs_top_quartile == 2.5 and am.vs_meta_pne_2034 == -60.0 and am.meta_pne_aplicavel
    assert out[("AC", "inf_conectividade_ept")].posicao == 4
    br = out[("BR", "inf_conectividade_ept")]
    assert (br.posicao, br.vs_top_quartile, br.vs_media_nacional, br.meta_pne_aplicavel) == (None, None, None, False)
    unranked = out[("AC", "pne_m12b")]
    assert (unranked.posicao, unranked.vs_media_nacional, unranked.meta_pne_aplicavel) == (None, None, False)
