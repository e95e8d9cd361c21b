"""Approximate medians and quartiles against brute force on the shared tables.

Exact fields must match a DuckDB computation; each quantile must be a value
of its group whose rank lies within 1% of the group size of the exact rank.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocatlas.plans import jobs

from compare import duck


def within_rank(values, got, p, tol=0.01):
    xs = np.sort(np.asarray(values, dtype=float))
    n = len(xs)
    if n == 0:
        return got is None
    lo = np.searchsorted(xs, got, side="left") + 1
    hi = np.searchsorted(xs, got, side="right")
    target = p * n
    slack = tol * n + 1
    return hi >= lo and lo - slack <= target <= hi + slack


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_wage_premium_medians(spark, base):
    got = {r.uf: r for r in jobs.mer_premio_salarial_escolaridade(spark, base).collect()}
    con = duck(base)
    rows = con.sql("""
        WITH b AS (SELECT *, CASE WHEN grau_instrucao_apos_2005 IN ('1','2','3','4','5','6') THEN 'sem_em'
                                  WHEN grau_instrucao_apos_2005 = '7' THEN 'em'
                                  WHEN grau_instrucao_apos_2005 IN ('8','9','10','11') THEN 'superior' END AS g
                   FROM rais WHERE ano BETWEEN 2019 AND 2023 AND valor_remuneracao_media > 0 AND vinculo_ativo_3112 = '1'),
        s AS (SELECT sigla_uf AS uf, ano, g, valor_remuneracao_media AS v FROM b WHERE g IS NOT NULL
              UNION ALL SELECT 'BR', ano, g, valor_remuneracao_media FROM b WHERE g IS NOT NULL),
        y AS (SELECT uf, max(ano) AS ano FROM s GROUP BY uf)
        SELECT s.uf, s.ano, g, list(v) FROM s JOIN y USING (uf, ano) GROUP BY ALL""").fetchall()
    assert {r[0] for r in rows} == set(got)
    for uf, ano, g, vals in rows:
        assert got[uf].ano == ano
        assert within_rank(vals, got[uf][f"mediana_{g}"], 0.5)


def test_top_occupations_exact_fields_and_quartiles(spark, base):
    df = jobs.mer_demanda_cbo_top(spark, base)
    got = {(r.uf, r.cbo): r for r in df.collect()}
    con = duck(base)
    per_code = con.sql("""
        WITH t AS (SELECT * FROM caged WHERE cbo_2002 LIKE '3%' AND cbo_2002 NOT LIKE '33%'),
        s AS (SELECT sigla_uf AS uf, * FROM t WHERE sigla_uf IS NOT NULL UNION ALL SELECT 'BR', * FROM t),
        y AS (SELECT uf, max(ano) AS ano FROM s GROUP BY uf),
        c AS (SELECT s.uf, s.ano, cbo_2002, sum(saldo_movimentacao) AS saldo,
                     count(*) FILTER (WHERE saldo_movimentacao = 1) AS adm,
                     list(salario_mensal) FILTER (WHERE saldo_movimentacao = 1 AND salario_mensal > 0) AS wages
              FROM s JOIN y USING (uf, ano) GROUP BY ALL),
        k AS (SELECT *, row_number() OVER (PARTITION BY uf ORDER BY saldo DESC, cbo_2002) AS pos FROM c WHERE adm >= 10)
        SELECT uf, ano, cbo_2002, saldo, adm, wages, pos FROM k WHERE pos <= 15""").fetchall()
    assert {(r[0], r[2]) for r in per_code} == set(got)
    for uf, ano, cbo, saldo, adm, wages, pos in per_code:
        r = got[(uf, cbo)]
        assert (r.ano, r.saldo, r.admissoes, r.posicao, r.top_saldo) == (ano, saldo, adm, pos, pos <= 10)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert within_rank(wages or [], q, p)
    # best-paid growing codes: at most three per scope, all eligible
    flagged = df.filter("top_salario").groupBy("uf").count().collect()
    assert all(row["count"] <= 3 for row in flagged)
    assert df.filter(F.col("top_salario") & ((F.col("saldo") <= 0) | (F.col("admissoes") < 50))).count() == 0


def test_axis_region_matrix_counts(spark, base):
    got = {(r.nome_mesorregiao, r.eixo): r for r in jobs.axis_region_matrix(spark, base).collect()}
    assert got
    con = duck(base)
    total = con.sql("""SELECT count(*) FROM caged c JOIN municipio m USING (id_municipio)
                       WHERE c.sigla_uf = 'MG' AND cbo_2002 LIKE '3%' AND cbo_2002 NOT LIKE '33%'
                         AND ano = (SELECT max(ano) FROM caged) AND saldo_movimentacao = 1""").fetchall()[0][0]
    assert sum(r.admissoes for r in got.values()) <= total
    assert all(r.mediana is None or r.mediana > 0 for r in got.values())
