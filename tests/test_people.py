"""Survey jobs over the education supplement, against a brute-force pandas computation."""

import os

import pandas as pd
import pytest

from vocatlas.plans.indicators import people as P


def _half_up(x, d):
    from decimal import ROUND_HALF_UP, Decimal
    return None if x is None or pd.isna(x) else float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-d), ROUND_HALF_UP))


def test_pne_m12f_matches_brute_force(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    persons = P.people_from_supplement(spark.read.parquet(os.path.join(base, "pnad_educacao.parquet")))
    got = {(r.uf, r.ano): r for r in P.pne_m12f(persons).collect()}
    pdf = persons.toPandas()
    pdf = pdf[(pdf.idade.between(18, 24)) & pdf.peso.notna()]
    frames = [pdf.assign(uf=pdf.sigla_uf), pdf.assign(uf="BR")]
    both = pd.concat(frames)
    for (uf, ano), g in both.groupby(["uf", "ano"]):
        expected = _half_up(100.0 * (g.peso[g.tem_ept.eq(True)].sum() / g.peso.sum()), 2)
        assert got[(uf, ano)].valor == pytest.approx(expected, abs=1e-9)
        men = g[g.sexo == "1"]
        if len(men):
            assert got[(uf, ano)].pct_homens == pytest.approx(_half_up(100.0 * (men.peso[men.tem_ept.eq(True)].sum() / men.peso.sum()), 2), abs=1e-9)
    assert len(got) == both.groupby(["uf", "ano"]).ngroups


def test_income_job_on_hand_built_rows(spark):
    # made-up respondents for the test
    rows = [(2022, "SP", 20, "1", "1", 1.0, True, True, False, 3000.0),
            (2022, "SP", 25, "2", "2", 1.0, False, True, False, 2000.0),
            (2022, "SP", 22, "1", "4", 1.0, False, False, False, 1000.0),
            (2022, "SP", 28, "2", "1", 1.0, False, True, True, 5000.0),
            (2022, "SP", 40, "2", "1", 1.0, True, True, True, 9000.0),
            (2019, "SP", 20, "1", "1", 1.0, True, True, False, 9000.0)]
    df = spark.createDataFrame(rows, P.PEOPLE_SCHEMA)
    out = {r.uf: r for r in P.mer_renda_jovens_pnad(df).collect()}
    sp = out["SP"]
    assert (sp.mediana_tem_ept, sp.mediana_em_reg, sp.mediana_sem_em, sp.mediana_superior_sem_ept) == (3000.0, 2000.0, 1000.0, 5000.0)
    assert (sp.valor, sp.em_reg_vs_sem_em, sp.superior_sem_ept_vs_em_reg) == (50.0, 100.0, 150.0)
    ing = {r.uf: r for r in P.qua_ingresso_es_pnad(df).collect()}["SP"]
    assert (ing.com_ept_pct, ing.sem_ept_pct, ing.valor, ing.n_amostra_com_ept) == (0.0, 50.0, -50.0, 1)
