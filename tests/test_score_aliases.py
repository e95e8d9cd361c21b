"""Test scores of towns with and without vocational supply, with subject aliases and a hot town."""

from vocatlas.plans.indicators.quality import qua_saeb_proficiencia_ept

ESCOLA = ("id_municipio string, quantidade_matricula_profissional_tecnica bigint, "
          "quantidade_matricula_medio_tecnico bigint")
SAEB = "ano bigint, sigla_uf string, id_municipio string, rede string, disciplina string, serie bigint, media double"


def test_first_alias_in_sort_order_stands_for_the_subject(spark):
    escola = spark.createDataFrame([("T1", 10, 0), ("T2", 0, None), (None, 5, 5)], ESCOLA)
    hot = [(2023, "SP", "T1", "estadual", "matematica", 12, 100.0)] * 50 \
        + [(2023, "SP", "T1", "estadual", "MT", 12, 300.0)] * 50
    rows = hot + [
        (2023, "SP", "T1", "municipal", "MT", 12, 999.0),          # other network: ignored
        (2023, "SP", "T1", "estadual", "MT", 9, 999.0),            # other grade: ignored
        (2023, "SP", "T1", "estadual", "lingua_portuguesa", 12, 280.0),
        (2023, "SP", "T2", "estadual", "Matemática", 12, 200.0),
        (2023, "SP", "T2", "estadual", "portugues", 12, 100.0),
        (2023, "SP", "T2", "estadual", "LP", 12, 250.0),
        (2023, "SP", "T2", "estadual", "LP", 12, None),            # no score: ignored
        (2021, "SP", "T2", "estadual", "LP", 12, 10.0),            # older year
        (2023, "SP", None, "estadual", "MT", 12, 999.0),           # no town: without supply
    ]
    saeb = spark.createDataFrame(rows, SAEB)
    out = {r.uf: r for r in qua_saeb_proficiencia_ept(escola, saeb).collect()}
    sp = out["SP"]
    assert sp.ano == 2023
    assert (sp.mat_com_ept, sp.mat_sem_ept) == (300.0, 599.5)     # 'MT' beats 'matematica'; T2 and no town
    assert (sp.por_com_ept, sp.por_sem_ept, sp.por_diferenca) == (280.0, 250.0, 30.0)   # 'LP' beats 'portugues'
    assert sp.mat_diferenca == -299.5
    assert sp.valor == -134.8                                     # mean of the two gaps, half away from zero
    assert out["BR"].mat_com_ept == 300.0 and out["BR"].ano == 2023
