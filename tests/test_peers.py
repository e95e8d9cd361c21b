"""Towns grouped with their peers: groups against a plain computation, places and medians by hand."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vocatlas.plans import jobs, peers
from vocatlas.schemas import CAGED, ESCOLA


def test_groups_equal_nested_quantiles(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 30)), float(rng.integers(0, 5))) for i in range(200)] + [(200, None, None)]
    found = {r.id: (r.grupo, r.n_grupo) for r in peers.group_alike(
        spark.createDataFrame(rows, "id int, size int, rate double"), [("size", 4), ("rate", 3)]).collect()}
    inside = [r for r in rows if r[1]]
    cuts = np.quantile([r[1] for r in inside], [0.25, 0.5, 0.75])
    band = {r[0]: int((r[1] > cuts).sum()) for r in inside}
    expected = {}
    for i, _, rate in inside:
        own = np.quantile([r[2] for r in inside if band[r[0]] == band[i]], [1 / 3, 2 / 3])
        expected[i] = band[i] * 3 + int((rate > own).sum()) + 1
    sizes = Counter(expected.values())
    assert found == {r[0]: (expected.get(r[0]), sizes.get(expected.get(r[0]))) for r in rows}
    assert len(sizes) > 8


def test_towns_are_compared_within_their_group(spark):
    towns = spark.createDataFrame([(t, "SP" if t < "3" else "AC", f" Town {t}") for t in "12345"],
                                  "id_municipio string, sigla_uf string, nome string")
    schools = [{"id_municipio": t, "sigla_uf": "SP" if t < "3" else "AC", "id_escola": t, "ano": 2024, "rede": "estadual",
                "quantidade_matricula_educacao_basica": 1000, "quantidade_matricula_medio": 200,
                "quantidade_matricula_medio_tecnico": tech} for t, tech in (("1", 20), ("2", 60), ("3", 100), ("4", 60))]
    escola = spark.createDataFrame([tuple(s.get(n) for n in ESCOLA.fieldNames()) for s in schools], ESCOLA)
    found = peers.town_peer_groups(towns, escola, spark.createDataFrame([], CAGED)).filter("indicator = 'pne_m12a'")
    assert {r.id_municipio: (r.nome, r.pct_medio, r.n_grupo, r.valor, r.posicao, r.n_ranqueados, r.mediana, r.dif_mediana)
            for r in found.collect()} == {
        "1": ("Town 1", 20.0, 4, 10.0, 4, 4, 30.0, -20.0), "2": ("Town 2", 20.0, 4, 30.0, 2, 4, 30.0, 0.0),
        "3": ("Town 3", 20.0, 4, 50.0, 1, 4, 30.0, 20.0), "4": ("Town 4", 20.0, 4, 30.0, 2, 4, 30.0, 0.0),
        "5": ("Town 5", None, None, None, None, 0, None, None)}


def test_every_town_has_each_indicator_once(spark, sf001):
    found = jobs.town_peer_groups(spark, sf001).cache()
    towns = spark.read.parquet(f"{sf001}/municipio.parquet").count()
    assert found.count() == towns * len(peers.CENSUS) == found.select("id_municipio", "indicator").distinct().count()
    assert found.filter((F.col("alunos") > 0) != F.col("grupo").isNotNull()).isEmpty()
    assert found.filter("posicao = 1").count() > 0
