"""Publishing, reading back and re-ranking reports; scope validation."""

import json
import os

import pytest
from pyspark.sql import functions as F

from vocatlas.catalog import CODES, NATION, STATE_CODES
from vocatlas.plans import reports as R
from vocatlas.plans.cards import CardStore


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports"))
    values, failures = R.build_state_reports(spark, os.path.join(data_dir, "sf0.01"), out,
                                             built_at="2026-01-01T00:00:00Z")
    return out, values, failures


def test_one_report_per_scope_with_all_cards(built):
    out, values, failures = built
    assert failures == {}
    folders = sorted(d for d in os.listdir(out) if d.startswith("uf="))
    assert folders == sorted(f"uf={s}" for s in (*STATE_CODES, NATION))
    parts = [f for f in os.listdir(os.path.join(out, "uf=SP")) if f.endswith(".txt")]
    with open(os.path.join(out, "uf=SP", parts[0]), encoding="utf-8") as fh:
        doc = json.loads(fh.read())
    assert doc["uf"] == "SP" and doc["uf_nome"] == "São Paulo" and doc["last_built"] == "2026-01-01T00:00:00Z"
    assert sorted(doc["indicators"]) == sorted(CODES)
    for card in doc["indicators"].values():
        assert isinstance(card["vintage"], str) and isinstance(card["caveat"], str)
    # nulls are written, not dropped
    assert "vs_meta_pne_2034" in doc["indicators"]["mer_neet_rate"]["total_estado"]


def test_nation_is_never_benchmarked(built):
    _, values, _ = built
    br = values.filter(F.col("uf") == NATION)
    assert br.filter(F.col("posicao").isNotNull() | F.col("vs_top_quartile").isNotNull()).count() == 0
    assert values.filter((F.col("uf") != NATION) & F.col("posicao").isNotNull()).count() > 0


def test_stored_values_round_trip(spark, built):
    out, values, _ = built
    docs = R.read_reports(spark, out)
    assert docs.filter(F.col("uf") == NATION).count() == 0
    stored = R.stored_cuts(docs).select("uf", "indicator", "recorte", "valor", "posicao", "vintage")
    fresh = values.filter((F.col("uf") != NATION) & F.col("payload").isNotNull()) \
        .select("uf", "indicator", "recorte", "valor", "posicao", "vintage")
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_rebuild_is_idempotent_and_writes_elsewhere(spark, built, tmp_path):
    out, _, _ = built
    with pytest.raises(ValueError):
        R.rebuild_benchmarks(spark, out, out)
    once = R.rebuild_benchmarks(spark, out, str(tmp_path / "a"))
    twice = R.rebuild_benchmarks(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    cols = ["uf", "indicator", "recorte", "valor", "posicao", "vs_top_quartile", "vs_media_nacional"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert once.filter(~F.col("ranking_aplicavel") & F.col("posicao").isNotNull()).count() == 0


def _publish(root, scope, cards, indent=None):
    """Store a small report that the test made up."""
    folder = root / f"uf={scope}"
    folder.mkdir(parents=True)
    doc = {"uf": scope, "uf_nome": scope, "vintage": {}, "last_built": "2026", "indicators": cards}
    (folder / "report.txt").write_text(json.dumps(doc, indent=indent), encoding="utf-8")


def _cards(spark, path, scope):
    return json.loads(R.read_reports(spark, str(path), [scope]).first().json)["indicators"]


def test_rebuild_keeps_every_card(spark, built, tmp_path):
    out, _, _ = built
    R.rebuild_benchmarks(spark, out, str(tmp_path / "again"))
    for row in R.read_reports(spark, str(tmp_path / "again")).collect():
        assert sorted(json.loads(row.json)["indicators"]) == sorted(CODES)


def test_rebuild_restores_growth_headline_and_suppresses_small_bases(spark, tmp_path):
    growth = {"valor": None, "matriculas_base": 2000, "crescimento_5y_pct": 50.0, "cagr_5y_pct": 8.4}
    tiny = dict(growth, valor=50.0, matriculas_base=20)
    unavailable = {"vintage": "indisponível", "caveat": "none"}
    _publish(tmp_path / "old", "SP", {"din_crescimento_matriculas_5y": {
        "vintage": "2024", "caveat": "c", "total_estado": growth, "rede_estadual": tiny}, "pne_m12a": unavailable,
        "retired_card": unavailable}, indent=2)
    _publish(tmp_path / "old", "MG", {})
    rows = {r.recorte: r.valor for r in R.rebuild_benchmarks(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect()}
    assert rows == {"total_estado": 50.0, "rede_estadual": None}
    cards = _cards(spark, tmp_path / "new", "SP")
    assert set(cards) == {"din_crescimento_matriculas_5y", "pne_m12a"} and cards["pne_m12a"] == unavailable
    card = cards["din_crescimento_matriculas_5y"]
    assert card["total_estado"]["crescimento_5y_pct"] == card["total_estado"]["valor"] == 50.0
    assert card["rede_estadual"]["crescimento_5y_pct"] is None and card["rede_estadual"]["cagr_5y_pct"] is None
    assert _cards(spark, tmp_path / "new", "MG") == {}


def test_available_cards_have_rows_for_emitted_cuts_only(built):
    _, values, _ = built
    assert values.filter((F.col("vintage") != "indisponível") & F.col("payload").isNull()).count() == 0


def test_rebuild_with_fewer_states_and_missing_values(spark, built, tmp_path):
    out, _, _ = built
    docs = R.read_reports(spark, out, ["SP", "MG", "RJ", "BA", "PE"])
    cuts = R.stored_cuts(docs).withColumn(
        "valor", F.when(F.col("indicator") == "qua_taxas_rendimento_ept", F.lit(None)).otherwise(F.col("valor")))
    ranked = R.rerank_stored(cuts)
    assert ranked.select("uf").distinct().count() == 5
    taxa = ranked.filter(F.col("indicator") == "qua_taxas_rendimento_ept").filter(F.col("valor").isNotNull())
    assert taxa.count() > 0
    assert ranked.agg(F.max("posicao")).first()[0] <= 5


@pytest.mark.parametrize("bad", ["", "X", "abc", "MG1", "M G", "MG;DROP", "../etc", "BRA", "mg", "ZZ"])
def test_scope_rejected_before_reading(spark, tmp_path, bad):
    with pytest.raises(ValueError):
        R.build_one_scope(spark, str(tmp_path / "no-such-folder"), str(tmp_path / "out"), bad)


def test_one_scope_keeps_other_reports(spark, built, data_dir, tmp_path):
    out, values, _ = built
    target = tmp_path / "pub"
    import shutil
    shutil.copytree(out, target)
    before = {d: sorted(os.listdir(target / d)) for d in os.listdir(target) if d.startswith("uf=")}
    one = R.build_one_scope(spark, os.path.join(data_dir, "sf0.01"), str(target), "MG")
    after = {d: sorted(os.listdir(target / d)) for d in os.listdir(target) if d.startswith("uf=")}
    assert set(before) == set(after)
    assert all(before[d] == after[d] for d in before if d != "uf=MG")
    mine = one.select("indicator", "recorte", "valor", "vintage")
    theirs = values.filter(F.col("uf") == "MG").select("indicator", "recorte", "valor", "vintage")
    assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0
    assert one.filter(F.col("posicao").isNotNull() | F.col("meta_pne_aplicavel")).count() == 0


def test_failing_indicator_gives_unavailable_cards(spark, data_dir, tmp_path, monkeypatch):
    def explode(_sources):
        raise RuntimeError("source unreadable")
    monkeypatch.setitem(R.SPECS, "pne_m12c", R.CardSpec(explode))
    options = {"base": os.path.join(data_dir, "sf0.001"), "cards": str(tmp_path / "cards")}
    values, failures = R.build_state_reports(spark, out_path=str(tmp_path / "o"), **options)
    assert set(failures) == {"pne_m12c"}
    rows = values.filter(F.col("indicator") == "pne_m12c").collect()
    assert rows and all(r.valor is None and r.vintage == "indisponível" for r in rows)

    # Started again, the build computes what it lacks and nothing else.
    computed = []
    monkeypatch.undo()
    monkeypatch.setattr(R, "cut_rows", lambda code, *rest, real=R.cut_rows: computed.append(code) or real(code, *rest))
    again, failures = R.build_state_reports(spark, out_path=str(tmp_path / "o"), **options)
    assert (failures, computed) == ({}, ["pne_m12c"])
    assert again.filter("indicator = 'pne_m12c' and valor is not null").count() > 0
    columns = ["uf", "indicator", "recorte", "valor", "vintage", "posicao"]
    before, after = (v.filter("indicator != 'pne_m12c'").select(columns) for v in (values, again))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_cards_of_changed_sources_are_computed_again(spark, data_dir, tmp_path):
    base = tmp_path / "raw"
    for name in ("escola", "municipio", "turma"):
        (base / f"{name}.parquet").mkdir(parents=True)
        (base / f"{name}.parquet" / "a.parquet").symlink_to(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    first = CardStore(spark, str(tmp_path / "cards"), str(base))
    table = spark.createDataFrame([("SP",)], "uf string")
    path = first.write("x", ["escola", "municipio"], table)
    assert CardStore(spark, str(tmp_path / "cards"), str(base)).find("x", ["escola", "municipio"]) == path
    assert CardStore(spark, str(tmp_path / "cards"), str(base), "only SP").find("x", ["escola", "municipio"]) is None
    (base / "municipio.parquet" / "b.parquet").symlink_to(os.path.join(data_dir, "sf0.001", "municipio.parquet"))
    assert CardStore(spark, str(tmp_path / "cards"), str(base)).find("x", ["escola", "municipio"]) is None


def test_unavailable_cards_have_the_catalog_cuts(spark):
    cuts = spark.createDataFrame([
        ("SP", "cob_eixos_cobertos", "total_estado", None, "2024", "{}"),
        ("SP", "cob_perfil_alunos", "total_estado", 1.0, "2024", "{}"),
        ("SP", "cob_perfil_alunos", "rede_estadual", 2.0, "2024", "{}")], R.CUT_SCHEMA)
    rows = {(r.uf, r.indicator, r.recorte): r.vintage for r in R.values_table(cuts, ["SP", "AC"]).collect()}
    two = {"cob_municipios_com_ept", "cob_eixos_cobertos", "cob_distribuicao_modalidade", "qua_taxas_rendimento_ept",
           "qua_ideb_escolas_ept", "qua_razao_aluno_professor_ept", "inf_conectividade_ept",
           "din_crescimento_matriculas_5y", "din_cursos_novos_ept", "pne_m12a", "pne_m12b"}
    assert {k[1:] for k in rows if k[0] == "AC"} == {(c, "total_estado") for c in CODES} | {
        (c, "rede_estadual") for c in two}
    own = {k[1:]: v for k, v in rows.items() if k[0] == "SP" and v != "indisponível"}
    assert own == {("cob_eixos_cobertos", "total_estado"): "2024", ("cob_perfil_alunos", "total_estado"): "2024",
                   ("cob_perfil_alunos", "rede_estadual"): "2024"}
    assert ("SP", "cob_eixos_cobertos", "rede_estadual") not in rows
