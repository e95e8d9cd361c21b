"""What changed between two stored releases; the reports are made up for the test."""

import json

import pytest

from vocatlas.plans import releases


def _store(folder, uf, cards, indent=None):
    path = folder / f"uf={uf}"
    path.mkdir(parents=True)
    (path / "report.txt").write_text(json.dumps({"uf": uf, "indicators": cards}, indent=indent), encoding="utf-8")


def _card(vintage="2024", **cuts):
    return {"vintage": vintage, "caveat": "", **{cut: {"valor": v, "posicao": p} for cut, (v, p) in cuts.items()}}


def test_changes_of_values_years_and_ranks(spark, tmp_path):
    missing = {"vintage": "indisponível", "caveat": "none"}
    _store(tmp_path / "a", "SP", {
        "pne_m12a": _card(total_estado=(10.0, 1), rede_estadual=(5.0, 2)), "mer_neet_rate": _card("2023", total_estado=(20.0, 3)),
        "pne_m12b": missing, "cob_eixos_cobertos": _card(total_estado=(None, None)), "pne_m12c": _card(total_estado=(1.0, 1))})
    _store(tmp_path / "b", "SP", {
        "pne_m12a": _card(total_estado=(12.5, 2)), "mer_neet_rate": _card("2024", total_estado=(20.0, 1)),
        "pne_m12b": missing, "cob_eixos_cobertos": _card(total_estado=(None, None)), "pne_m12c": missing}, indent=2)
    _store(tmp_path / "b", "BR", {"pne_m12a": _card(total_estado=(7.0, None))})
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in releases.release_changes(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()}
    none = "indisponível"
    assert rows == {
        ("SP", "pne_m12a", "total_estado"): (10.0, 12.5, 2.5, "2024", "2024", 1, 2, "mudou"),
        ("SP", "pne_m12a", "rede_estadual"): (5.0, None, None, "2024", None, 2, None, "perdido"),
        ("SP", "mer_neet_rate", "total_estado"): (20.0, 20.0, 0.0, "2023", "2024", 3, 1, "igual"),
        ("SP", "pne_m12b", "total_estado"): (None, None, None, none, none, None, None, "sem_dado"),
        ("SP", "pne_m12b", "rede_estadual"): (None, None, None, none, none, None, None, "sem_dado"),
        ("SP", "cob_eixos_cobertos", "total_estado"): (None, None, None, "2024", "2024", None, None, "sem_dado"),
        ("SP", "pne_m12c", "total_estado"): (1.0, None, None, "2024", none, 1, None, "perdido"),
        ("BR", "pne_m12a", "total_estado"): (None, 7.0, None, None, "2024", None, None, "novo"),
    }
    same = releases.release_changes(spark, str(tmp_path / "b"), str(tmp_path / "b"))
    assert {r.situacao for r in same.collect()} == {"igual", "sem_dado"}


def test_a_release_is_never_written_over(spark, tmp_path):
    _store(tmp_path / "2025-4", "SP", {})
    with pytest.raises(ValueError):
        releases.publish_release(spark, "/none", str(tmp_path), "2025-4")
