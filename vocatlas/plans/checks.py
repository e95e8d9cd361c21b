"""Consistency checks of published reports.

Every check returns violation rows (empty when the reports are clean), so
checks compose with ``unionByName`` and the quality gate is a plain
aggregation over them.  Inputs are the long tables read back from stored
reports: ``stored_cuts`` (one row per scope, indicator and cut with its
payload) and the card list (one row per scope and indicator; a report
without cards has one row with a null indicator, so that it is not missed).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.catalog import (
    INVERSE, NATION, NOT_RANKABLE, STATE_CODES, UNAVAILABLE, catalog_df, constant_table,
)
from vocatlas.plans.benchmarks import weights_df
from vocatlas.plans.reports import stored_cards

VIOLATION = "check string, uf string, indicator string, recorte string, detail string"


def _lit_null() -> Column:
    return F.lit(None).cast("string")


def check_states_present(reports: DataFrame, expected: Sequence[str] = STATE_CODES) -> DataFrame:
    """Each expected state without a stored report."""
    spark = reports.sparkSession
    want = constant_table(spark, [(s,) for s in expected], "uf string")
    missing = want.join(reports.select("uf").distinct(), "uf", "left_anti")
    return missing.select(F.lit("check_states_present").alias("check"), "uf", _lit_null().alias("indicator"),
                          _lit_null().alias("recorte"),
                          F.concat(F.lit("sem relatório para "), F.col("uf")).alias("detail"))


def card_vintages(reports: DataFrame) -> DataFrame:
    return stored_cards(reports).select(
        "uf", "indicator", F.try_variant_get("card", "$.vintage", "string").alias("vintage"))


def check_catalog_match(cards: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Catalog indicators missing from a state's report ('missing') and unknown ones ('extra')."""
    if catalog is None:
        catalog = catalog_df(cards.sparkSession)
    names = catalog.select("indicator")
    present = cards.select("uf", "indicator").distinct()
    wanted = catalog.agg(F.collect_set("indicator")).scalar()
    missing = present.groupBy("uf").agg(F.collect_set("indicator").alias("_has")).select(
        "uf", F.explode(F.array_except(wanted, F.col("_has"))).alias("indicator")) \
        .withColumn("kind", F.lit("missing"))
    extra = present.filter(F.col("indicator").isNotNull()) \
        .join(names, "indicator", "left_anti").select("uf", "indicator") \
        .withColumn("kind", F.lit("extra"))
    out = missing.unionByName(extra)
    return out.select(F.lit("check_catalog_match").alias("check"), "uf", "indicator", "kind",
                      F.concat_ws(" ", "uf", "kind", "indicator").alias("detail"))


def check_rank_ties(values: DataFrame, max_rank: int = 27) -> DataFrame:
    """Shared ranks whose values differ at 6 dp ('tie') and ranks outside 1..max_rank ('range')."""
    ranked = values.filter(F.col("posicao").isNotNull())
    ties = ranked.groupBy("indicator", "recorte", "posicao").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct(F.round("valor", 6)).alias("_v"),
        F.min("valor").alias("_lo"), F.max("valor").alias("_hi")
    ).filter((F.col("_n") > 1) & (F.col("_v") > 1)).select(
        "indicator", "recorte", "posicao", F.lit("tie").alias("kind"),
        F.format_string("%s %s posicao %d compartilhada por valores de %s a %s", "indicator", "recorte", "posicao",
                        F.col("_lo").cast("string"), F.col("_hi").cast("string")).alias("detail"))
    out_of_range = ranked.filter((F.col("posicao") < 1) | (F.col("posicao") > max_rank)) \
        .select("indicator", "recorte", "posicao").distinct().select(
        "indicator", "recorte", "posicao", F.lit("range").alias("kind"),
        F.format_string("%s %s posicao %d fora de 1..%d", "indicator", "recorte", "posicao",
                        F.lit(max_rank)).alias("detail"))
    out = ties.unionByName(out_of_range)
    return out.select(F.lit("check_rank_ties").alias("check"), "indicator", "recorte",
                      F.col("posicao").cast("int"), "kind", "detail")


def _where(*cols: str) -> Column:
    """Prefix naming the offending row, so that detail texts stand on their own."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in cols])


def _violations(df: DataFrame, name: str, cond: Column, detail: Column) -> DataFrame:
    text = F.concat(_where("uf", "indicator", "recorte"), F.lit(": "), detail)
    return df.filter(cond).select(F.lit(name).alias("check"), "uf", "indicator", "recorte", text.alias("detail"))


def check_rank_nullity(values: DataFrame) -> DataFrame:
    """Unranked values that still carry a quartile or mean gap."""
    cond = F.col("posicao").isNull() & (F.col("vs_top_quartile").isNotNull()
                                        | F.col("vs_media_nacional").isNotNull())
    return _violations(values, "check_rank_nullity", cond, F.lit("sem posicao mas com desvios"))


def check_unranked_clean(values: DataFrame, unranked: Sequence[str] = NOT_RANKABLE) -> DataFrame:
    """Non-rankable indicators carrying a rank or a quartile gap."""
    cond = F.col("indicator").isin(list(unranked)) & (F.col("posicao").isNotNull()
                                                      | F.col("vs_top_quartile").isNotNull())
    return _violations(values, "check_unranked_clean", cond, F.lit("indicador sem ranking com posicao"))


def check_polarity(values: DataFrame, inverse: Sequence[str] = INVERSE, tolerance: float = 0.001) -> DataFrame:
    """Rank-1 states whose value is not the best under the indicator's polarity."""
    rows = values.filter(F.col("valor").isNotNull() & F.col("posicao").isNotNull())
    inv = F.col("indicator").isin(list(inverse))
    stats = rows.groupBy("indicator", "recorte").agg(
        F.count(F.lit(1)).alias("_n"), F.max("valor").alias("_max"), F.min("valor").alias("_min"),
        F.count_if(F.col("posicao") == 1).alias("_n1"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_n1") > 0)).withColumn(
        "_best", F.when(inv, F.col("_min")).otherwise(F.col("_max")))
    firsts = rows.filter(F.col("posicao") == 1).join(stats, ["indicator", "recorte"])
    cond = F.abs(F.col("valor") - F.col("_best")) > tolerance
    return _violations(firsts, "check_polarity", cond,
                       F.format_string("posicao 1 com %s, melhor valor %s",
                                       F.col("valor").cast("string"), F.col("_best").cast("string")))


def check_weights(spark: SparkSession, weights: DataFrame | None = None,
                  expected: Sequence[str] = STATE_CODES) -> DataFrame:
    """Every state needs a positive benchmark weight."""
    weights = weights if weights is not None else weights_df(spark)
    want = constant_table(spark, [(s,) for s in expected], "uf string")
    w = weights.select(F.col(weights.columns[0]).alias("uf"), F.col(weights.columns[1]).alias("_w"))
    rows = want.join(w, "uf", "left").withColumn("indicator", _lit_null()).withColumn("recorte", _lit_null())
    return _violations(rows, "check_weights", F.coalesce(F.col("_w") <= 0, F.lit(True)),
                       F.lit("peso ausente ou não positivo"))


# Share blocks: indicator, block name, share fields, tolerance in points.
SHARE_BLOCKS: tuple[tuple[str, str, tuple[str, ...], float], ...] = (
    ("cob_distribuicao_dependencia", "rede", ("federal", "estadual", "municipal", "privada"), 0.5),
    ("cob_perfil_alunos", "sexo", ("pct_feminino", "pct_masculino", "pct_nao_declarada"), 1.0),
    ("cob_perfil_alunos", "raca_cor", ("pct_branca", "pct_preta", "pct_parda", "pct_amarela", "pct_indigena"), 1.0),
    ("cob_perfil_alunos", "faixa_etaria", ("pct_15_17", "pct_18"), 1.0),
)


def _payload_field(name: str) -> Column:
    return F.try_variant_get(F.try_parse_json(F.col("payload")), f"$.{name}", "double")


def check_shares_sum(cuts: DataFrame, blocks=SHARE_BLOCKS) -> DataFrame:
    """Share blocks of a card that do not add up to 100 within their tolerance.

    ``cuts`` has ``uf, indicator, recorte, payload``; a block with a missing
    part is skipped.
    """
    parts = []
    for indicator, block, fields, tol in blocks:
        total = None
        for f in fields:
            total = _payload_field(f) if total is None else total + _payload_field(f)
        rows = cuts.filter(F.col("indicator") == indicator).select(
            "uf", "indicator", "recorte", F.lit(block).alias("bloco"), total.alias("_sum"), F.lit(tol).alias("_tol"))
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    bad = out.filter(F.col("_sum").isNotNull() & (F.abs(F.col("_sum") - 100) > F.col("_tol")))
    return bad.select(F.lit("check_shares_sum").alias("check"), "uf", "indicator", "recorte", "bloco",
                      F.concat(_where("uf", "indicator", "recorte", "bloco"), F.lit(": "),
                               F.format_string("soma %.2f", "_sum")).alias("detail"))


# Plausible ranges of headline values, inclusive.
RANGES = {
    "pne_m12a": (0.0, 100.5),
    "mer_neet_rate": (0.0, 100.0),
    "din_crescimento_matriculas_5y": (-100.0, 500.0),
}


def check_range(values: DataFrame, ranges: dict[str, tuple[float, float]] = RANGES) -> DataFrame:
    """Headline values outside their plausible range; nulls pass."""
    lo = F.create_map(*[x for k, (a, _) in ranges.items() for x in (F.lit(k), F.lit(a))])
    hi = F.create_map(*[x for k, (_, b) in ranges.items() for x in (F.lit(k), F.lit(b))])
    rows = values.filter(F.col("indicator").isin(list(ranges))) \
        .withColumn("_lo", lo[F.col("indicator")]).withColumn("_hi", hi[F.col("indicator")])
    cond = F.col("valor").isNotNull() & ~F.col("valor").between(F.col("_lo"), F.col("_hi"))
    return _violations(rows, "check_range", cond,
                       F.format_string("valor %s fora de [%s, %s]", F.col("valor").cast("string"),
                                       F.col("_lo").cast("string"), F.col("_hi").cast("string")))


def check_vintage(cards: DataFrame, low: int = 2015, high: int = 2026) -> DataFrame:
    """Card vintages whose leading digits are not a plausible year.

    Empty, null and unavailable vintages pass; 'ND' fails.
    """
    v = F.col("vintage")
    year = F.regexp_replace(F.substring(v, 1, 4), "[^0-9]", "").try_cast("int")
    passes = v.isNull() | (v == "") | (v == UNAVAILABLE) | F.coalesce(year.between(low, high), F.lit(False))
    return cards.filter(~passes).select(F.lit("check_vintage").alias("check"), "uf", "indicator", "vintage",
                                        F.concat(_where("uf", "indicator"), F.lit(": vintage implausível "), v).alias("detail"))


def _kind(v: Column) -> Column:
    """JSON type of a variant value: OBJECT, ARRAY, STRING, number types, BOOLEAN, VOID; null if absent."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def check_report_schema(raw: DataFrame, doc_col: str = "json", name_col: str = "uf") -> DataFrame:
    """Envelope and card shape of stored JSON documents, types checked as written.

    ``raw`` has one document per row.  Rules: valid JSON object; ``uf`` a
    two-character string; ``uf_nome`` and ``last_built`` strings; ``vintage``
    an object of strings; ``indicators`` an object; each card an object
    with string ``vintage`` and ``caveat``; each cut present an object.
    """
    docs = raw.select(F.col(name_col).alias("documento"), F.try_parse_json(F.col(doc_col)).alias("doc"))

    def field(path: str) -> Column:
        return F.try_variant_get("doc", path, "variant")

    def is_type(c: Column, t: str) -> Column:
        return F.coalesce(_kind(c) == t, F.lit(False))

    vint = F.try_variant_get("doc", "$.vintage", "map<string, variant>")
    rules = [
        ("documento_objeto", is_type(F.col("doc"), "OBJECT")),
        ("uf", is_type(field("$.uf"), "STRING")
         & F.coalesce(F.length(F.try_variant_get("doc", "$.uf", "string")) == 2, F.lit(False))),
        ("uf_nome", is_type(field("$.uf_nome"), "STRING")),
        ("vintage", is_type(field("$.vintage"), "OBJECT")
         & F.coalesce(F.forall(F.map_values(vint), lambda x: _kind(x) == "STRING"), F.lit(True))),
        ("last_built", is_type(field("$.last_built"), "STRING")),
        ("indicators", is_type(field("$.indicators"), "OBJECT")),
    ]
    env = docs.select("documento", F.explode(F.array(*[
        F.struct(F.lit(name).alias("regra"), ok.alias("ok")) for name, ok in rules])).alias("_r"))
    env = env.filter(~F.col("_r.ok")).select(
        "documento", F.col("_r.regra").alias("regra"), _lit_null().alias("indicator"),
        F.concat(F.col("documento"), F.lit(": campo inválido "), F.col("_r.regra")).alias("detail"))
    cards = docs.select("documento", F.explode(F.try_variant_get("doc", "$.indicators", "map<string, variant>"))
                        .alias("indicator", "card"))
    card_rules = [
        ("card_objeto", is_type(F.col("card"), "OBJECT")),
        ("card_vintage", is_type(F.try_variant_get("card", "$.vintage", "variant"), "STRING")),
        ("card_caveat", is_type(F.try_variant_get("card", "$.caveat", "variant"), "STRING")),
    ]
    for cut in ("total_estado", "rede_estadual"):
        c = F.try_variant_get("card", f"$.{cut}", "variant")
        card_rules.append((f"recorte_{cut}", c.isNull() | is_type(c, "OBJECT")))
    per_card = cards.select("documento", "indicator", F.explode(F.array(*[
        F.struct(F.lit(name).alias("regra"), ok.alias("ok")) for name, ok in card_rules])).alias("_r"))
    per_card = per_card.filter(~F.col("_r.ok")).select(
        "documento", F.col("_r.regra").alias("regra"), "indicator",
        F.concat(_where("documento", "indicator"), F.lit(": card inválido "), F.col("_r.regra")).alias("detail"))
    out = env.unionByName(per_card)
    return out.select(F.lit("check_report_schema").alias("check"), "documento", "regra", "indicator", "detail")


def check_peer_consistency(cards: DataFrame, peer: str = "SP") -> DataFrame:
    """Indicators the peer state's report has and another state's report lacks."""
    present = cards.select("uf", "indicator").distinct()
    peer_has = present.filter(F.col("uf") == peer).agg(F.collect_set("indicator")).scalar()
    missing = present.filter(F.col("uf") != peer).groupBy("uf").agg(
        F.collect_set("indicator").alias("_has")).select(
        "uf", F.explode(F.coalesce(F.array_except(peer_has, F.col("_has")),
                                   F.array().cast("array<string>"))).alias("indicator"))
    return missing.select(F.lit("check_peer_consistency").alias("check"), "uf", "indicator",
                          F.concat(_where("uf", "indicator"), F.lit(": ausente; presente em "), F.lit(peer))
                          .alias("detail"))


def report_checks(spark: SparkSession, reports: DataFrame, cuts: DataFrame,
                  peer: str = "SP") -> dict[str, Callable[[], DataFrame]]:
    """All checks over stored reports, each as a thunk (so a broken one can be isolated).

    ``reports`` and ``cuts`` include the national report when it is stored.
    Completeness and ranking concern the states; content checks see every report.
    """
    is_state = F.col("uf") != NATION
    states, ranked = reports.filter(is_state), cuts.filter(is_state)
    cards = stored_cards(states).select("uf", "indicator")
    vint = card_vintages(reports)
    return {
        "check_states_present": lambda: check_states_present(states),
        "check_catalog_match": lambda: check_catalog_match(cards),
        "check_rank_ties": lambda: check_rank_ties(ranked),
        "check_rank_nullity": lambda: check_rank_nullity(ranked),
        "check_unranked_clean": lambda: check_unranked_clean(ranked),
        "check_polarity": lambda: check_polarity(ranked),
        "check_weights": lambda: check_weights(spark),
        "check_shares_sum": lambda: check_shares_sum(cuts),
        "check_range": lambda: check_range(cuts),
        "check_vintage": lambda: check_vintage(vint),
        "check_report_schema": lambda: check_report_schema(reports),
        "check_peer_consistency": lambda: check_peer_consistency(cards, peer),
    }


GATE_SCHEMA = "check string, n_violations bigint, examples array<string>, erro boolean, passed boolean"


def quality_gate(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]], k: int = 10) -> DataFrame:
    """One row per check: violation count, first ``k`` details, error flag and verdict.

    Each check runs as its own small job so that one that cannot run is
    reported (``erro``) without hiding the others.  Only the per-check
    summary (a count and at most ``k`` strings) reaches the driver.
    """
    rows = []
    for name, make in checks.items():
        try:
            v = make()
            n = v.count()
            examples = [r["detail"] for r in v.select("detail").orderBy("detail").limit(k).collect()]
            rows.append((name, n, examples, False, n == 0))
        except Exception as exc:  # a broken check fails the gate, it does not stop it
            rows.append((name, None, [f"{type(exc).__name__}: {exc}"[:200]], True, False))
    return constant_table(spark, rows, GATE_SCHEMA)


class GateFailed(RuntimeError):
    """Raised when publication must stop: some check has violations or errors."""


def enforce(gate: DataFrame) -> None:
    failing = gate.filter(~F.col("passed")).select("check").collect()
    if failing:
        raise GateFailed("checks failed: " + ", ".join(r["check"] for r in failing))
