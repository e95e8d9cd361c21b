"""Cards, the long values table and the published JSON reports.

Build flow: each indicator's result (one row per scope, cut and possibly
year or item) becomes *cut rows* ``(uf, indicator, recorte, valor, vintage,
payload)``: the row of the card's latest year, its five-point series, or
the list of items.  Each indicator's cut rows are written inside their own
``try`` so that one failing indicator yields unavailable cards instead of a
failed job, and so that the report step reads small written tables instead
of re-running 25 plans.  A record of the written cards lets a stopped build go
on where it was.  The cut rows
against the spine of scopes and catalog cuts form the values table, which
is benchmarked and folded into one JSON document per scope.
"""

from __future__ import annotations

import datetime as _dt
import inspect
import sys
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocatlas import catalog
from vocatlas.catalog import (
    BY_CODE, CODES, INDICATORS, NATION, NATION_NAME, RANKABLE, SCOPES, STATE_CODES, STATES, TOTAL,
    UNAVAILABLE, catalog_df, constant_table, cuts_df,
)
from vocatlas.functions import clean_value, half_up, scalar
from vocatlas.operators import filters, scope, topk, windows
from vocatlas.operators.windows import with_sparkline
from vocatlas.plans.benchmarks import BENCHMARK_COLUMNS, fill_benchmarks
from vocatlas.plans.cards import CardStore
from vocatlas.plans.indicators import (
    census, coverage, dynamics, infrastructure, market, quality, survey, targets,
)
from vocatlas.plans.indicators.census import group, part
from vocatlas.session import checkpoint_dir
from vocatlas.sources.scan import Sources, validate_scope

JSON_OPTS = {"ignoreNullFields": "false"}
MAX_CAVEAT = 200


@dataclass(frozen=True)
class CardSpec:
    """How an indicator's result becomes a card.

    ``layout`` is 'rows' (one row per scope and cut, optionally per year:
    the card shows the latest year) or 'items' (many rows per scope: the card
    lists them).  ``series`` adds the last points of ``valor`` per cut.
    Instead of ``build``, indicators over the grouped school census name their
    function as ``census``: a build groups the census once for all of them.
    """
    build: Callable[[Sources], DataFrame] | None = None
    census: Callable[..., DataFrame] | None = None
    layout: str = "rows"
    series: int = 0
    series_fill: float | None = None
    vintage: Callable[[Sources], DataFrame] | str | None = None
    order: Sequence[str] = field(default_factory=tuple)
    aliases: dict[str, str] = field(default_factory=dict)

    def result(self, code: str, sources: Sources, grouped: DataFrame | None = None) -> DataFrame:
        if self.build:
            return self.build(sources)
        if grouped is None:
            return self.census(sources.escola)
        return part(grouped, code, self.census.describe())


def _aderencia_vintage(s: Sources) -> DataFrame:
    return market.supply_year(s.turma).select("uf", F.col("ano").cast("string").alias("vintage"))


SPECS: dict[str, CardSpec] = {
    "cob_distribuicao_dependencia": CardSpec(census=coverage.cob_distribuicao_dependencia),
    "cob_municipios_com_ept": CardSpec(lambda s: coverage.cob_municipios_com_ept(s.escola, s.municipio), series=5),
    "cob_eixos_cobertos": CardSpec(lambda s: coverage.cob_eixos_cobertos(s.turma)),
    "cob_distribuicao_modalidade": CardSpec(lambda s: coverage.cob_distribuicao_modalidade(s.turma)),
    "cob_perfil_alunos": CardSpec(census=coverage.cob_perfil_alunos,
                                  aliases={"total_matriculas_ept": "valor"}),
    "cob_alcance_ponderado": CardSpec(lambda s: coverage.cob_alcance_ponderado(s.escola, s.municipio)),
    "qua_taxas_rendimento_ept": CardSpec(lambda s: quality.qua_taxas_rendimento_ept(s.escola, s.indicadores), series=5),
    "qua_ideb_escolas_ept": CardSpec(lambda s: quality.qua_ideb_escolas_ept(s.escola, s.ideb), series=5),
    "qua_razao_aluno_professor_ept": CardSpec(census=quality.qua_razao_aluno_professor_ept, series=5),
    # Towns with supply and course history match across states, so these
    # two read whole tables even when a build is restricted to one state.
    "qua_saeb_proficiencia_ept": CardSpec(lambda s: quality.qua_saeb_proficiencia_ept(s.whole("escola"), s.saeb)),
    "qua_abandono_em_ept": CardSpec(lambda s: quality.qua_abandono_em_ept(s.escola, s.indicadores), series=5),
    "inf_conectividade_ept": CardSpec(census=infrastructure.inf_conectividade_ept, series=5),
    "mer_saldo_caged_tecnicos": CardSpec(lambda s: market.mer_saldo_caged_tecnicos(s.caged), series=5,
                                         vintage="column", aliases={"saldo_12m": "valor"}),
    "mer_premio_salarial_escolaridade": CardSpec(lambda s: market.mer_premio_salarial_escolaridade(s.rais),
                                                 aliases={"superior_vs_em": "valor"}),
    "mer_neet_rate": CardSpec(lambda s: survey.mer_neet_rate(s.pnad), series=5),
    "mer_demanda_cbo_top": CardSpec(lambda s: market.mer_demanda_cbo_top(s.caged, s.cbo), layout="items",
                                    order=("posicao",)),
    "mer_demanda_mesorregiao": CardSpec(lambda s: market.mer_demanda_mesorregiao(s.caged, s.municipio),
                                        layout="items", order=("saldo_desc", "id_mesorregiao")),
    "mer_aderencia_eixo_cbo": CardSpec(lambda s: market.mer_aderencia_eixo_cbo(s.turma, s.caged,
                                                                               year_basis=s.whole("caged")),
                                       layout="items", order=("eixo",), vintage=_aderencia_vintage),
    "mer_coorte_sintetica_pnad": CardSpec(lambda s: survey.mer_coorte_sintetica_pnad(s.pnad), layout="items",
                                          order=("idade", "sexo")),
    "mer_desfecho_29_pnad": CardSpec(lambda s: survey.mer_desfecho_29_pnad(s.pnad), layout="items",
                                     order=("grupo",)),
    "din_crescimento_matriculas_5y": CardSpec(lambda s: dynamics.din_crescimento_matriculas_5y(s.turma),
                                              vintage="2024", aliases={"crescimento_5y_pct": "valor"}),
    "din_cursos_novos_ept": CardSpec(lambda s: dynamics.din_cursos_novos_ept(s.whole("turma")), vintage="2024",
                                     aliases={"saldo_liquido_2y": "valor"}),
    "pne_m12a": CardSpec(census=targets.pne_m12a, series=5, series_fill=0.0),
    "pne_m12b": CardSpec(census=targets.pne_m12b, series=10),
    "pne_m12c": CardSpec(census=targets.pne_m12c, series=5),
}

CAVEATS = {
    "ok": "Dados da fonte; defasagem típica de {lag} meses.",
    "empty": "Sem dados para este escopo no período.",
}


def _payload(df: DataFrame, exclude: Sequence[str]) -> Column:
    cols = [c for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTS)


def cut_rows(code: str, result: DataFrame, sources: Sources) -> DataFrame:
    """Turn one indicator's result into cut rows of its card.

    Returns ``uf, indicator, recorte, valor, vintage, payload`` where
    ``payload`` is the JSON object of the cut (all its fields, series
    included).  Scopes absent from the result have no rows.
    """
    spec = SPECS[code]
    df = result if "recorte" in result.columns else result.withColumn("recorte", F.lit(TOTAL))
    for name, source in spec.aliases.items():
        df = df.withColumn(name, F.col(source))
    if "valor" not in df.columns and spec.layout == "rows":
        df = df.withColumn("valor", F.lit(None).cast("double"))
    has_year = "ano" in df.columns
    if has_year:
        # Each scope's latest year as a window over the indicator's small,
        # aggregated result, not a join of the result with its own summary:
        # such a self-join computes the indicator, and scans its sources, twice.
        df = df.withColumn("_card_year", F.max("ano").over(Window.partitionBy("uf")))
    if spec.layout == "items":
        if has_year:
            df = df.filter(F.col("ano") == F.col("_card_year")).drop("_card_year")
        order = [F.col("saldo") * -1 if o == "saldo_desc" else F.col(o) for o in spec.order]
        item_cols = [c for c in df.columns if c not in ("uf", "recorte")]
        items = df.groupBy("uf", "recorte").agg(
            F.sort_array(F.collect_list(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                                                 F.struct(*item_cols).alias("item")))).alias("_items"),
            (F.max("ano").cast("string") if has_year else F.lit(None).cast("string")).alias("_year"))
        cards = items.select(
            "uf", "recorte", F.lit(None).cast("double").alias("valor"), "_year",
            F.to_json(F.struct(F.lit(None).cast("double").alias("valor"),
                               F.transform("_items", lambda x: x["item"]).alias("itens")), JSON_OPTS)
            .alias("payload"))
    else:
        if spec.series and has_year:
            df = with_sparkline(df, ["uf", "recorte"], "valor", n=spec.series, fill_null=spec.series_fill)
        if has_year:
            current = df.filter(F.col("ano") == F.col("_card_year")).drop("_card_year")
        else:
            current = df
        year = F.col("ano").cast("string") if has_year else F.lit(None).cast("string")
        cards = current.select("uf", "recorte", clean_value(F.col("valor").cast("double")).alias("valor"),
                               year.alias("_year"),
                               _payload(current, ["uf", "recorte"]).alias("payload"),
                               *(["vintage"] if spec.vintage == "column" else []))
    if spec.vintage == "column":
        vintage = F.col("vintage")
    elif isinstance(spec.vintage, str):
        vintage = F.lit(spec.vintage)
    elif spec.vintage is not None:
        cards = cards.join(spec.vintage(sources).withColumnRenamed("vintage", "_v"), "uf", "left")
        vintage = F.coalesce(F.col("_v"), F.lit("ND"))
    else:
        vintage = F.col("_year")
    return cards.select("uf", F.lit(code).alias("indicator"), "recorte", "valor",
                        vintage.alias("vintage"), "payload")


CUT_SCHEMA = "uf string, indicator string, recorte string, valor double, vintage string, payload string"


@cache
def code_state() -> str:
    """A fingerprint of the code that makes cards: cards made by other code don't count as finished."""
    modules = [sys.modules[__name__], coverage, census, dynamics, infrastructure, market, quality, survey, targets,
               catalog, scalar, filters, scope, topk, windows]
    return sha256("".join(map(inspect.getsource, modules)).encode()).hexdigest()


def grouped_census(store: CardStore, sources: Sources) -> DataFrame | None:
    """The school census grouped once for all indicators that share it.

    None if that fails: then each of them tries on its own, so that one
    failing indicator doesn't take the others with it.
    """
    try:
        table = group(sources.escola, {code: spec.census.describe() for code, spec in SPECS.items() if spec.census})
        name = f"census-{sha256(' '.join(table.columns).encode()).hexdigest()[:12]}"
        path = store.find(name, ["escola"]) or store.write(name, ["escola"], table)
        return store.spark.read.schema(table.schema).parquet(path)
    except Exception:
        return None


def build_cut_tables(spark: SparkSession, base: str, codes: Sequence[str] = CODES, parallelism: int = 4,
                     states: Sequence[str] | None = None, only: Mapping[str, str] | None = None,
                     cards: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Compute and write every indicator's cut rows; return them and the failures.

    Each indicator runs as its own Spark job; an exception marks it failed
    (message cut to 200 characters) and its cards become unavailable.
    Finished cards stay under ``cards``, by default a folder that all builds
    share: a build that is started again, or finds a source unchanged, computes
    only what is missing.  With ``states`` the sources are restricted to those
    states at the scan, with ``only`` to rows that meet a condition.
    """
    sources = Sources(spark, base, states, only)
    store = CardStore(spark, cards or f"{checkpoint_dir(spark).rstrip('/')}/vocatlas-cards", base,
                      f"{code_state()} {sources.view}")
    paths = {code: path for code in codes if (path := store.find(code, BY_CODE[code].sources))}
    missing = [code for code in codes if code not in paths]
    grouped = grouped_census(store, sources) if any(SPECS[code].census for code in missing) else None

    def run(code: str) -> tuple[str | None, str]:
        try:
            rows = cut_rows(code, SPECS[code].result(code, sources, grouped), sources)
            return store.write(code, BY_CODE[code].sources, rows), ""
        except Exception as exc:  # isolate failures per indicator
            return None, f"{type(exc).__name__}: {exc}"[:MAX_CAVEAT]

    # Independent small jobs: submitting them from a few threads lets the
    # scheduler overlap their stages instead of idling between them.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        outcomes = dict(zip(missing, pool.map(run, missing)))
    paths |= {code: path for code, (path, _) in outcomes.items() if path}
    failures = {code: error for code, (path, error) in outcomes.items() if not path}
    table = (spark.read.schema(CUT_SCHEMA).parquet(*paths.values()) if paths
             else spark.createDataFrame([], CUT_SCHEMA))
    return table, failures


def spine(spark: SparkSession, scopes: Sequence[str], codes: Sequence[str] = CODES) -> DataFrame:
    rows = [(uf, code, cut) for uf in scopes for code in codes for cut in BY_CODE[code].cuts]
    return constant_table(spark, rows, "uf string, indicator string, recorte string")


def values_table(cuts: DataFrame, scopes: Sequence[str], failures: dict[str, str] | None = None,
                 codes: Sequence[str] = CODES) -> DataFrame:
    """One row per scope, indicator and emitted cut: ``valor``, ``vintage``, ``payload``, ``caveat``.

    An available card has the cuts that its indicator emitted, whatever the
    catalog declares.  A card without any is unavailable: it has one row per
    catalog cut with a null value, vintage 'indisponível' and a caveat (the
    error text when the indicator failed).
    """
    spark = cuts.sparkSession
    lag = F.create_map(*[x for i in INDICATORS for x in (F.lit(i.code), F.lit(i.lag_months))])
    emitted = (cuts.filter(F.col("uf").isin(list(scopes)) & F.col("indicator").isin(list(codes)))
               .withColumn("vintage", F.max("vintage").over(Window.partitionBy("uf", "indicator")))
               .filter(F.col("vintage").isNotNull())
               .withColumn("caveat", F.replace(F.lit(CAVEATS["ok"]), F.lit("{lag}"),
                                               lag[F.col("indicator")].cast("string"))))
    failed = constant_table(spark, list((failures or {}).items()) or [("", "")], "indicator string, _error string")
    missing = (spine(spark, scopes, codes).join(emitted, ["uf", "indicator"], "left_anti")
               .join(failed, "indicator", "left")
               .withColumn("vintage", F.lit(UNAVAILABLE))
               .withColumn("caveat", F.coalesce("_error", F.lit(CAVEATS["empty"]))).drop("_error"))
    rows = emitted.unionByName(missing, allowMissingColumns=True)
    return rows.select("uf", "indicator", "recorte", "valor", "vintage", "payload",
                       F.substring("caveat", 1, MAX_CAVEAT).alias("caveat"))


SOURCE_CARDS = {
    "censo_escolar": "cob_municipios_com_ept",
    "rais": "mer_premio_salarial_escolaridade",
    "caged": "mer_saldo_caged_tecnicos",
    "pnad": "mer_neet_rate",
    "ideb": "qua_ideb_escolas_ept",
}


def source_vintages(cards: DataFrame) -> DataFrame:
    """Data year of each source in a scope's report, from the card that uses it.

    ``cards`` has ``uf, indicator, vintage``; absent or unavailable cards give null.
    """
    ok = F.col("vintage").isNotNull() & (F.col("vintage") != UNAVAILABLE)
    return cards.groupBy("uf").agg(*[
        F.max(F.when((F.col("indicator") == code) & ok, F.col("vintage"))).alias(src)
        for src, code in SOURCE_CARDS.items()])


def _variant(c: Column) -> Column:
    return c.cast("variant")


def cut_object(payload: Column, fields: dict[str, Column]) -> Column:
    """The cut's JSON object: its payload with the given fields set (replacing stored ones)."""
    stored = F.map_filter(F.parse_json(payload).cast("map<string, variant>"),
                          lambda k, _: ~k.isin(list(fields)))
    extra = F.create_map(*[x for k, c in fields.items() for x in (F.lit(k), _variant(c))])
    return F.to_variant_object(F.map_concat(stored, extra))


def assemble_reports(values: DataFrame, built_at: str, envelope: DataFrame | None = None) -> DataFrame:
    """Fold the values table into one JSON document per scope: ``uf, json``.

    ``values`` carries ``uf, indicator, recorte, valor, vintage, caveat,
    payload`` and the benchmark columns.  A cut appears in its card only
    when it has a payload; unavailable cards keep just vintage and caveat.
    ``envelope`` may supply stored ``uf, uf_nome, vintage_fontes, last_built``
    to carry over; otherwise they are derived.
    """
    spark = values.sparkSession
    bench = {c: F.col(c) for c in ["valor", *BENCHMARK_COLUMNS] if c in values.columns}
    if "ranking_aplicavel" in values.columns:
        bench["ranking_aplicavel"] = F.col("ranking_aplicavel")
    cuts = values.withColumn("_cut", F.when(F.col("payload").isNotNull(), cut_object(F.col("payload"), bench)))
    cards = cuts.groupBy("uf", "indicator").agg(
        F.first("vintage").alias("vintage"), F.first("caveat").alias("caveat"),
        F.map_from_entries(F.collect_list(F.when(F.col("_cut").isNotNull(),
                                                 F.struct("recorte", "_cut")))).alias("_cuts"))
    card = F.to_variant_object(F.map_concat(
        F.create_map(F.lit("vintage"), _variant(F.col("vintage")),
                     F.lit("caveat"), _variant(F.col("caveat"))),
        F.col("_cuts")))
    per_scope = cards.groupBy("uf").agg(
        F.map_from_entries(F.collect_list(F.struct("indicator", card.alias("c")))).alias("indicators"))
    if envelope is None:
        names = constant_table(spark, [(uf, name) for uf, name, _ in STATES] + [(NATION, NATION_NAME)],
                               "uf string, uf_nome string")
        vint = source_vintages(values.select("uf", "indicator", "vintage").distinct())
        envelope = names.join(vint, "uf").select(
            "uf", "uf_nome",
            F.map_filter(F.create_map(*[x for src in SOURCE_CARDS for x in (F.lit(src), F.col(src))]),
                         lambda _, v: v.isNotNull()).alias("vintage_fontes"),
            F.lit(built_at).alias("last_built"))
    # A stored report left without any card is still a report.
    no_cards = F.from_json(F.lit("{}"), "map<string, variant>")
    doc = envelope.join(per_scope, "uf", "left").select(
        "uf", F.to_json(F.struct(
            F.col("uf"), F.col("uf_nome"), F.col("vintage_fontes").alias("vintage"),
            F.col("last_built"), F.coalesce("indicators", no_cards).alias("indicators")), JSON_OPTS).alias("json"))
    return doc


def write_reports(reports: DataFrame, path: str) -> None:
    """One UTF-8 JSON document per scope under ``path/uf=<scope>/``.

    Only the scopes present in ``reports`` are replaced (dynamic partition
    overwrite); other scopes already published stay in place.
    """
    (reports.repartition("uf").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("uf").text(path))


def read_reports(spark: SparkSession, path: str, scopes: Sequence[str] = STATE_CODES) -> DataFrame:
    """Stored reports as ``uf, json, doc`` (``doc`` parsed as a variant).

    Each file is one document, indented or not.  Absent scopes are skipped,
    and the national report is loaded only when asked for: the filter prunes
    the partition folders.
    """
    raw = spark.read.option("basePath", path).text(path, wholetext=True)
    return (raw.filter(F.col("uf").isin(list(scopes)))
            .select(F.col("uf").cast("string"), F.col("value").alias("json"),
                    F.try_parse_json("value").alias("doc")))


STORED_BENCHMARKS = [("posicao", "int"), ("vs_top_quartile", "double"), ("vs_media_nacional", "double"),
                     ("vs_meta_pne_2034", "double"), ("meta_pne_aplicavel", "boolean")]


def stored_cards(reports: DataFrame) -> DataFrame:
    """``uf, indicator, card`` per stored card; a report without cards has one row with nulls."""
    return reports.select("uf", F.explode_outer(F.try_variant_get("doc", "$.indicators", "map<string, variant>"))
                          .alias("indicator", "card"))


def _label(name: str) -> Column:
    return F.try_variant_get("card", f"$.{name}", "string").alias(name)


def stored_rows(reports: DataFrame) -> DataFrame:
    """Every value of stored reports: the cuts of available cards, and for the others the catalog's cuts without value."""
    cuts = stored_cuts(reports)
    without = stored_cards(reports).select("uf", "indicator", _label("vintage")).join(
        cuts.select("uf", "indicator"), ["uf", "indicator"], "left_anti")
    columns = ["uf", "indicator", "recorte", "valor", "vintage", "posicao"]
    return cuts.select(columns).unionByName(
        without.join(cuts_df(reports.sparkSession), "indicator"), allowMissingColumns=True)


def stored_cuts(reports: DataFrame) -> DataFrame:
    """Explode stored documents into cut rows with their stored benchmark fields.

    Columns: ``uf, indicator, recorte, valor, vintage, caveat, payload`` and
    the benchmark columns as written in each cut.
    """
    cuts = stored_cards(reports).select(
        "uf", "indicator", _label("vintage"), _label("caveat"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("recorte"),
                                     F.try_variant_get("card", f"$.{c}", "variant").alias("cut"))
                            for c in (TOTAL, "rede_estadual")])).alias("_c"))
    cuts = cuts.filter(F.col("_c.cut").isNotNull())
    return cuts.select("uf", "indicator", F.col("_c.recorte").alias("recorte"),
                       F.try_variant_get("_c.cut", "$.valor", "double").alias("valor"),
                       "vintage", "caveat", F.to_json(F.col("_c.cut")).alias("payload"),
                       *[F.try_variant_get("_c.cut", f"$.{c}", t).alias(c) for c, t in STORED_BENCHMARKS])


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/vocatlas-{name}-{uuid.uuid4().hex[:12]}"


def build_state_reports(spark: SparkSession, base: str, out_path: str, scopes: Sequence[str] | None = None,
                        benchmark: bool = True, built_at: str | None = None,
                        only: Mapping[str, str] | None = None, cards: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Quarterly build: all indicators for the scopes, benchmarked, published as JSON.

    Returns the values table (one row per scope, indicator and cut with its
    benchmark columns) and the failed indicators.  States are benchmarked
    only when all 27 are built; the nation never is.  ``only`` and ``cards``
    are those of ``build_cut_tables``.
    """
    scopes = list(scopes) if scopes is not None else list(SCOPES)
    for s in scopes:
        validate_scope(s)
    built_at = built_at or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # A single state needs only its own rows; the nation needs them all.
    only_states = scopes if NATION not in scopes and len(scopes) == 1 else None
    cuts, failures = build_cut_tables(spark, base, states=only_states, only=only, cards=cards)
    # Ranking reads the values several times; from a small written table that plans and runs quickly.
    work = work_folder(spark, "build")
    values = values_table(cuts, scopes, failures)
    values.write.parquet(f"{work}/values")
    values = spark.read.schema(values.schema).parquet(f"{work}/values")
    if benchmark and set(STATE_CODES) <= set(scopes):
        values = fill_benchmarks(values)
    else:
        values = values.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                      zip(BENCHMARK_COLUMNS[:-1], ["int", "double", "double", "double"])],
                               F.lit(False).alias("meta_pne_aplicavel"))
    values.write.parquet(f"{work}/ranked")
    values = spark.read.schema(values.schema).parquet(f"{work}/ranked")
    write_reports(assemble_reports(values, built_at), out_path)
    return values, failures


REPORT_COLUMNS = ["uf", "indicator", "recorte", "valor", "vintage", *BENCHMARK_COLUMNS]


def build_one_scope(spark: SparkSession, base: str, out_path: str, scope: str,
                    built_at: str | None = None) -> DataFrame:
    """Build and publish the report of one state or the nation, without benchmarks.

    The scope code is validated before any data is read; other published
    reports under ``out_path`` are left in place.
    """
    validate_scope(scope)
    values, _ = build_state_reports(spark, base, out_path, [scope], benchmark=False, built_at=built_at)
    return values.select(*REPORT_COLUMNS)


# Re-ranking of stored reports.

def purge_retired_cards(rows: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Keep only rows whose indicator is in the catalog (exact names)."""
    if catalog is None:
        catalog = catalog_df(rows.sparkSession)
    return rows.join(catalog.select("indicator"), "indicator", "left_semi").select(*rows.columns)


GROWTH = "din_crescimento_matriculas_5y"


def resuppress_growth(rows: DataFrame, min_base: int = 1000) -> DataFrame:
    """Re-apply the small-base rule: base under ``min_base`` (or null) voids both growth figures."""
    small = F.coalesce(F.col("matriculas_base") < min_base, F.lit(True))
    return rows.select(
        *[c for c in rows.columns if c not in ("valor", "cagr_5y_pct", "base_insuficiente")],
        F.when(~small, F.col("valor")).alias("valor"),
        F.when(~small, F.col("cagr_5y_pct")).alias("cagr_5y_pct"),
        small.alias("base_insuficiente"))


def _field(path: str, dtype: str = "double") -> Column:
    return F.try_variant_get(F.try_parse_json(F.col("payload")), f"$.{path}", dtype)


def headline_fallback() -> Column:
    """Headline taken from a card's payload when its stored value is missing."""
    ind = F.col("indicator")
    d_mat, d_por = _field("mat_diferenca"), _field("por_diferenca")
    saeb = F.when(d_mat.isNotNull() & d_por.isNotNull(), half_up((d_mat + d_por) / 2, 2)) \
        .otherwise(half_up(F.coalesce(d_mat, d_por), 2))
    base_ok = F.coalesce(_field("matriculas_base", "bigint") >= 1000, F.lit(False))
    return (F.when(ind == "mer_saldo_caged_tecnicos", _field("saldo_12m"))
            .when(ind == "mer_premio_salarial_escolaridade", _field("superior_vs_em"))
            .when(ind == GROWTH, F.when(base_ok, _field("crescimento_5y_pct")))
            .when(ind == "din_cursos_novos_ept", _field("novos") - _field("fechados"))
            .when(ind == "cob_perfil_alunos", _field("total_matriculas_ept"))
            .when(ind == "qua_saeb_proficiencia_ept", saeb)
            .when(ind == "qua_abandono_em_ept", _field("com_ept_pct")))


def derive_headline(rows: DataFrame) -> DataFrame:
    """Fill a missing ``valor`` from the payload; dropout-rate cards always take ``abandono``."""
    valor = (F.when(F.col("indicator") == "qua_taxas_rendimento_ept", _field("abandono"))
             .otherwise(F.coalesce(F.col("valor"), headline_fallback())))
    return rows.withColumn("valor", valor)


def rerank_stored(cuts: DataFrame) -> DataFrame:
    """Purge, re-suppress, derive headlines and recompute benchmarks over stored cuts."""
    rows = purge_retired_cards(cuts)
    growth = rows.filter(F.col("indicator") == GROWTH).withColumn(
        "matriculas_base", _field("matriculas_base", "bigint")).withColumn(
        "cagr_5y_pct", _field("cagr_5y_pct"))
    growth = resuppress_growth(growth)
    # The stored growth survives a missing headline, which is derived from it.
    growth_payload = F.to_json(cut_object(F.col("payload"), {
        "crescimento_5y_pct": F.when(~F.col("base_insuficiente"), _field("crescimento_5y_pct")),
        "cagr_5y_pct": F.col("cagr_5y_pct"), "base_insuficiente": F.col("base_insuficiente")}))
    growth = growth.withColumn("payload", growth_payload).drop("matriculas_base", "cagr_5y_pct",
                                                                "base_insuficiente")
    rows = rows.filter(F.col("indicator") != GROWTH).unionByName(growth)
    rows = derive_headline(rows)
    ranked = fill_benchmarks(rows)
    return ranked.withColumn("ranking_aplicavel", F.col("indicator").isin(list(RANKABLE)))


def rebuild_benchmarks(spark: SparkSession, stored_path: str, out_path: str) -> DataFrame:
    """Re-rank stored state reports without reading the sources and publish them elsewhere.

    ``out_path`` must differ from ``stored_path``: a lazy plan must never
    overwrite its own input.
    """
    if out_path.rstrip("/") == stored_path.rstrip("/"):
        raise ValueError("re-ranked reports must go to a new location")
    reports = read_reports(spark, stored_path)
    cuts = stored_cuts(reports)
    ranked = rerank_stored(cuts)
    # Unavailable cards have no cut to rank; they are published as they were.
    without_cuts = purge_retired_cards(
        stored_cards(reports).join(cuts.select("uf", "indicator"), ["uf", "indicator"], "left_anti")
        .select("uf", "indicator", _label("vintage"), _label("caveat")))
    envelope = reports.select(
        "uf", F.try_variant_get("doc", "$.uf_nome", "string").alias("uf_nome"),
        F.try_variant_get("doc", "$.vintage", "variant").alias("vintage_fontes"),
        F.try_variant_get("doc", "$.last_built", "string").alias("last_built"))
    work = work_folder(spark, "rerank")
    ranked.write.mode("overwrite").parquet(f"{work}/values")
    ranked = spark.read.parquet(f"{work}/values")
    cards = ranked.unionByName(without_cuts, allowMissingColumns=True)
    write_reports(assemble_reports(cards, "", envelope), out_path)
    return ranked.select("uf", "indicator", "recorte", "valor", *BENCHMARK_COLUMNS, "ranking_aplicavel")
