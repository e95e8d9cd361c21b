"""Runnable jobs: each reads the tables under a base path and returns a DataFrame.

Every function here has the signature ``(spark, base) -> DataFrame`` where
``base`` is the folder holding ``<source>.parquet``.  They are thin: the
work lives in the indicator, benchmark, check and profiling modules, which
take DataFrames and can be reused on catalog tables as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.catalog import CODES, NATION, SCOPES, STATE_CODES
from vocatlas.operators.scope import latest_period
from vocatlas.plans import benchmarks, checks, official, outlook, peers, planning, profiling, reports, supply, towns
from vocatlas.plans.indicators import coverage, dynamics, infrastructure, market, people, quality, survey, targets
from vocatlas.schemas import PNAD_EDUCACAO
from vocatlas.sources import references, repair, scan
from vocatlas.sources.scan import Sources
from vocatlas.streaming import hiring


def _src(spark: SparkSession, base: str) -> Sources:
    return Sources(spark, base)


# Coverage.
def cob_distribuicao_dependencia(spark: SparkSession, base: str) -> DataFrame:
    return coverage.cob_distribuicao_dependencia(_src(spark, base).escola)


def cob_municipios_com_ept(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return coverage.cob_municipios_com_ept(s.escola, s.municipio)


def cob_eixos_cobertos(spark: SparkSession, base: str) -> DataFrame:
    return coverage.cob_eixos_cobertos(_src(spark, base).turma)


def cob_distribuicao_modalidade(spark: SparkSession, base: str) -> DataFrame:
    return coverage.cob_distribuicao_modalidade(_src(spark, base).turma)


def cob_perfil_alunos(spark: SparkSession, base: str) -> DataFrame:
    return coverage.cob_perfil_alunos(_src(spark, base).escola)


def cob_alcance_ponderado(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return coverage.cob_alcance_ponderado(s.escola, s.municipio)


# Quality and infrastructure.
def qua_taxas_rendimento_ept(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return quality.qua_taxas_rendimento_ept(s.escola, s.indicadores)


def qua_ideb_escolas_ept(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return quality.qua_ideb_escolas_ept(s.escola, s.ideb)


def qua_razao_aluno_professor_ept(spark: SparkSession, base: str) -> DataFrame:
    return quality.qua_razao_aluno_professor_ept(_src(spark, base).escola)


def qua_saeb_proficiencia_ept(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return quality.qua_saeb_proficiencia_ept(s.escola, s.saeb)


def qua_abandono_em_ept(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return quality.qua_abandono_em_ept(s.escola, s.indicadores)


def inf_conectividade_ept(spark: SparkSession, base: str) -> DataFrame:
    return infrastructure.inf_conectividade_ept(_src(spark, base).escola)


# Labour market.
def mer_saldo_caged_tecnicos(spark: SparkSession, base: str) -> DataFrame:
    return market.mer_saldo_caged_tecnicos(_src(spark, base).caged)


def mer_premio_salarial_escolaridade(spark: SparkSession, base: str) -> DataFrame:
    return market.mer_premio_salarial_escolaridade(_src(spark, base).rais)


def mer_neet_rate(spark: SparkSession, base: str) -> DataFrame:
    return survey.mer_neet_rate(_src(spark, base).pnad)


def _people(spark: SparkSession, base: str) -> DataFrame:
    return people.people_from_supplement(spark.read.schema(PNAD_EDUCACAO).parquet(f"{base}/pnad_educacao.parquet"))


def pne_m12f(spark: SparkSession, base: str) -> DataFrame:
    return people.pne_m12f(_people(spark, base))


def qua_ingresso_es_pnad(spark: SparkSession, base: str) -> DataFrame:
    return people.qua_ingresso_es_pnad(_people(spark, base))


def mer_renda_jovens_pnad(spark: SparkSession, base: str) -> DataFrame:
    return people.mer_renda_jovens_pnad(_people(spark, base))


def neet_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Each scope's latest NEET rate, ranked and benchmarked among the states.

    The smallest end-to-end slice of the engine: weighted survey rates for
    every state and the nation in one plan, then quartile, national-mean and
    rank (lower is better) over the state values.
    """
    latest = latest_period(survey.mer_neet_rate(_src(spark, base).pnad), ["uf"])
    values = latest.select("uf", F.lit("mer_neet_rate").alias("indicator"), F.lit("total_estado").alias("recorte"),
                           "ano", F.col("ano").cast("string").alias("vintage"), "valor")
    ranked = benchmarks.fill_benchmarks(values)
    return ranked.select("uf", "ano", "vintage", "valor", "posicao", "vs_top_quartile", "vs_media_nacional")


def mer_demanda_cbo_top(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return market.mer_demanda_cbo_top(s.caged, s.cbo)


def mer_demanda_mesorregiao(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return market.mer_demanda_mesorregiao(s.caged, s.municipio)


def mer_aderencia_eixo_cbo(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return market.mer_aderencia_eixo_cbo(s.turma, s.caged)


def mer_coorte_sintetica_pnad(spark: SparkSession, base: str) -> DataFrame:
    return survey.mer_coorte_sintetica_pnad(_src(spark, base).pnad)


def mer_desfecho_29_pnad(spark: SparkSession, base: str) -> DataFrame:
    return survey.mer_desfecho_29_pnad(_src(spark, base).pnad)


def occupation_axis_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return market.occupation_axis_crosswalk(s.caged, s.cbo)


# Dynamics and national targets.
def din_crescimento_matriculas_5y(spark: SparkSession, base: str) -> DataFrame:
    return dynamics.din_crescimento_matriculas_5y(_src(spark, base).turma)


def din_cursos_novos_ept(spark: SparkSession, base: str) -> DataFrame:
    return dynamics.din_cursos_novos_ept(_src(spark, base).turma)


def pne_m12a(spark: SparkSession, base: str) -> DataFrame:
    return targets.pne_m12a(_src(spark, base).escola)


def pne_m12b(spark: SparkSession, base: str) -> DataFrame:
    return targets.pne_m12b(_src(spark, base).escola)


def pne_m12c(spark: SparkSession, base: str) -> DataFrame:
    return targets.pne_m12c(_src(spark, base).escola)


def technical_share_by_network(spark: SparkSession, base: str) -> DataFrame:
    return targets.technical_share_by_network(_src(spark, base).escola)


# Planning, weights and source upkeep.
def axis_gap_summary(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return market.axis_gap_summary(s.turma, s.caged)


def enrolment_by_modality(spark: SparkSession, base: str) -> DataFrame:
    return supply.enrolment_by_modality(_src(spark, base).escola)


def course_survival(spark: SparkSession, base: str) -> DataFrame:
    return supply.course_survival(_src(spark, base).turma)


def hiring_last_12_months(spark: SparkSession, base: str) -> DataFrame:
    return market.hiring_last_12_months(_src(spark, base).caged)


def position_history(spark: SparkSession, base: str) -> DataFrame:
    """Positions in all ranked indicators that have a value for every year."""
    s = _src(spark, base)
    return outlook.position_history({
        "cob_municipios_com_ept": coverage.cob_municipios_com_ept(s.escola, s.municipio),
        "qua_taxas_rendimento_ept": quality.qua_taxas_rendimento_ept(s.escola, s.indicadores),
        "qua_ideb_escolas_ept": quality.qua_ideb_escolas_ept(s.escola, s.ideb),
        "qua_abandono_em_ept": quality.qua_abandono_em_ept(s.escola, s.indicadores),
        "inf_conectividade_ept": infrastructure.inf_conectividade_ept(s.escola),
        "mer_neet_rate": survey.mer_neet_rate(s.pnad),
        "pne_m12a": targets.pne_m12a(s.escola),
        "pne_m12c": targets.pne_m12c(s.escola),
    })


def target_outlook(spark: SparkSession, base: str) -> DataFrame:
    escola = _src(spark, base).escola
    return outlook.target_outlook({
        "pne_m12a": targets.pne_m12a(escola), "pne_m12b": targets.pne_m12b(escola), "pne_m12c": targets.pne_m12c(escola),
        "inf_conectividade_ept": infrastructure.inf_conectividade_ept(escola)})


def survey_rank_range(spark: SparkSession, base: str) -> DataFrame:
    return outlook.survey_rank_range(_src(spark, base).pnad)


def repair_sources(spark: SparkSession, base: str) -> DataFrame:
    return repair.repair_sources(spark, base, reports.work_folder(spark, "repaired"))


def build_town_reports(spark: SparkSession, base: str) -> DataFrame:
    return towns.build_town_reports(spark, base, reports.work_folder(spark, "town-reports"),
                                    reports.work_folder(spark, "town-values"))


def town_supply_demand(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return planning.town_supply_demand(s.municipio, s.escola, s.caged)


def town_peer_groups(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return peers.town_peer_groups(s.municipio, s.escola, s.caged)


def youth_population_weights(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the benchmark weights and store them."""
    stored = reports.work_folder(spark, "weights")
    planning.youth_population_weights(_src(spark, base).pnad).write.parquet(stored)
    return spark.read.parquet(stored)


def source_references(spark: SparkSession, base: str) -> DataFrame:
    return references.source_references(_src(spark, base), reports.work_folder(spark, "orphans"))


def hiring_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Take in the whole register as a stream, then read the monthly result."""
    path = scan.source_path(base, "caged")
    files = _src(spark, base).caged.inputFiles()
    # A stream reads folders or patterns; a register in one file is a pattern that matches it.
    arrivals = f"{path}*" if len(files) == 1 and files[0].endswith("/caged.parquet") else path
    store = reports.work_folder(spark, "hiring")
    hiring.take_in(spark, arrivals, store)
    return hiring.hiring_revisions(spark, store)


# Reports, benchmarks and re-ranking.
def state_values(spark: SparkSession, base: str, codes: Sequence[str] = CODES) -> DataFrame:
    """Values table of every scope (states and the nation), before benchmarks; only ``codes`` are computed."""
    cuts, failures = reports.build_cut_tables(spark, base, codes)
    values = reports.values_table(cuts, SCOPES, failures, codes)
    work = reports.work_folder(spark, "values")
    values.write.parquet(f"{work}/values")
    return spark.read.parquet(f"{work}/values")


def _state_rows(spark: SparkSession, base: str) -> DataFrame:
    return state_values(spark, base).filter(F.col("uf") != NATION)


def build_state_reports(spark: SparkSession, base: str) -> DataFrame:
    out = reports.work_folder(spark, "reports")
    values, _ = reports.build_state_reports(spark, base, out)
    return values.select(*reports.REPORT_COLUMNS)


def build_one_scope(spark: SparkSession, base: str, scope: str = "MG") -> DataFrame:
    return reports.build_one_scope(spark, base, reports.work_folder(spark, "scope"), scope)


def rebuild_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    stored = reports.work_folder(spark, "reports")
    reports.build_state_reports(spark, base, stored)
    return reports.rebuild_benchmarks(spark, stored, reports.work_folder(spark, "reranked"))


def top_quartile(spark: SparkSession, base: str) -> DataFrame:
    return benchmarks.top_quartile(_state_rows(spark, base))


def national_mean(spark: SparkSession, base: str) -> DataFrame:
    return benchmarks.national_mean(_state_rows(spark, base))


def position_rank(spark: SparkSession, base: str) -> DataFrame:
    rows = _state_rows(spark, base).select("uf", "indicator", "recorte", "valor")
    return benchmarks.position_rank(rows)


def target_distance(spark: SparkSession, base: str) -> DataFrame:
    rows = state_values(spark, base).select("uf", "indicator", "recorte", "valor")
    return benchmarks.target_distance(rows).select(
        "uf", "indicator", "recorte", "meta", "vs_meta", "meta_pne_aplicavel")


def benchmark_summary(spark: SparkSession, base: str) -> DataFrame:
    return benchmarks.benchmark_summary(_state_rows(spark, base))


def fill_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    rows = state_values(spark, base).select("uf", "indicator", "recorte", "valor")
    return benchmarks.fill_benchmarks(rows)


def source_vintages(spark: SparkSession, base: str) -> DataFrame:
    values = state_values(spark, base, list(reports.SOURCE_CARDS.values()))
    cards = values.select("uf", "indicator", "vintage").distinct()
    return reports.source_vintages(cards)


def purge_retired_cards(spark: SparkSession, base: str) -> DataFrame:
    rows = state_values(spark, base).select("uf", "indicator", "recorte", "valor")
    return reports.purge_retired_cards(rows)


def resuppress_growth(spark: SparkSession, base: str) -> DataFrame:
    rows = dynamics.din_crescimento_matriculas_5y(_src(spark, base).turma)
    return reports.resuppress_growth(rows.select("uf", "recorte", "matriculas_base", "valor", "cagr_5y_pct"))


def derive_headline(spark: SparkSession, base: str) -> DataFrame:
    rows = state_values(spark, base)
    return reports.derive_headline(rows).select("uf", "indicator", "recorte", "valor")


# Checks over published reports.
def published_reports(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Build and publish all reports, then read them back: (documents, cuts)."""
    path = reports.work_folder(spark, "reports")
    reports.build_state_reports(spark, base, path)
    docs = reports.read_reports(spark, path, SCOPES)
    return docs, reports.stored_cuts(docs)


def _check(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        docs, cuts = published_reports(spark, base)
        return checks.report_checks(spark, docs, cuts)[name]()
    job.__name__ = name
    job.__doc__ = f"Run {name} over freshly published reports."
    return job


check_states_present = _check("check_states_present")
check_catalog_match = _check("check_catalog_match")
check_rank_ties = _check("check_rank_ties")
check_rank_nullity = _check("check_rank_nullity")
check_unranked_clean = _check("check_unranked_clean")
check_polarity = _check("check_polarity")
check_vintage = _check("check_vintage")
check_report_schema = _check("check_report_schema")
check_peer_consistency = _check("check_peer_consistency")


def check_shares_sum(spark: SparkSession, base: str) -> DataFrame:
    """Share blocks of freshly computed cards that do not add up to 100."""
    codes = sorted({indicator for indicator, *_ in checks.SHARE_BLOCKS})
    return checks.check_shares_sum(state_values(spark, base, codes))


def check_range(spark: SparkSession, base: str) -> DataFrame:
    """Freshly computed headline values outside their plausible range."""
    return checks.check_range(state_values(spark, base, list(checks.RANGES)))


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    docs, cuts = published_reports(spark, base)
    return checks.quality_gate(spark, checks.report_checks(spark, docs, cuts))


# Source scans and profiling.
def scan_source(spark: SparkSession, base: str) -> DataFrame:
    """Every register movement of the 27 states over the full period, typed as declared."""
    return scan.scan_source(spark, base, "caged", STATE_CODES, (2015, 2026))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.value_counts(_src(spark, base).pnad, "VD4009")


def cross_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.cross_counts(_src(spark, base).pnad, ["V3002", "VD4002", "V4029"])


def weighted_counts(spark: SparkSession, base: str) -> DataFrame:
    pnad = _src(spark, base).pnad
    return profiling.weighted_counts(pnad, ["ano", "sigla_uf"], {
        "jovens": F.col("V2009").between(15, 29), "estudando": F.col("V3002") == "1"})


def period_coverage(spark: SparkSession, base: str) -> DataFrame:
    caged = _src(spark, base).caged
    return profiling.period_coverage(caged, [c for c in caged.columns if c != "ano"])


def occupation_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return profiling.occupation_leaderboard(s.caged, s.cbo)


def course_axis_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.course_axis_profile(_src(spark, base).turma)


def axis_region_matrix(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return profiling.axis_region_matrix(s.caged, s.municipio)


def hierarchy_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return profiling.hierarchy_cardinality(_src(spark, base).municipio)


def subpopulation_sizes(spark: SparkSession, base: str) -> DataFrame:
    pnad = _src(spark, base).pnad
    return profiling.subpopulation_sizes(pnad, profiling.youth_filters(pnad))


def profile_sources(spark: SparkSession, base: str) -> DataFrame:
    return profiling.profile_sources(spark, _src(spark, base), reports.work_folder(spark, "profile"))


def reconcile_official(spark: SparkSession, base: str) -> DataFrame:
    """Computed yearly values of the indicators with published figures, against those figures."""
    s = _src(spark, base)
    values = official.yearly_values({
        "qua_ideb_escolas_ept": quality.qua_ideb_escolas_ept(s.escola, s.ideb),
        "mer_neet_rate": survey.mer_neet_rate(s.pnad),
        "pne_m12a": targets.pne_m12a(s.escola),
    })
    return official.reconcile_official(values, official.official_df(spark))
