"""Labour-market indicators from the hiring register (CAGED) and job register (RAIS)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.catalog import scopes_df
from vocatlas.functions import course_axis, half_up, safe_percent
from vocatlas.operators.filters import code_family, crosswalk
from vocatlas.operators.scope import (
    SKETCH_VALUES, Measure, global_latest, keep_latest_periods, latest_period, mcount, mcount_if, mmax, msketch, msum, scope_rollup,
    sketch_quantiles, unmasked,
)
from vocatlas.operators.topk import top_k
from vocatlas.plans.indicators.coverage import qualifying_courses

QUARTILES = [0.25, 0.5, 0.75]

# Occupation (CBO 2002) to technology axis.  Exact six-digit codes win over
# three-digit prefixes.
AXIS_EXACT = {"351605": 13, "354820": 5, "325205": 9, "325005": 9}
AXIS_PREFIX = {
    "321": 1, "322": 1, "323": 1, "324": 1, "325": 1, "326": 1,
    "311": 3, "313": 3,
    "317": 6,
    "312": 7, "318": 7,
    "374": 10, "376": 10,
    "314": 11, "300": 11,
    "301": 12,
    "351": 4, "352": 4, "353": 4, "354": 4, "391": 4,
}
AXES = list(range(1, 14))
AXES_WITHOUT_DATA = (2, 8)


def occupation_axis(col: str = "cbo_2002") -> Column:
    return crosswalk(col, AXIS_EXACT, AXIS_PREFIX)


def technicians(caged: DataFrame, exclude_33: bool = True) -> DataFrame:
    """Movements in technician occupations (family 3, optionally without family 33)."""
    return caged.filter(code_family("cbo_2002", ("3",), ("33",) if exclude_33 else ()))


def _hire() -> Column:
    return F.col("saldo_movimentacao") == 1


def _hire_wages() -> Measure:
    """The distribution of the wages paid to the hired."""
    return msketch(F.when(_hire() & (F.col("salario_mensal") > 0), F.col("salario_mensal")))


def mer_saldo_caged_tecnicos(caged: DataFrame, first_year: int = 2020, last_year: int = 2026,
                             k: int = 3) -> DataFrame:
    """Calendar-year net hiring in technician occupations and the k codes that moved most."""
    rows = technicians(caged, exclude_33=False).filter(F.col("ano").between(first_year, last_year))
    per_code = scope_rollup(rows, ["ano", "cbo_2002"], {"saldo": msum("saldo_movimentacao")})
    # The year's total rides along as a window sum, so the per-code table is
    # read once for both the total and the top-k list.
    w = Window.partitionBy("uf", "ano")
    ranked = per_code.withColumn("_total", F.sum("saldo").over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(F.abs("saldo").desc(), F.col("cbo_2002")))).filter(F.col("_rank") <= k)
    folded = ranked.groupBy("uf", "ano").agg(
        F.first("_total").alias("valor"),
        F.sort_array(F.collect_list(F.struct("_rank", F.col("cbo_2002").alias("cbo"), "saldo"))).alias("_top"))
    return folded.select(
        "uf", "ano", "valor",
        F.transform("_top", lambda x: F.struct(x["cbo"].alias("cbo"), x["saldo"].alias("saldo"))).alias("top_3"),
        F.concat(F.col("ano").cast("string"), F.lit("-Q1")).alias("vintage"))


SCHOOLING_GROUPS = {
    "sem_em": ["1", "2", "3", "4", "5", "6"],
    "em": ["7"],
    "superior": ["8", "9", "10", "11"],
}


def _premium(a: str, b: str) -> Column:
    return F.when(F.col(b) != 0, half_up(F.lit(100.0) * (F.col(a) / F.col(b) - 1), 1))


def mer_premio_salarial_escolaridade(rais: DataFrame, first_year: int = 2019,
                                     last_year: int = 2023) -> DataFrame:
    """Median formal wage by schooling and the premiums of secondary and higher education."""
    g = F.col("grau_instrucao_apos_2005")
    group = None
    for name, codes in SCHOOLING_GROUPS.items():
        group = F.when(g.isin(codes), F.lit(name)) if group is None else group.when(g.isin(codes), F.lit(name))
    rows = (rais.filter(F.col("ano").between(first_year, last_year)
                        & (F.col("valor_remuneracao_media") > 0)
                        & (F.col("vinculo_ativo_3112") == "1"))
            .withColumn("_grupo", group).filter(F.col("_grupo").isNotNull()))
    rows = keep_latest_periods(rows)
    aggs = {
        f"med_{name}": msketch(F.when(F.col("_grupo") == name, F.col("valor_remuneracao_media")))
        for name in SCHOOLING_GROUPS
    }
    agg = latest_period(scope_rollup(rows, ["ano"], aggs), ["uf"])
    med = {n: F.coalesce(sketch_quantiles(f"med_{n}", [0.5])[0], F.lit(0.0)).alias(f"mediana_{n}") for n in SCHOOLING_GROUPS}
    out = agg.select("uf", "ano", *med.values())
    return out.select(
        "uf", "ano", "mediana_sem_em", "mediana_em", "mediana_superior",
        _premium("mediana_em", "mediana_sem_em").alias("em_vs_sem_em"),
        _premium("mediana_superior", "mediana_sem_em").alias("superior_vs_sem_em"),
        _premium("mediana_superior", "mediana_em").alias("valor"),
    )


def mer_demanda_cbo_top(caged: DataFrame, cbo: DataFrame, min_hires: int = 10, k: int = 15,
                        k_saldo: int = 10, k_salario: int = 3, min_hires_pay: int = 50) -> DataFrame:
    """Technician occupations with the largest net hiring in each scope's latest year."""
    rows = keep_latest_periods(technicians(caged))
    per_code = scope_rollup(rows, ["ano", "cbo_2002"], {
        "saldo": msum("saldo_movimentacao"),
        "admissoes": mcount_if(_hire()),
        "_q": _hire_wages(),
    })
    per_code = latest_period(per_code, ["uf"]).withColumn("_q", sketch_quantiles("_q", QUARTILES))
    kept = top_k(per_code.filter(F.col("admissoes") >= min_hires), ["uf"],
                 [F.col("saldo").desc(), F.col("cbo_2002")], k)
    # Pay ranking among the kept codes: eligible codes first, by median.
    eligible = (F.col("saldo") > 0) & (F.col("admissoes") >= min_hires_pay)
    pay_order = Window.partitionBy("uf").orderBy(eligible.desc(), F.coalesce(F.col("_q")[1], F.lit(0.0)).desc(),
                                                 F.col("cbo_2002"))
    kept = kept.withColumn("_pay", F.when(eligible, F.row_number().over(pay_order)))
    out = kept.join(cbo, "cbo_2002", "left")
    return out.select(
        "uf", "ano", F.col("posicao").cast("int"), F.col("cbo_2002").alias("cbo"), "descricao",
        "saldo", "admissoes",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        (F.col("posicao") <= k_saldo).alias("top_saldo"),
        F.coalesce(F.col("_pay") <= k_salario, F.lit(False)).alias("top_salario"),
    )


def mer_demanda_mesorregiao(caged: DataFrame, municipio: DataFrame, min_abs_saldo: int = 30,
                            k: int = 30, min_hires_pay: int = 50) -> DataFrame:
    """Net technician hiring and wage quartiles by mesoregion in each scope's latest year.

    The year is chosen before the directory join; the join itself is against
    a directory of fixed size, so Spark broadcasts it and the hot town never
    drives a shuffle of raw rows.
    """
    rows = keep_latest_periods(technicians(caged).filter(F.col("id_municipio").isNotNull()))
    towns = municipio.select("id_municipio", F.col("sigla_uf").alias("_uf_meso"),
                             "id_mesorregiao", "nome_mesorregiao")
    # Left join: towns missing from the directory still count when choosing
    # each scope's latest year; their (null) mesoregion group is dropped after.
    joined = rows.join(towns, "id_municipio", "left") \
        .withColumn("_matched", F.col("_uf_meso").isNotNull())
    per_meso = scope_rollup(joined, ["ano", "_matched", "id_mesorregiao"], {
        "saldo": msum("saldo_movimentacao"),
        "admissoes": mcount_if(_hire()),
        "_q": _hire_wages(),
        "nome_mesorregiao": unmasked(F.min("nome_mesorregiao"), F.min),
        "_states": unmasked(F.collect_set("_uf_meso"), lambda c: F.array_distinct(F.flatten(F.collect_list(c)))),
    })
    per_meso = latest_period(per_meso, ["uf"]).filter(F.col("_matched")).withColumn(
        "_q", sketch_quantiles("_q", QUARTILES))
    kept = top_k(per_meso.filter(F.abs("saldo") >= min_abs_saldo), ["uf"],
                 [F.col("saldo").desc(), F.col("id_mesorregiao")], k)
    w = Window.partitionBy("uf")
    kept = (kept.withColumn("saldo_total", F.sum("saldo").over(w))
            .withColumn("n_mesorregioes", F.count(F.lit(1)).over(w))
            .withColumn("modo_nacional",
                        F.size(F.array_distinct(F.flatten(F.collect_list("_states").over(w)))) > 1))
    pay_ok = F.col("admissoes") >= min_hires_pay
    return kept.select(
        "uf", "ano", "id_mesorregiao", "nome_mesorregiao", "saldo", "admissoes",
        *[F.when(pay_ok, F.col("_q")[i]).alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
        F.when(F.col("saldo_total") != 0, safe_percent("saldo", "saldo_total", 2)).alias("share_pct"),
        "saldo_total", "n_mesorregioes", "modo_nacional",
    )


def mer_aderencia_eixo_cbo(turma: DataFrame, caged: DataFrame, tolerance: float = 5.0,
                           year_basis: DataFrame | None = None) -> DataFrame:
    """Training supply against hiring demand for each of the 13 technology axes.

    Supply: course enrolment by axis in the scope's latest year with courses.
    Demand: technician hires by axis in the latest year of the whole register
    (``year_basis``, by default ``caged`` itself, when ``caged`` is restricted).
    """
    supply_rows = qualifying_courses(turma).withColumn(
        "eixo", course_axis("id_curso_educacao_profissional"))
    by_scope = Window.partitionBy("uf")
    supply = latest_period(scope_rollup(supply_rows, ["ano", "eixo"],
                                        {"matriculas": msum("quantidade_matriculas")}), ["uf"])
    # Totals include null and out-of-range axes; they ride along as window sums.
    supply = supply.withColumn("_tot_m", F.sum("matriculas").over(by_scope))
    basis = caged if year_basis is None else year_basis
    demand_rows = technicians(caged).filter(_hire() & (F.col("ano") == global_latest(basis))) \
        .withColumn("eixo", occupation_axis()).filter(F.col("eixo").isNotNull())
    demand = scope_rollup(demand_rows, ["eixo"], {"admissoes": mcount()})
    demand = demand.withColumn("_tot_a", F.sum("admissoes").over(by_scope))
    spine = scopes_df(turma.sparkSession).withColumn("eixo", F.explode(F.sequence(F.lit(1), F.lit(len(AXES)))))
    # A full join keeps supply rows of null or out-of-range axes long enough
    # to spread the scope totals over the spine; they are dropped afterwards.
    out = (spine.withColumn("_spine", F.lit(True))
           .join(supply.select("uf", "eixo", "matriculas", "_tot_m"), ["uf", "eixo"], "full")
           .join(demand.select("uf", "eixo", "admissoes", "_tot_a"), ["uf", "eixo"], "left")
           .withColumn("_tot_m", F.max("_tot_m").over(by_scope))
           .withColumn("_tot_a", F.max("_tot_a").over(by_scope))
           .filter(F.col("_spine")))
    mat = F.coalesce(F.col("matriculas"), F.lit(0))
    adm = F.coalesce(F.col("admissoes"), F.lit(0))
    oferta = F.when(F.col("_tot_m") > 0, safe_percent(mat, "_tot_m", 2))
    demanda = F.when(F.col("_tot_a") > 0, safe_percent(adm, "_tot_a", 2))
    out = out.select("uf", "eixo", mat.alias("matriculas"), adm.alias("admissoes"),
                     oferta.alias("oferta_pct"), demanda.alias("demanda_pct"))
    no_data = F.col("eixo").isin(list(AXES_WITHOUT_DATA)) | ((F.col("matriculas") == 0)
                                                          & (F.col("admissoes") == 0))
    gap = half_up(F.coalesce("oferta_pct", F.lit(0.0)) - F.coalesce("demanda_pct", F.lit(0.0)), 2)
    out = out.withColumn("gap_pp", F.when(~no_data, gap))
    status = (F.when(no_data, "sem_dado").when(F.col("gap_pp") > tolerance, "over_supply")
              .when(F.col("gap_pp") < -tolerance, "under_supply").otherwise("match"))
    return out.withColumn("status", status)


def supply_year(turma: DataFrame) -> DataFrame:
    """Latest year with vocational courses per scope (the vintage of the axis card)."""
    rows = qualifying_courses(turma)
    return scope_rollup(rows, [], {"ano": mmax("ano")}).select("uf", "ano")


def hiring_last_12_months(caged: DataFrame, months: int = 12) -> DataFrame:
    """Hires, net hiring and median wage per technology axis in every window of twelve months, against a year earlier.

    Movements are reduced to months first; the windows add those up and merge their wage sketches.  A
    window counts only when it lies within the register's first and last month.
    """
    month = F.col("ano") * 12 + F.col("mes") - 1
    rows = caged.withColumn("eixo", occupation_axis()).filter(F.col("eixo").isNotNull()).withColumn("_month", month)
    monthly = scope_rollup(rows, ["eixo", "_month"], {
        "admissoes": mcount_if(_hire()), "saldo": msum("saldo_movimentacao"), "_wages": _hire_wages()})
    first, last = (caged.select(f(month)).scalar() for f in (F.min, F.max))
    windows = monthly.withColumn("_end", F.explode(F.sequence(F.col("_month"), F.col("_month") + months - 1))).filter(
        (F.col("_end") <= last) & (F.col("_end") - months + 1 >= first)).groupBy("uf", "eixo", "_end").agg(
        F.sum("admissoes").alias("admissoes"), F.sum("saldo").alias("saldo"),
        F.kll_merge_agg_double("_wages", F.lit(SKETCH_VALUES)).alias("_wages"))
    year_before = Window.partitionBy("uf", "eixo").orderBy("_end").rangeBetween(-12, -12)
    before = F.coalesce(F.first("admissoes").over(year_before), F.lit(0))
    return windows.select(
        "uf", "eixo", F.floor(F.col("_end") / 12).alias("ano"), (F.col("_end") % 12 + 1).alias("mes"), "admissoes", "saldo",
        F.when(F.col("_end") - 12 - months + 1 >= first, before).alias("admissoes_antes"),
        sketch_quantiles("_wages", [0.5])[0].alias("salario_mediano"))


AXIS_NAMES = (
    "Ambiente e Saúde", "Desenvolvimento Educacional e Social", "Controle e Processos Industriais",
    "Gestão e Negócios", "Turismo, Hospitalidade e Lazer", "Informação e Comunicação", "Infraestrutura",
    "Militar", "Produção Alimentícia", "Produção Cultural e Design", "Produção Industrial",
    "Recursos Naturais", "Segurança",
)


def axis_gap_summary(turma: DataFrame, caged: DataFrame, k: int = 3) -> DataFrame:
    """Per scope: the axes by name, the largest training surpluses and shortages and the totals behind them."""
    name = F.element_at(F.array(*[F.lit(n) for n in AXIS_NAMES]), F.col("eixo"))
    rows = mer_aderencia_eixo_cbo(turma, caged).withColumn("nome", name)

    def largest(status: str, order: Column) -> Column:
        found = F.sort_array(F.collect_list(F.when(F.col("status") == status, F.struct(
            order.alias("o"), "eixo", "nome", "gap_pp"))))
        return F.transform(F.slice(found, 1, k), lambda x: F.struct(x["eixo"].alias("eixo"), x["nome"].alias("nome"),
                                                                    x["gap_pp"].alias("gap_pp")))

    def number(status: str) -> Column:
        return F.count_if(F.col("status") == status).cast("int")

    summary = rows.groupBy("uf").agg(
        F.sum("matriculas").alias("total_matriculas"), F.sum("admissoes").alias("total_admissoes"),
        F.sort_array(F.collect_list(F.struct("eixo", "nome", "status"))).alias("eixos"),
        largest("over_supply", -F.col("gap_pp")).alias("top_over_supply"),
        largest("under_supply", F.col("gap_pp")).alias("top_under_supply"),
        *[number(s).alias(f"n_{s}") for s in ("over_supply", "under_supply", "match")])
    return summary.join(supply_year(turma), "uf", "left").select(
        "uf", F.col("ano").alias("ano_oferta"), global_latest(caged).alias("ano_demanda"),
        *[c for c in summary.columns if c != "uf"])


def occupation_axis_crosswalk(caged: DataFrame, cbo: DataFrame) -> DataFrame:
    """Every hired occupation code with its technology axis and hires, to audit the mapping.

    Codes are aggregated first (one partial row per code and task), so the
    directory join and the axis lookup touch one row per distinct code.
    """
    codes = caged.filter(F.col("cbo_2002").isNotNull()).groupBy("cbo_2002").agg(
        F.count_if(_hire()).alias("admissoes"))
    return codes.join(cbo, "cbo_2002", "left").select(
        F.col("cbo_2002").alias("cbo"), "descricao", occupation_axis().alias("eixo"), "admissoes")
