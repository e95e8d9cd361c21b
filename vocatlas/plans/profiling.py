"""Source profiling: the discovery queries a data team runs before trusting a source.

All are single aggregations (one shuffle on the grouping keys, partial
aggregation before it) or global top-k lists, planned by Spark as
``TakeOrderedAndProject``.  Column names and conditions are parameters so
the same operators profile any table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocatlas.functions import course_axis
from vocatlas.operators.filters import code_family
from vocatlas.operators.scope import global_latest


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Plain decimal text of a value; strings are kept exactly as stored."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"0+$", ""), r"\.$", "")
    return c.cast("string")


def value_counts(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Frequency of each value of ``col`` (null is a value), most frequent first."""
    dtype = df.schema[col].dataType
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(_as_text(F.col(col), dtype).alias("valor"), "n") \
        .orderBy(F.col("n").desc(), F.col("valor").asc_nulls_last())
    return out.limit(limit) if limit is not None else out


def cross_counts(df: DataFrame, cols: Sequence[str], limit: int | None = None) -> DataFrame:
    """Joint frequencies of two to four columns, nulls forming their own values."""
    if not 2 <= len(cols) <= 4:
        raise ValueError("cross_counts takes two to four columns")
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), *[F.col(c).asc_nulls_last() for c in cols])
    return out.limit(limit) if limit is not None else out


def weighted_counts(df: DataFrame, groups: Sequence[str], splits: Mapping[str, Column] | None = None,
                    weight: str = "V1028") -> DataFrame:
    """Sample size and weighted population per group, with optional named splits."""
    aggs = [F.count(F.lit(1)).alias("n_amostral"), F.sum(weight).alias("populacao")]
    for name, cond in (splits or {}).items():
        met = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(met).alias(f"n_{name}"), F.sum(F.when(met, F.col(weight))).alias(f"pop_{name}")]
    return df.groupBy(*groups).agg(*aggs)


def period_coverage(df: DataFrame, cols: Sequence[str], period: str = "ano") -> DataFrame:
    """Rows and non-null counts of each column per period, in long form."""
    per = df.groupBy(period).agg(F.count(F.lit(1)).alias("linhas"),
                                 *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    return per.select(period, "linhas", F.inline(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(f"_nn{i}").alias("nao_nulos")) for i, c in enumerate(cols)]))) \
        .select(F.col(period).alias("ano"), "coluna", "linhas", "nao_nulos")


def _numbered(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` with positions 1..k (the window runs over the k kept rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("int"))


def occupation_leaderboard(caged: DataFrame, cbo: DataFrame, include: Sequence[str] = ("3",),
                           exclude: Sequence[str] = ("33",), state: str | None = None,
                           order: str = "admissoes", k: int = 30, min_hires: int | None = None) -> DataFrame:
    """Leading occupations of the register's latest year by hires or by absolute net hiring."""
    if order not in ("admissoes", "saldo"):
        raise ValueError("order is 'admissoes' or 'saldo'")
    if min_hires is None:
        min_hires = 100 if order == "admissoes" else 0
    rows = caged.filter(F.col("cbo_2002").isNotNull() & code_family("cbo_2002", include, exclude)
                        & (F.col("ano") == global_latest(caged)))
    if state is not None:
        rows = rows.filter(F.col("sigla_uf") == state)
    per = rows.groupBy("cbo_2002").agg(F.count_if(F.col("saldo_movimentacao") > 0).alias("admissoes"),
                                       F.sum("saldo_movimentacao").alias("saldo"))
    per = per.filter(F.col("admissoes") >= min_hires)
    key = F.col("admissoes") if order == "admissoes" else F.abs(F.col("saldo"))
    top = _numbered(per, [key.desc(), F.col("cbo_2002")], k)
    return top.join(cbo, "cbo_2002", "left").select(
        "posicao", F.col("cbo_2002").alias("cbo"), "descricao", "admissoes", "saldo").orderBy("posicao")


def course_axis_profile(turma: DataFrame, k: int = 30) -> DataFrame:
    """Largest courses of the latest year with their axis, and enrolment per axis."""
    rows = turma.filter(F.col("id_curso_educacao_profissional").isNotNull()
                        & F.col("quantidade_matriculas").isNotNull())
    rows = rows.filter(F.col("ano") == rows.select(F.max("ano")).scalar()) \
        .select(F.col("id_curso_educacao_profissional").alias("curso"), "quantidade_matriculas")
    per_course = rows.groupBy("curso").agg(F.sum("quantidade_matriculas").alias("matriculas")) \
        .withColumn("eixo", course_axis("curso"))
    courses = per_course.orderBy(F.col("matriculas").desc(), F.col("curso")).limit(k).select(
        F.lit("curso").alias("nivel"), "curso", "eixo", "matriculas", F.lit(None).cast("bigint").alias("cursos"))
    axes = per_course.groupBy("eixo").agg(F.sum("matriculas").alias("matriculas"),
                                          F.count(F.lit(1)).alias("cursos")).select(
        F.lit("eixo").alias("nivel"), F.lit(None).cast("string").alias("curso"), "eixo", "matriculas", "cursos")
    return courses.unionByName(axes)


def discovery_axis() -> Column:
    """Occupation to axis as the discovery matrix defines it (first match on the code string)."""
    c = F.col("cbo_2002")
    p = F.substring(c, 1, 3)
    return (F.when(c.between("321000", "326999"), 1)
            .when(p.isin("311", "313"), 3)
            .when(((p == "351") & (c != "351605")) | ((p == "354") & (c != "354820")) | (p == "391"), 4)
            .when((p == "371") | (c == "354820"), 5)
            .when(p == "317", 6)
            .when(p.isin("312", "318"), 7)
            .when(p.isin("374", "376"), 10)
            .when(p.isin("314", "300"), 11)
            .when(p == "301", 12)
            .when(c == "351605", 13)).cast("int")


def axis_region_matrix(caged: DataFrame, municipio: DataFrame, state: str = "MG", k: int = 100,
                       accuracy: int = 10000) -> DataFrame:
    """Net hiring, hires and median wage per mesoregion and axis for one state; top ``k`` cells by hires."""
    rows = caged.filter((F.col("sigla_uf") == state) & code_family("cbo_2002", ("3",), ("33",))
                        & F.col("id_municipio").isNotNull() & (F.col("ano") == global_latest(caged)))
    rows = rows.withColumn("eixo", discovery_axis()).filter(F.col("eixo").isNotNull())
    joined = rows.join(municipio.select("id_municipio", "nome_mesorregiao"), "id_municipio")
    hire = F.col("saldo_movimentacao") == 1
    cells = joined.groupBy("nome_mesorregiao", "eixo").agg(
        F.sum("saldo_movimentacao").alias("saldo"), F.count_if(hire).alias("admissoes"),
        F.percentile_approx(F.when(hire & (F.col("salario_mensal") > 0), F.col("salario_mensal")), 0.5,
                            accuracy).alias("mediana"))
    return cells.orderBy(F.col("admissoes").desc(), F.col("nome_mesorregiao").asc_nulls_last(),
                         F.col("eixo")).limit(k)


def hierarchy_cardinality(df: DataFrame, parent: str = "sigla_uf", child: str = "id_mesorregiao") -> DataFrame:
    """Distinct non-null children and rows per parent."""
    return df.groupBy(parent).agg(F.count_distinct(child).alias("n_mesorregioes"),
                                  F.count(F.lit(1)).alias("n_municipios"))


def subpopulation_sizes(df: DataFrame, filters: Mapping[str, Column], weight: str = "V1028") -> DataFrame:
    """Sample size and weighted size of overlapping labelled subsets, in one pass over the rows."""
    aggs = []
    for i, cond in enumerate(filters.values()):
        met = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(met).alias(f"_n{i}"), F.sum(F.when(met, F.col(weight))).alias(f"_p{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("rotulo"), F.col(f"_n{i}").alias("n"), F.col(f"_p{i}").alias("populacao"))
        for i, label in enumerate(filters)])))


def youth_filters(pnad: DataFrame) -> dict[str, Column]:
    """Labelled subsets used when sizing the survey's youth population."""
    latest = F.col("ano") == global_latest(pnad)
    young = F.col("V2009").between(15, 29)
    return {
        "jovens_15_29_ultimo_ano": latest & young,
        "jovens_15_29_estudando": young & (F.col("V3002") == "1"),
        "jovens_15_29_ocupados": young & (F.col("VD4002") == "1"),
        "ocupados_com_carteira": (F.col("VD4002") == "1") & (F.col("V4029") == "1"),
        "idade_29": F.col("V2009") == 29,
    }


def profile_sources(spark: SparkSession, sources, out_path: str) -> DataFrame:
    """Run the discovery profiles over all sources and dump each one as JSON under ``out_path``.

    Returns an index ``perfil, linhas`` read back from the dumped tables.
    """
    s = sources
    profiles: dict[str, DataFrame] = {
        "pnad_vd4009": value_counts(s.pnad, "VD4009"),
        "pnad_v3003a": value_counts(s.pnad, "V3003A"),
        "caged_cbo_familia": value_counts(s.caged.select(F.substring("cbo_2002", 1, 2).alias("familia")), "familia"),
        "turma_etapa": value_counts(s.turma, "etapa_ensino"),
        "escola_rede": value_counts(s.escola, "rede"),
        "rais_grau": value_counts(s.rais, "grau_instrucao_apos_2005"),
        "pnad_estuda_ocupado": cross_counts(s.pnad, ["V3002", "VD4002", "V4029"]),
        "escola_rede_profissional": cross_counts(s.escola, ["rede", "etapa_ensino_profissional_tecnica"]),
        "pnad_pesos_ano_uf": weighted_counts(s.pnad, ["ano", "sigla_uf"], {
            "jovens": F.col("V2009").between(15, 29)}),
        "escola_cobertura": period_coverage(s.escola, ["id_municipio", "rede",
                                                       "quantidade_matricula_medio_tecnico"]),
        "caged_cobertura": period_coverage(s.caged, ["id_municipio", "cbo_2002", "salario_mensal"]),
        "caged_lider_admissoes": occupation_leaderboard(s.caged, s.cbo),
        "caged_lider_saldo": occupation_leaderboard(s.caged, s.cbo, order="saldo"),
        "turma_cursos_eixos": course_axis_profile(s.turma),
        "municipio_hierarquia": hierarchy_cardinality(s.municipio),
        "pnad_subpopulacoes": subpopulation_sizes(s.pnad, youth_filters(s.pnad)),
    }
    # Each dump is written by as many tasks as its plan has partitions; read
    # back with its own schema, an empty dump still counts (0 rows).
    for name, df in profiles.items():
        df.write.mode("overwrite").json(f"{out_path}/{name}")
    index = None
    for name, df in profiles.items():
        part = spark.read.schema(df.schema).json(f"{out_path}/{name}").agg(F.count(F.lit(1)).alias("linhas")) \
            .select(F.lit(name).alias("perfil"), "linhas")
        index = part if index is None else index.unionByName(part)
    return index
