"""Cross-state benchmarks over a long values table.

The values table has one row per entity, indicator and cut with a numeric
``valor``.  Every operator groups by ``(indicator, recorte)`` and takes the
entity column as a parameter, so the same code ranks states, towns or
schools.  Group statistics are computed with windows over the (small)
values table and joined back; the dimensions (catalog, weights, targets)
are fixed-size literal tables and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocatlas.catalog import INVERSE, NATION, RANKABLE, STATES, TARGETS, constant_table
from vocatlas.functions import half_up

GROUP = ("indicator", "recorte")


def weights_df(spark: SparkSession) -> DataFrame:
    """Default benchmark weights: population aged 15-29 in millions per state."""
    return constant_table(spark, [(uf, w) for uf, _, w in STATES], "uf string, peso double")


def targets_df(spark: SparkSession) -> DataFrame:
    """National target per indicator: the first of the 2036, growth and 2028 goals."""
    rows = [(code, next((t for t in (a, b, c) if t is not None), None)) for code, a, b, c in TARGETS]
    return constant_table(spark, rows, "indicator string, meta double")


def top_quartile(values: DataFrame, by: Sequence[str] = GROUP, value: str = "valor") -> DataFrame:
    """Exclusive upper quartile (the 'exclusive' method of Python's statistics.quantiles).

    With the n non-null values sorted ascending and 1-based, j = 3(n+1) div 4
    and d = 3(n+1) mod 4, P75 = (x[j](4-d) + x[j+1]d)/4, x[n] standing in for
    x[j+1] past the end.  Null under four values; polarity is ignored.
    """
    by = list(by)
    vals = values.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    w = Window.partitionBy(*by)
    ranked = vals.withColumn("_i", F.row_number().over(w.orderBy("_x"))) \
        .withColumn("_n", F.count(F.lit(1)).over(w))
    j = F.floor(F.lit(3) * (F.col("_n") + 1) / 4)
    d = (F.lit(3) * (F.col("_n") + 1)) % 4
    nxt = F.least(j + 1, F.col("_n"))
    ranked = ranked.withColumn("_lo", F.when(F.col("_i") == j, F.col("_x") * (4 - d))) \
        .withColumn("_hi", F.when(F.col("_i") == nxt, F.col("_x") * d))
    agg = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n_valores"),
                                  ((F.sum("_lo") + F.sum("_hi")) / 4).alias("_p75"))
    groups = values.select(*by).distinct()
    out = groups.join(agg, by, "left")
    n = F.coalesce(F.col("n_valores"), F.lit(0)).cast("bigint")
    return out.select(*by, n.alias("n_valores"), F.when(n >= 4, F.col("_p75")).alias("p75"))


def national_mean(values: DataFrame, weights: DataFrame | None = None, weighted: bool = True,
                  by: Sequence[str] = GROUP, entity: str = "uf", value: str = "valor") -> DataFrame:
    """Weighted mean of the entities' values; an entity without weight weighs 0.

    Falls back to the plain mean when unweighted or when the weights of the
    non-null values sum to 0.  Null when the group has no value.
    """
    by = list(by)
    v = F.col(value).cast("double")
    if weighted:
        if weights is None:
            weights = weights_df(values.sparkSession)
        rows = values.join(weights.select(F.col(weights.columns[0]).alias(entity),
                                          F.col(weights.columns[1]).alias("_w")), entity, "left")
        w = F.coalesce(F.col("_w"), F.lit(0.0))
        media = F.coalesce(F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w))), F.avg(v))
    else:
        rows = values
        media = F.avg(v)
    return rows.groupBy(*by).agg(media.alias("media"))


def _inverse(indicator: Column, inverse: Sequence[str]) -> Column:
    return indicator.isin(list(inverse))


def position_rank(values: DataFrame, inverse: Sequence[str] = INVERSE, by: Sequence[str] = GROUP,
                  value: str = "valor") -> DataFrame:
    """Competition rank (1, 1, 3), best first; lower is better for ``inverse`` indicators.

    A null value has no rank and does not push others down.
    """
    v = F.col(value).cast("double")
    key = F.when(_inverse(F.col(by[0]), inverse), v).otherwise(-v)
    w = Window.partitionBy(*by).orderBy(key.asc_nulls_last())
    return values.withColumn("posicao", F.when(v.isNotNull(), F.rank().over(w)).cast("int"))


def target_distance(values: DataFrame, targets: DataFrame | None = None,
                    value: str = "valor") -> DataFrame:
    """Unrounded distance of each value from its indicator's target, where one exists."""
    if targets is None:
        targets = targets_df(values.sparkSession)
    out = values.join(targets, "indicator", "left")
    vs = F.col(value).cast("double") - F.col("meta")
    return out.withColumn("vs_meta", vs).withColumn("meta_pne_aplicavel", vs.isNotNull())


def benchmark_summary(values: DataFrame, weights: DataFrame | None = None,
                      targets: DataFrame | None = None) -> DataFrame:
    """Upper quartile, weighted national mean and target per indicator and cut."""
    if targets is None:
        targets = targets_df(values.sparkSession)
    q = top_quartile(values)
    mean = national_mean(values, weights)
    return (q.join(mean, list(GROUP), "left").join(targets, "indicator", "left")
            .select(*GROUP, "n_valores", "p75", "media", "meta"))


BENCHMARK_COLUMNS = ["posicao", "vs_top_quartile", "vs_media_nacional", "vs_meta_pne_2034",
                     "meta_pne_aplicavel"]


def fill_benchmarks(values: DataFrame, rankable: Sequence[str] = RANKABLE,
                    inverse: Sequence[str] = INVERSE, weights: DataFrame | None = None,
                    targets: DataFrame | None = None, entity: str = "uf",
                    exclude: Sequence[str] = (NATION,)) -> DataFrame:
    """Attach rank and gaps to every rankable entity value; all other rows get nulls.

    Statistics are taken over the rankable rows of the entities (the nation
    excluded); each input row comes back once, with its other columns intact.
    """
    ranked_mask = F.col("indicator").isin(list(rankable)) & ~F.col(entity).isin(list(exclude))
    values = values.drop(*BENCHMARK_COLUMNS)
    tagged = values.withColumn("_rk", ranked_mask)
    pool = tagged.filter("_rk")
    stats = top_quartile(pool).join(national_mean(pool, weights), list(GROUP), "left")
    ranks = position_rank(pool, inverse).select(entity, *GROUP, "posicao")
    dist = target_distance(pool, targets).select(entity, *GROUP, "vs_meta")
    out = (tagged.join(ranks, [entity, *GROUP], "left").join(stats, list(GROUP), "left")
           .join(dist, [entity, *GROUP], "left"))
    v = F.col("valor").cast("double")
    rk = F.col("_rk")
    extra = set(BENCHMARK_COLUMNS) | {"_rk", "n_valores", "p75", "media", "vs_meta"}
    keep = [c for c in values.columns if c not in extra]
    return out.select(
        *keep,
        F.when(rk, F.col("posicao")).cast("int").alias("posicao"),
        F.when(rk, half_up(v - F.col("p75"), 2)).alias("vs_top_quartile"),
        F.when(rk, half_up(v - F.col("media"), 2)).alias("vs_media_nacional"),
        F.when(rk, F.col("vs_meta")).alias("vs_meta_pne_2034"),
        F.coalesce(rk & F.col("vs_meta").isNotNull(), F.lit(False)).alias("meta_pne_aplicavel"),
    )
