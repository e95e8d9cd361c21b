"""Time-series operators over small, already aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, by: Sequence[str], period: str = "ano") -> DataFrame:
    """The row of the largest period per group, even if its values are null."""
    return (df.withColumn("_rn", F.row_number().over(
                Window.partitionBy(*by).orderBy(F.col(period).desc())))
              .filter("_rn = 1").drop("_rn"))


def sparkline(df: DataFrame, by: Sequence[str], value: str, period: str = "ano",
              n: int = 5, fill_null: float | None = None) -> DataFrame:
    """The last ``n`` non-null points per group, ascending: (by, valor_5y, anos_5y).

    With ``fill_null`` nulls are replaced instead of skipped.
    """
    v = F.col(value) if fill_null is None else F.coalesce(F.col(value), F.lit(fill_null))
    pts = df.select(*by, F.col(period).alias("_p"), v.cast("double").alias("_v"))
    pts = pts.filter(F.col("_v").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col("_p").desc())
    pts = pts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    series = pts.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_p", "_v"))).alias("_s"))
    return series.select(*by, F.transform("_s", lambda x: x["_v"]).alias("valor_5y"),
                         F.transform("_s", lambda x: x["_p"]).alias("anos_5y"))


def with_sparkline(df: DataFrame, by: Sequence[str], value: str, period: str = "ano",
                   n: int = 5, fill_null: float | None = None) -> DataFrame:
    """``df`` with its group's last ``n`` non-null points on every row: valor_5y, anos_5y.

    The same series as ``sparkline``, built by a window over the group
    instead of a grouped table joined back, so ``df`` is computed once.
    Groups without a point get nulls.  Each group holds one row per period.
    """
    v = F.col(value) if fill_null is None else F.coalesce(F.col(value), F.lit(fill_null))
    point = F.when(v.isNotNull(), F.struct(F.col(period).alias("_p"), v.cast("double").alias("_v")))
    pts = F.sort_array(F.collect_list(point).over(Window.partitionBy(*by)))
    size = F.size(pts)
    last = F.slice(pts, F.greatest(size - n + 1, F.lit(1)), F.least(size, F.lit(n)))
    return df.select("*", F.when(size > 0, F.transform(last, lambda x: x["_v"])).alias("valor_5y"),
                     F.when(size > 0, F.transform(last, lambda x: x["_p"])).alias("anos_5y"))


def lag_change(df: DataFrame, by: Sequence[str], value: str, period: str = "ano",
               rows: int = 2) -> Column:
    """value minus the value ``rows`` rows earlier in period order, whatever its period."""
    w = Window.partitionBy(*by).orderBy(period)
    return F.col(value) - F.lag(value, rows).over(w)


def share_of_total(by: Sequence[str], value: str) -> Column:
    """Row value as % of the signed group total; null when that total is 0."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return F.lit(100.0) * F.try_divide(F.col(value).cast("double"), total.cast("double"))


def period_growth(base: Column, end: Column, years: int, min_base: float) -> tuple[Column, Column, Column]:
    """(% growth, CAGR %, insufficient-base flag); growth and CAGR null on a small base."""
    insufficient = base.isNull() | (base < min_base)
    r = end.cast("double") / base.cast("double")
    # The difference is scaled before the division, so that a true tie such as -48.125 stays one.
    growth = F.when(~insufficient, F.lit(100.0) * (end - base).cast("double") / base.cast("double"))
    cagr = F.when(~insufficient, F.lit(100.0) * (F.pow(r, 1.0 / years) - 1))
    return growth, cagr, insufficient


def linear_projection(df: DataFrame, by: Sequence[str], value: str, horizon: int,
                      period: str = "ano", where: Column | None = None) -> tuple[Column, Column, Column]:
    """Straight line from the first positive point through the last point, per group.

    Returns window columns ``(base, end, projection)`` to add to ``df``:
    ``base`` and ``end`` are structs ``(p, v)`` of period and value, and the
    projection is evaluated at ``horizon`` (null when the base is the last
    point or there is no positive point).  Only rows meeting ``where`` take
    part.  It is not a regression: two points fix the line.
    """
    scope = Window.partitionBy(*by)
    keep = F.lit(True) if where is None else where
    point = F.struct(F.col(period).alias("p"), F.col(value).alias("v"))
    base = F.min_by(point, F.when(keep & (F.col(value) > 0), F.col(period))).over(scope)
    end = F.max_by(point, F.when(keep, F.col(period))).over(scope)
    slope = (end["v"] - base["v"]).cast("double") / (end["p"] - base["p"])
    projection = F.when(base["p"] != end["p"], end["v"] + slope * (F.lit(horizon) - end["p"]))
    return base, end, projection
