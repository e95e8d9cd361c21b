"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark as a
``WindowGroupLimit`` before the shuffle, so each task forwards at most k rows
per group.  Callers aggregate first; the windowed input is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | None,
          rank_col: str = "posicao") -> DataFrame:
    """Number rows 1..n per group in ``order`` and keep the first ``k`` (all if None)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    out = df.withColumn(rank_col, F.row_number().over(w.orderBy(*order)))
    return out.filter(F.col(rank_col) <= k) if k is not None else out


def top_k_array(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                fields: Sequence[str], out_col: str) -> DataFrame:
    """Fold the first ``k`` rows of each group into an ordered array of structs."""
    ranked = top_k(df, by, order, k, rank_col="_rank")
    folded = ranked.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_rank"), *[F.col(f) for f in fields]))).alias("_a"))
    return folded.select(*by, F.transform(
        "_a", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(out_col))
