"""Indicators over school rows grouped by scope, network cut and year, which can share one pass over the census.

Such an indicator names the rows and measures that it needs, and makes its
result from the grouped table.  ``group`` answers several of them with one
aggregation; each takes its own part with ``part``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocatlas.catalog import TOTAL
from vocatlas.operators.scope import Measure, mcount, network_cuts, scope_rollup


@dataclass(frozen=True)
class Census:
    """What an indicator takes from the census, and how it makes its result from that."""
    where: Column
    measures: Mapping[str, Measure]
    finish: Callable[[DataFrame], DataFrame]
    cuts: bool = True           # else only the cut over all networks
    empty_cuts: bool = False    # also scopes, cuts and years without such rows


def _restrict(measure: Measure, where: Column) -> Measure:
    return Measure(lambda m: measure.of(where if m is None else (m & where)), measure.merge)


def group(escola: DataFrame, indicators: Mapping[str, Census]) -> DataFrame:
    """One row per scope, cut and year, with the measures of all ``indicators`` side by side."""
    measures = {f"{name}__{measure}": _restrict(of, census.where) for name, census in indicators.items()
                for measure, of in {**census.measures, "n_linhas": mcount()}.items()}
    return scope_rollup(escola, ["ano"], measures, network_cuts(), drop_empty_cuts=False).drop("n_linhas")


def part(grouped: DataFrame, name: str, census: Census) -> DataFrame:
    """One indicator's result from the grouped table."""
    rows = grouped.select("uf", "recorte", "ano", *[F.col(f"{name}__{m}").alias(m) for m in census.measures],
                          F.col(f"{name}__n_linhas").alias("n_linhas"))
    if not census.cuts:
        rows = rows.filter(F.col("recorte") == TOTAL).drop("recorte")
    return census.finish(rows if census.empty_cuts else rows.filter(F.col("n_linhas") > 0))


def census_indicator(describe: Callable[..., Census]) -> Callable[..., DataFrame]:
    """Turn the description of such an indicator into a function of the census table; ``describe`` stays within reach."""

    @wraps(describe)
    def compute(escola: DataFrame, **options) -> DataFrame:
        census = describe(**options)
        return part(group(escola, {"own": census}), "own", census)

    compute.describe = describe
    return compute
