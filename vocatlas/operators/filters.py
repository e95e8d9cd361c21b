"""Row predicates and code classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_family(col: str, include: Sequence[str] = ("3",), exclude: Sequence[str] = ()) -> Column:
    """Codes starting with any ``include`` prefix and with no ``exclude`` prefix."""
    c = F.col(col)
    cond = F.lit(False)
    for p in include:
        cond = cond | c.startswith(p)
    for p in exclude:
        cond = cond & ~c.startswith(p)
    return F.coalesce(cond, F.lit(False))


def filter_code_family(df: DataFrame, col: str, include: Sequence[str] = ("3",),
                       exclude: Sequence[str] = ()) -> DataFrame:
    return df.filter(code_family(col, include, exclude))


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First matching rule labels the row; a null condition falls through."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def _map(d: Mapping[str, int]) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def crosswalk(col: str, exact: Mapping[str, int], prefixes: Mapping[str, int],
              prefix_len: int = 3) -> Column:
    """Exact codes first, then fixed-length prefixes; unmatched gives null.

    Both lookups are literal maps evaluated inside the generated code.
    """
    c = F.col(col)
    return F.coalesce(F.try_element_at(_map(exact), c),
                      F.try_element_at(_map(prefixes), F.substring(c, 1, prefix_len))).cast("int")


def suppress_small_cells(df: DataFrame, n_col: str, minimum: int, measures: Sequence[str],
                         mode: str = "mask", flag_col: str = "insuficiente") -> DataFrame:
    """Below ``minimum``: drop the group (mode 'drop') or null its measures and flag it."""
    small = F.col(n_col) < minimum
    if mode == "drop":
        return df.filter(~small)
    out = df.withColumn(flag_col, small)
    for c in measures:
        out = out.withColumn(c, F.when(~small, F.col(c)))
    return out
