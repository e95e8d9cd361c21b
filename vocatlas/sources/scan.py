"""Source scans with explicit schemas.

A source lives at ``<base>/<name>.parquet`` (a file or a folder of parts,
optionally partitioned by ``ano``/``sigla_uf``).  Filters on state and year
are plain column predicates, so Catalyst pushes them into the Parquet scan
and prunes partitions when the layout allows it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocatlas.catalog import NATION, STATE_CODES
from vocatlas.schemas import SOURCES

_STATE_PATTERN = re.compile(r"[A-Z]{2}")


def validate_states(states: Iterable[str]) -> list[str]:
    """Reject anything but the 27 upper-case state codes, before any read."""
    out = []
    for s in states:
        if not isinstance(s, str) or not _STATE_PATTERN.fullmatch(s) or s not in STATE_CODES:
            raise ValueError(f"invalid state code: {s!r}")
        out.append(s)
    if not out:
        raise ValueError("no state requested")
    return out


def validate_scope(scope: str) -> str:
    """A scope is one state code or the nation, 'BR'."""
    if scope == NATION:
        return scope
    return validate_states([scope])[0]


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source with its declared schema (never inferred)."""
    if name not in SOURCES:
        raise ValueError(f"unknown source: {name!r}")
    return spark.read.schema(SOURCES[name]).parquet(source_path(base, name))


def _year_predicate(years: Sequence[int] | tuple[int, int] | range | None) -> Column | None:
    if years is None:
        return None
    if isinstance(years, range):
        return F.col("ano").between(years.start, years.stop - 1)
    if isinstance(years, tuple) and len(years) == 2:
        return F.col("ano").between(int(years[0]), int(years[1]))
    return F.col("ano").isin([int(y) for y in years])


def scan_source(spark: SparkSession, base: str, name: str, states: Iterable[str],
                years: Sequence[int] | tuple[int, int] | range | None = None) -> DataFrame:
    """Rows of a source for the requested states and years, columns unchanged.

    ``years`` is an inclusive ``(first, last)`` pair, a ``range`` or a list.
    Rows with a null state never match.  Codes are compared exactly.
    """
    codes = validate_states(list(states))
    df = read_source(spark, base, name)
    cond = F.col("sigla_uf").isin(codes)
    year_cond = _year_predicate(years)
    if year_cond is not None:
        cond = cond & year_cond
    return df.filter(cond)


class Sources:
    """Lazy access to the ten sources under one base path.

    With ``states`` every source that has a state column is restricted to
    those states at the scan (the filter reaches the Parquet reader);
    ``whole(name)`` still gives the unrestricted table for the few inputs
    defined over the whole register, such as its latest year.  ``only`` holds
    SQL conditions by source name, such as what had been loaded by some day;
    other rows don't exist for any reader.
    """

    def __init__(self, spark: SparkSession, base: str, states: Iterable[str] | None = None,
                 only: Mapping[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.only = dict(only or {})
        self.states = validate_states(list(states)) if states is not None else None
        self._cache: dict[str, DataFrame] = {}

    def whole(self, name: str) -> DataFrame:
        table = read_source(self.spark, self.base, name)
        return table.filter(self.only[name]) if name in self.only else table

    @property
    def view(self) -> str:
        """What decides the rows besides the tables themselves, as text."""
        return f"{self.states} {sorted(self.only.items())}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.whole(name)
            if self.states is not None and "sigla_uf" in SOURCES[name].fieldNames() and name != "municipio":
                df = df.filter(F.col("sigla_uf").isin(self.states))
            self._cache[name] = df
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
