"""Per-state and national aggregation in one plan.

``scope_rollup`` reduces the rows to one per state, key and set of cuts they
belong to, and puts states, the nation ('BR') and the cuts of a card (all
networks, state network only) together from those few rows: raw rows are
neither copied nor read twice.  Measures say how their parts add up; where one
can't be put together from parts, as a distinct count, all are computed from
rows, by masked aggregates over two grouping sets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.catalog import NATION, STATE_CODES, STATE_NETWORK, TOTAL
from vocatlas.session import hold_sketches

# An aggregate that honours a row mask: mask is None for "all rows".
MaskedAgg = Callable[[Column | None], Column]


@dataclass(frozen=True)
class Measure:
    """A masked aggregate, and how the results of several parts of the rows make that of all.

    With ``every_cut`` it takes all the scope's rows, whatever the cut; ``sketch`` marks results that are sketches.
    """
    of: MaskedAgg
    merge: Callable[[Column], Column] | None = None
    every_cut: bool = False
    sketch: bool = False

    def __call__(self, mask: Column | None) -> Column:
        return self.of(None if self.every_cut else mask)


def add_counts(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def masked(col: Column | str, mask: Column | None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c if mask is None else F.when(mask, c)


def msum(col: Column | str) -> Measure:
    return Measure(lambda m: F.sum(masked(col, m)), F.sum)


def mcount() -> Measure:
    return Measure(lambda m: F.count(F.lit(1)) if m is None else F.count_if(m), add_counts)


def mcount_if(cond: Column) -> Measure:
    return Measure(lambda m: F.count_if(cond if m is None else (m & cond)), add_counts)


def mcount_distinct(col: Column | str) -> Measure:
    return Measure(lambda m: F.count_distinct(masked(col, m)))


def mavg(col: Column | str) -> Measure:
    return Measure(lambda m: F.avg(masked(col, m)))


def mmax(col: Column | str) -> Measure:
    return Measure(lambda m: F.max(masked(col, m)), F.max)


#: Size of a quantile sketch: about 0.3% of rank off, and exact for groups of up to this many values.
SKETCH_VALUES = 1024


def msketch(col: Column | str) -> Measure:
    """A mergeable sketch of the values' distribution; ``sketch_quantiles`` reads it."""
    return Measure(lambda m: F.kll_sketch_agg_double(masked(col, m), F.lit(SKETCH_VALUES)),
                   lambda c: F.kll_merge_agg_double(c, F.lit(SKETCH_VALUES)), sketch=True)


def sketch_quantiles(sketch: Column | str, shares: Sequence[float]) -> Column:
    """The values at the given shares of a sketch, as an array; null without values."""
    c = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.when(F.kll_sketch_get_n_double(c) > 0,
                  F.kll_sketch_get_quantile_double(c, F.array(*[F.lit(float(x)) for x in shares])))


def unmasked(agg: Column, merge: Callable[[Column], Column] | None = None) -> Measure:
    """An aggregate computed over all the scope's rows, whatever the cut."""
    return Measure(lambda m: agg, merge, every_cut=True)


def network_cuts(rede_col: str = "rede", code: str = "2") -> dict[str, Column | None]:
    """The two standard cuts: every network, and the state network only."""
    return {TOTAL: None, STATE_NETWORK: F.col(rede_col) == code}


def scope_rollup(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, MaskedAgg],
                 cuts: Mapping[str, Column | None] | None = None, *,
                 state_col: str = "sigla_uf", scope_col: str = "uf",
                 national: bool = True, drop_empty_cuts: bool = True) -> DataFrame:
    """Aggregate per state and for the nation, optionally per cut.

    Returns ``scope_col``, [``recorte``], ``keys``, one column per aggregate
    and ``n_linhas`` (rows of the cut).  Rows whose state is null count only
    towards the nation.  With ``drop_empty_cuts`` a cut without rows yields no
    row; otherwise it yields its (null) aggregates.
    """
    keys = list(keys)
    aggs = {**aggs, "n_linhas": mcount()}
    if any(getattr(fn, "sketch", False) for fn in aggs.values()):
        hold_sketches(df.sparkSession)
    cut_items: list[tuple[str | None, Column | None]] = (
        list(cuts.items()) if cuts else [(None, None)])
    if all(getattr(fn, "merge", None) for fn in aggs.values()):
        inside = {i: F.coalesce(cond, F.lit(False)).alias(f"_in{i}")
                  for i, (_, cond) in enumerate(cut_items) if cond is not None}
        df = df.groupBy(state_col, *keys, *inside.values()).agg(*[fn(None).alias(name) for name, fn in aggs.items()])
        types = dict(df.dtypes)
        exprs = [fn.merge(masked(name, F.col(f"_in{i}") if i in inside and not fn.every_cut else None))
                 .cast(types[name]).alias(f"_c{i}_{name}")
                 for i in range(len(cut_items)) for name, fn in aggs.items()]
    else:
        exprs = [fn(cond).alias(f"_c{i}_{name}") for i, (_, cond) in enumerate(cut_items) for name, fn in aggs.items()]
    sets = [[state_col, *keys]] + ([keys] if national else [])
    grouped = df.groupingSets(sets, state_col, *keys).agg(
        *exprs, F.grouping(state_col).alias("_is_nation"))
    grouped = grouped.withColumn(
        scope_col, F.when(F.col("_is_nation") == 1, F.lit(NATION)).otherwise(F.col(state_col))
    ).filter(F.col(scope_col).isNotNull())
    if cuts:
        structs = [
            F.struct(F.lit(cut).alias("recorte"),
                     *[F.col(f"_c{i}_{n}").alias(n) for n in aggs])
            for i, (cut, _) in enumerate(cut_items)
        ]
        out = grouped.select(scope_col, *keys, F.inline(F.array(*structs)))
    else:
        out = grouped.select(scope_col, *keys, *[F.col(f"_c0_{n}").alias(n) for n in aggs])
    if drop_empty_cuts:
        out = out.filter(F.col("n_linhas") > 0)
    return out


def latest_period(df: DataFrame, by: Sequence[str], period: str = "ano",
                  where: Column | None = None) -> DataFrame:
    """Keep the rows of the largest period per group (``by`` empty: globally).

    ``where`` restricts the rows the maximum is taken over (the basis) while
    all rows of that period are kept.  Meant for aggregated, small inputs.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    basis = F.col(period) if where is None else F.when(where, F.col(period))
    return (df.withColumn("_latest", F.max(basis).over(w))
              .filter(F.col(period) == F.col("_latest")).drop("_latest"))


def global_latest(df: DataFrame, period: str = "ano") -> Column:
    """The largest period of a whole table, as a scalar subquery.

    Used as a filter value it stays inside the plan (no driver round trip)
    and, on a table partitioned by the period, prunes partitions.
    """
    return df.select(F.max(period)).scalar()


def within(cond: Column, agg: Callable[[Column], Column],
           merge: Callable[[Column], Column] | None = F.sum) -> Measure:
    """An aggregate over rows meeting ``cond`` (and the cut's mask); by default its parts add up."""
    return Measure(lambda m: agg(cond if m is None else (m & cond)), merge)


def with_scopes(df: DataFrame, state_col: str = "sigla_uf", scope_col: str = "uf") -> DataFrame:
    """Tag each row with its state scope and the national scope (two rows).

    Only for aggregated inputs whose size is bounded by the directories
    (towns, codes); raw facts go through ``scope_rollup`` instead.
    """
    return df.withColumn(scope_col, F.explode(F.array(F.col(state_col), F.lit(NATION)))) \
             .filter(F.col(scope_col).isNotNull())


def keep_latest_periods(df: DataFrame, period: str = "ano", state_col: str = "sigla_uf") -> DataFrame:
    """Rows whose period is their state's latest or the nation's latest.

    Used before costly aggregates (quantile sketches) that only the latest
    period of each scope needs: a narrow pass finds each state's latest
    period, and rows of any other period are dropped before the aggregation.
    The lookup is keyed by the state code when it is one of the 27 and by
    null otherwise, so it has at most 28 rows whatever the data holds and is
    safe to broadcast.  Rows with a null or unknown state keep only the
    nation's latest period.
    """
    known = F.when(F.col(state_col).isin(list(STATE_CODES)), F.col(state_col))
    keyed = df.withColumn("_s", known)
    latest = keyed.groupBy("_s").agg(F.max(period).alias("_state_latest"))
    latest = latest.withColumn("_nation_latest", F.max("_state_latest").over(Window.partitionBy(F.lit(0))))
    joined = keyed.join(F.broadcast(latest.withColumnRenamed("_s", "_k")), F.col("_s").eqNullSafe(F.col("_k")))
    keep = (F.col(period) == F.col("_nation_latest")) | (
        F.col("_s").isNotNull() & (F.col(period) == F.col("_state_latest")))
    return joined.filter(keep).drop("_s", "_k", "_state_latest", "_nation_latest")
