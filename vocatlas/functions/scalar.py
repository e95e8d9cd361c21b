"""Scalar column functions.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation.  Rounding is half away from zero on the value's shortest
decimal form, which is what Spark's ``round`` does for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def c0(c: Column | str) -> Column:
    """Null counts as zero."""
    return F.coalesce(_col(c), F.lit(0))


def half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals; null stays null."""
    return F.round(_col(c).cast("double"), digits)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def safe_percent(num: Column | str, den: Column | str, digits: int | None = 2,
                 on_zero: float | None = None) -> Column:
    """100 * num / den, rounded; ``on_zero`` replaces the result when den is 0."""
    # Scaled before the division, so that a true tie such as 23 of 160 stays one.
    pct = ratio(F.lit(100.0) * _col(num), den)
    if digits is not None:
        pct = half_up(pct, digits)
    if on_zero is not None:
        pct = F.when(_col(den) == 0, F.lit(float(on_zero))).otherwise(pct)
    return pct


def clamp(c: Column | str, low: float | None = None, high: float | None = None) -> Column:
    """Bound a value to [low, high]; unlike bare least/greatest, null stays null."""
    x = _col(c)
    out = x
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    return F.when(x.isNotNull(), out)


def code_major_group(c: Column | str, width: int = 4) -> Column:
    """First digit of a code left-padded with zeros, as an integer (null if not a digit)."""
    return F.substring(F.lpad(_col(c), width, "0"), 1, 1).try_cast("int")


def course_axis(c: Column | str) -> Column:
    """Technology axis of a course code: its integer value divided by 1000.

    Integer division truncates toward zero; a code that is not an integer
    (letters, internal spaces) has no axis.
    """
    return _div_trunc(_col(c).try_cast("bigint"), 1000)


def _div_trunc(x: Column, d: int) -> Column:
    return (x / F.lit(d)).cast("bigint").cast("int")


def clean_value(c: Column | str, default: float | None = None) -> Column:
    """A number that isn't one (NaN) becomes null (then ``default`` if given)."""
    x = _col(c)
    out = F.when(~F.isnan(x), x)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def clean_label(c: Column | str, default: str | None = None) -> Column:
    """A text without surrounding white space of any script; null (then ``default`` if given) when nothing remains."""
    out = F.nullif(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""), F.lit(""))
    return F.coalesce(out, F.lit(default)) if default is not None else out


def trunc_long(c: Column | str) -> Column:
    """Truncation toward zero, as Python's int() on a float."""
    x = _col(c).cast("double")
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("bigint")


def target_gap(value: Column | str, target: float) -> Column:
    """Points missing to a target, never negative."""
    return F.greatest(F.lit(float(target)) - _col(value), F.lit(0.0))


def exact(c: Column | str, scale: int = 6) -> Column:
    """A recorded double as an exact decimal, so sums do not depend on row order."""
    return _col(c).cast(f"decimal(18,{scale})")


def round_ratio(num: Column | str, den: Column | str, digits: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, computed exactly.

    ``num`` and ``den`` are exact (integer or decimal) aggregates; the
    rounding uses integral division, so a true tie such as 288.35 always
    rounds away from zero whatever the partitioning.  Null when ``den`` is
    0 or null.
    """
    n = _col(num) * F.lit(factor * 10 ** digits)
    q = _col(den)
    r = F.call_function("div", F.lit(2) * F.abs(n) + F.abs(q), F.lit(2) * F.abs(q))
    return F.when(q != 0, F.signum(n) * F.signum(q) * r / F.lit(10 ** digits))


def ratio_diff(a: tuple[Column, Column], b: tuple[Column, Column]) -> tuple[Column, Column]:
    """Exact difference of two ratios given as (numerator, denominator)."""
    return a[0] * b[1] - b[0] * a[1], a[1] * b[1]


def ratio_mean2(a: tuple[Column, Column], b: tuple[Column, Column]) -> tuple[Column, Column]:
    """Exact mean of two ratios given as (numerator, denominator)."""
    return a[0] * b[1] + b[0] * a[1], F.lit(2) * a[1] * b[1]
