"""Exact ratios and percentages.

Spark's ``avg`` of integers is a double, and decimal division keeps only six
digits of scale, so rounding either one can land on the wrong side of a tie.
These helpers round integer ratios with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _floor_div_nonneg(a: Column, b: Column) -> Column:
    return (a - (a % b)) / b


def round_ratio(num: Column, den: Column, scale: int = 2, dtype: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both arguments must hold whole numbers. NULL when either is NULL or the
    denominator is 0.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    f = 10**scale
    q = _floor_div_nonneg(F.abs(n) * (2 * f) + F.abs(d), F.abs(d) * 2).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = signed / F.lit(f)
    out = out.cast(dtype or f"decimal(38,{scale})")
    return F.when(d != 0, out)


def truncated_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` truncated toward zero to a bigint; NULL for a zero whole."""
    n = (part.cast(WIDE) * 100)
    d = whole.cast(WIDE)
    q = _floor_div_nonneg(F.abs(n), F.abs(d)).cast("bigint")
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def truncated_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as SQL ``div``; NULL for a zero divisor."""
    n = a.cast(WIDE)
    d = b.cast(WIDE)
    q = _floor_div_nonneg(F.abs(n), F.abs(d)).cast("bigint")
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def millions_text(total: Column, suffix: str = "m") -> Column:
    """A total in millions with exactly two decimals and a suffix, such as ``1.50m``."""
    return F.concat(round_ratio(total, F.lit(1_000_000), 2, "decimal(38,2)").cast("string"), F.lit(suffix))
