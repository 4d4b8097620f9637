"""Numeric helpers: exact half-up rounding, safe division, text-to-id casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x) -> Column:
    """NaN is treated as missing: SQL NULL instead of a value that compares
    greater than every number."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def half_up(x, scale: int = 0) -> Column:
    """Round half up (away from zero) on the decimal form of a double."""
    return F.round(_c(x), scale)


def ratio_half_up(numerator, denominator, scale: int = 2, factor: int = 100) -> Column:
    """``factor * numerator / denominator`` rounded half up, computed exactly on
    non-negative integers: ``floor((2*f*n*10^s + d) / (2*d)) / 10^s``.

    NULL when the denominator is 0 or NULL.  Exact where a floating point
    quotient could land a hair below a half.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    p = 10 ** scale
    q = F.floor((n * F.lit(2 * factor * p) + d) / (d * F.lit(2)))
    return F.when(d > 0, (q / F.lit(p)).cast("double"))


def safe_div(numerator, denominator) -> Column:
    """Division that gives NULL for a zero or NULL divisor (ANSI-safe)."""
    return F.try_divide(_c(numerator), _c(denominator))


def long_from_text(x) -> Column:
    """Text holding a number, as a 64-bit integer: ``'21.0'`` -> 21, junk -> NULL.

    Goes through a wide decimal so that ids that were written as floats come
    back exactly; anything that is not a number becomes NULL instead of
    failing the job.
    """
    return F.expr(f"try_cast(try_cast({_sql(x)} AS DECIMAL(38, 10)) AS BIGINT)")


def _sql(x) -> str:
    if isinstance(x, str):
        return f"`{x}`"
    raise TypeError("long_from_text takes a column name")


def pearson_from_moments(n, sx, sy, sxx, syy, sxy) -> Column:
    """Pearson correlation from sums; NULL for fewer than two rows or a
    constant input instead of a division error."""
    n, sx, sy, sxx, syy, sxy = (_c(v) for v in (n, sx, sy, sxx, syy, sxy))
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
