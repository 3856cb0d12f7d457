"""Ratios with an explicit policy for a zero divisor, and exact rounding.

Spark in ANSI mode raises on division by zero, DuckDB returns infinity and
pandas returns NaN; the reports disagree on what an empty stage means.  Each
ratio therefore names its policy instead of inheriting the session's.
"""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_ZERO = ("null", "zero", "error")


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num: str | Column, den: str | Column, on_zero: str = "null", what: str = "ratio") -> Column:
    """num / den as a double.

    on_zero: 'null' gives NULL, 'zero' gives 0.0, 'error' fails the job with a
    message naming ``what``.
    """
    n, d = _c(num).cast("double"), _c(den).cast("double")
    if on_zero == "null":
        return F.try_divide(n, d)
    if on_zero == "zero":
        return F.coalesce(F.try_divide(n, d), F.lit(0.0))
    if on_zero == "error":
        return F.when(d == F.lit(0.0), F.raise_error(F.lit(f"division by zero in {what}"))).otherwise(n / d)
    raise ValueError(f"on_zero must be one of {ON_ZERO}, got {on_zero!r}")


def guard_nonzero(value: Column, dens: list[str | Column], what: str) -> Column:
    """``value``, or a job failure when any of ``dens`` is zero."""
    cond = None
    for d in dens:
        c = _c(d) == F.lit(0)
        cond = c if cond is None else (cond | c)
    if cond is None:
        return value
    return F.when(cond, F.raise_error(F.lit(f"empty funnel stage in {what}"))).otherwise(value)


def _split_decimal(multiplier: Decimal) -> tuple[int, int]:
    """multiplier = numerator / 10**scale with integer numerator."""
    sign, digits, exp = multiplier.as_tuple()
    num = int("".join(map(str, digits)) or "0") * (-1 if sign else 1)
    if exp >= 0:
        return num * 10**exp, 1
    return num, 10 ** (-exp)


def round_ratio_half_up(
    num: str | Column,
    den: str | Column,
    places: int,
    multiplier: Decimal = Decimal(1),
) -> Column:
    """round(multiplier * num / den, places), halves away from zero, as a double.

    Computed exactly in 64-bit integers for non-negative inputs, so a true half
    is never lost to binary or decimal truncation.  NULL when den is 0.
    """
    m_num, m_den = _split_decimal(Decimal(multiplier))
    scale = 10**places
    top = _c(num).cast("long") * F.lit(2 * m_num * scale)
    bottom = _c(den).cast("long") * F.lit(2 * m_den)
    # floor((2*M*num*S + D*den) / (2*D*den)) with multiplier = M / D and S = 10**places.
    q = F.call_function("div", top + _c(den).cast("long") * F.lit(m_den), bottom)
    return F.when(_c(den) == F.lit(0), F.lit(None).cast("double")).otherwise(q.cast("double") / F.lit(float(scale)))


def round_decimal_half_up(value: Decimal, places: int) -> float:
    """A constant rounded half away from zero, as a double."""
    q = Decimal(1).scaleb(-places)
    return float(Decimal(value).quantize(q, rounding=ROUND_HALF_UP))
