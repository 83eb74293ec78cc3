"""Exact arithmetic helpers.

Spark's decimal ``avg`` and decimal division round to a fixed scale before a
final ``round`` can see the true value, and doubles cannot hold most cents.
These helpers round a quotient of integers exactly, halves away from zero,
using only integer arithmetic on ``decimal(38,0)`` values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _integral_quotient(numer: Column, denom: Column) -> Column:
    """floor(numer / denom) for non-negative integers, exactly (denom > 0)."""
    rem = numer % denom
    return ((numer - rem) / denom).cast(_INT)


def rounded_ratio(numer: Column, denom: Column, scale: int = 2,
                  numer_scale: int = 0, out_precision: int = 20) -> Column:
    """round(numer / denom, scale), halves away from zero, computed exactly.

    ``numer`` is an exact number with ``numer_scale`` decimal places (an integer
    when 0, cents when 2); ``denom`` is an integer. The result is
    ``decimal(out_precision, scale)``, NULL when ``denom`` is 0 or NULL.
    """
    n = (numer * F.lit(10 ** numer_scale)).cast(_INT) if numer_scale else numer.cast(_INT)
    d = denom.cast(_INT)
    shift = scale - numer_scale
    # Bring the quotient to units of 10**-scale: n * 10**scale / (d * 10**numer_scale).
    if shift >= 0:
        n = (n * F.lit(10 ** shift).cast(_INT)).cast(_INT)
    else:
        d = (d * F.lit(10 ** (-shift)).cast(_INT)).cast(_INT)
    safe_d = F.when(d != 0, d)
    q = _integral_quotient(F.abs(n) * 2 + F.abs(safe_d), F.abs(safe_d) * 2)
    signed = F.when((n < 0) != (safe_d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(1)
    return (signed * unit).cast(f"decimal({out_precision},{scale})")


def cents(amount: Column) -> Column:
    """A money value with two places as an exact integer count of cents."""
    return (amount * F.lit(100)).cast(_INT)


def money_ratio(revenue: Column, count: Column) -> Column:
    """revenue / count to the cent, halves away from zero (NULL for count 0)."""
    return rounded_ratio(revenue, count, scale=2, numer_scale=2)


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole to two places, halves away from zero; exact for integers."""
    return rounded_ratio(part * F.lit(100), whole, scale=2)


def day_start(value) -> Column:
    """Midnight starting a date, as a ``timestamp_ntz`` literal that Parquet filters accept."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(f"{value.isoformat()} 00:00:00").cast("timestamp_ntz")


def as_date(value) -> dt.date:
    """A date from an ISO string, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def months_before(value, months: int) -> dt.date:
    """The date ``months`` calendar months before, clamped to the month's last day."""
    d = as_date(value)
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))
