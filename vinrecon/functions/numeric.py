"""Exact rounding and bucketing helpers.

Shares and means are published rounded half away from zero. Rounding a double
quotient gets ties wrong (100 * 201 / 20000 is 1.00499... in binary), and
Spark's ``avg`` of a decimal rounds to six places first, so every rounded ratio
here is computed with integer arithmetic on exact sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exactly, as decimal(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast(_EXACT)


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs must hold whole numbers (counts, or money in cents) and the
    denominator must be positive; the result is a double, null when the
    denominator is null or not positive.
    """
    n = numerator.cast(_EXACT)
    d = denominator.cast(_EXACT)
    scale = 10**places
    a = F.abs(n) * F.lit(2 * scale).cast(_EXACT) + d
    q = _floor_div(a, d * F.lit(2).cast(_EXACT))
    signed = F.when(n < 0, -q).otherwise(q).cast("double") / F.lit(float(scale))
    return F.when(d > 0, signed)


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    """100 * part / total, rounded half away from zero; 0 when total is 0."""
    return F.coalesce(round_ratio(part * F.lit(100), total, places), F.lit(0.0))


def money_mean(total: Column, count: Column, places: int = 0) -> Column:
    """Mean of a DECIMAL(18,2) sum over ``count`` rows, rounded exactly."""
    cents = (total * F.lit(100)).cast(_EXACT)
    return round_ratio(cents, count * F.lit(100), places)


def money_round(total: Column, places: int = 0) -> Column:
    """A DECIMAL money sum rounded half away from zero, as a double."""
    return F.round(total, places).cast("double")


def age_bucket(age: Column, bounds: tuple[int, ...]) -> tuple[Column, Column]:
    """Label and ordinal of the age bucket with inclusive upper ``bounds``.

    With bounds (30, 60, 90): <= 30 is ``0-30 days`` (negative ages too),
    <= 60 ``31-60 days``, <= 90 ``61-90 days``, otherwise ``90+ days``.
    """
    if not bounds or list(bounds) != sorted(bounds):
        raise ValueError("bounds must be a non-empty ascending sequence")
    labels = []
    low = 0
    for b in bounds:
        labels.append(f"{low}-{b} days")
        low = b + 1
    labels.append(f"{bounds[-1]}+ days")
    label = F.when(age <= bounds[0], F.lit(labels[0]))
    ordinal = F.when(age <= bounds[0], F.lit(1))
    for i, b in enumerate(bounds[1:], start=1):
        label = label.when(age <= b, F.lit(labels[i]))
        ordinal = ordinal.when(age <= b, F.lit(i + 1))
    return label.otherwise(F.lit(labels[-1])), ordinal.otherwise(F.lit(len(bounds) + 1))
