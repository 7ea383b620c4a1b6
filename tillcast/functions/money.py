"""Exact money arithmetic: amounts as whole micro-units in 64-bit integers.

Summing integers is exact and independent of row order, and a long sum is
cheaper than a wide decimal sum. Totals are rounded half-up to cents only
when shown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Micro-units per currency unit: amounts keep up to 6 fraction digits.
UNITS_PER_CURRENCY = 1_000_000
MAX_UNITS = 9e18


def to_units(amount: Column) -> Column:
    """A currency amount as whole micro-units (bigint); null stays null.

    NaN, infinite amounts and amounts too large for micro-units are no money and count as null.
    """
    units = F.round(amount * F.lit(float(UNITS_PER_CURRENCY)))
    return F.when(F.abs(units) < F.lit(MAX_UNITS), units).cast("bigint")


def units_to_cents(units: Column) -> Column:
    """A micro-unit total as a double rounded half-up to 2 decimals; null counts as 0."""
    exact = F.coalesce(units, F.lit(0).cast("bigint")).cast("decimal(38,0)") / F.lit(UNITS_PER_CURRENCY)
    return F.round(exact, 2).cast("double")
