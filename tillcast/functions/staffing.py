"""Daypart buckets and the headcount arithmetic of a shift plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three planned dayparts in plan order, and their opening hours
# (first and last hour, inclusive). Hours outside them are 'Other'.
DAYPARTS = ["Breakfast", "Lunch", "Dinner"]
DAYPART_HOURS = {"Breakfast": (6, 10), "Lunch": (11, 15), "Dinner": (16, 23)}
OTHER = "Other"


def daypart(hour, hours: dict | None = None) -> Column:
    """Daypart name of an hour 0-23; a null hour is 'Other'.

    The name is looked up in a 24-entry array built from the daypart hours,
    so the hour (and the open-time parse behind it) is evaluated once.
    """
    h = F.col(hour) if isinstance(hour, str) else hour
    by_hour = [OTHER] * 24
    for name, (lo, hi) in (hours or DAYPART_HOURS).items():
        for x in range(lo, hi + 1):
            by_hour[x] = name
    table = F.array(*[F.lit(name) for name in by_hour])
    # get() is 0-based and gives null for a null or out-of-range hour.
    return F.coalesce(F.get(table, h.cast("int")), F.lit(OTHER))


def daypart_position(c) -> Column:
    """1, 2, 3 for Breakfast, Lunch, Dinner: the order of rows in a plan."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(d) for d in DAYPARTS]), col).cast("int")


def required_staff(predicted, productivity, headcount, min_staff: int = 1, buffer: float = 1.0) -> Column:
    """People needed for a shift, a nullable bigint.

    Null when productivity is unknown. With zero productivity a positive demand
    needs the whole headcount, a negative one the minimum, and zero is
    undefined. Otherwise ceil(demand / productivity * buffer), rounded to 9
    decimals first so float noise never adds a person, clamped to
    [min_staff, headcount].
    """
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    prod = F.col(productivity) if isinstance(productivity, str) else productivity
    h = F.col(headcount) if isinstance(headcount, str) else headcount
    lo = F.lit(min_staff).cast("bigint")
    ratio = F.ceil(F.round(p / prod * F.lit(buffer), 9)).cast("bigint")
    clamped = F.least(F.greatest(ratio, lo), h.cast("bigint"))
    return (
        F.when(prod.isNull() | p.isNull(), F.lit(None).cast("bigint"))
        .when(prod == 0, F.when(p > 0, h.cast("bigint")).when(p < 0, lo))
        .otherwise(clamped)
    )
