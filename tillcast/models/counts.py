"""Expected bills as counts: a Poisson regression per tenant with weekday and daypart effects.

The model depends on a row's weekday and daypart only, so sums over these 21
cells are all that the fit needs from the history. Newton steps for many tenants
are then taken at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.staffing import DAYPARTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "client_id"
WEEKDAYS = 7
LEVEL = "effects"
_STEPS, _TOLERANCE = 100, 1e-11


def fit_cells(rows: np.ndarray, bills: np.ndarray) -> np.ndarray:
    """Expected bills of the cells, given for each tenant the rows and the summed bills of its cells (tenants x 21).

    Minimises the sum of m - y ln m over all rows, for m = exp(a + b[weekday] + c[daypart]),
    plus half the squares of all b and c. A step that doesn't lower it is halved.
    """
    cell = np.arange(WEEKDAYS * len(DAYPARTS))
    design = np.column_stack([np.ones(len(cell)), cell[:, None] // len(DAYPARTS) == np.arange(WEEKDAYS),
                              cell[:, None] % len(DAYPARTS) == np.arange(len(DAYPARTS))]).astype(float)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    total = bills.sum(1)
    some = total > 0
    rows, bills = rows[some], bills[some]

    def loss(effects: np.ndarray) -> np.ndarray:
        logs = effects @ design.T
        return (rows * np.exp(np.minimum(logs, 700)) - bills * logs).sum(1) + 0.5 * (effects**2 @ penalty.diagonal())

    effects = np.zeros((len(rows), design.shape[1]))
    effects[:, 0] = np.log(bills.sum(1) / rows.sum(1))
    for _ in range(_STEPS):
        expected = rows * np.exp(effects @ design.T)
        slope = (expected - bills) @ design + effects @ penalty
        if not len(slope) or (np.abs(slope).max(1) <= _TOLERANCE * bills.sum(1)).all():
            break
        curve = np.einsum("tc,ci,cj->tij", expected, design, design) + penalty
        step = np.linalg.solve(curve, slope[..., None])[..., 0]
        before, scale = loss(effects), np.ones(len(rows))
        for _ in range(30):
            worse = loss(effects - scale[:, None] * step) > before + 1e-9 * np.abs(before)
            if not worse.any():
                break
            scale[worse] /= 2
        effects = effects - scale[:, None] * step
    found = np.zeros((len(total), len(cell)))
    found[some] = np.exp(effects @ design.T)
    return found


def fit(train: DataFrame, label: str = "total_bills") -> DataFrame:
    """21 rows per tenant with a training row: day_of_week 0-6 x Breakfast, Lunch, Dinner, those never seen included."""
    cells = [(d, part) for d in range(WEEKDAYS) for part in DAYPARTS]
    sums = [F.array(*[F.sum(F.when((F.col("day_of_week") == d) & (F.col("daypart") == part), value)) for d, part in cells])
            for value in (F.lit(1.0), F.col(label).cast("double"))]
    tenants = train.groupBy(KEY).agg(F.count("*").alias("train_rows"), *[
        F.transform(s, lambda v: F.coalesce(v, F.lit(0.0))).alias(name) for s, name in zip(sums, ("rows", "bills"))])

    @F.pandas_udf("array<double>")
    def expected(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for rows, bills in parts:
            yield pd.Series(list(fit_cells(np.stack(rows.to_list()), np.stack(bills.to_list()))) if len(rows) else [])

    names = F.array(*[F.struct(F.lit(d).alias("day_of_week"), F.lit(part).alias("daypart")) for d, part in cells])
    found = tenants.select(KEY, "train_rows", expected("rows", "bills").alias("found"))
    return found.select(KEY, "train_rows", F.explode(F.arrays_zip(names.alias("cell"), F.col("found"))).alias("c")).select(
        KEY, "c.cell.day_of_week", "c.cell.daypart", F.col("c.found").alias("predicted_bills"), F.lit(LEVEL).alias("level"), "train_rows")
