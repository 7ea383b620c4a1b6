"""Sales features of past days from the bills that had landed by then.

Bills land late, so a day's total grows for weeks. A model trained on final
totals learns from figures that no forecast ever sees. Here each day's
features come from the totals as they stood at its midnight.

Bills are first reduced to one row per tenant, date and landing day. What
remains of a tenant is its days and their corrections, which one task replays
in order of landing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.money import to_units, units_to_cents
from tillcast.functions.time import day_of_week
from tillcast.operators.bills import with_open_time
from tillcast.operators.sales import LAGS, MEAN_WINDOWS, STD_WINDOW

KEY = "client_id"
AS_KNOWN_FEATURES = [*(f"lag_{n}" for n in LAGS), *(f"rolling_mean_{n}" for n in MEAN_WINDOWS), f"rolling_std_{STD_WINDOW}"]


def known_totals(bills: DataFrame) -> DataFrame:
    """Every total a day has had: ``client_id``, ``date``, ``known_from`` and the ``total_sales`` known from that date on.

    A bill is known from the first midnight after it opened and landed. One
    without a landing time counts in the day's last total only.
    """
    opened = F.date_add("bill_date", 1)
    landed = F.date_add(F.col("ingested_at").cast("date"), 1)
    known_from = F.when(landed.isNull(), F.lit("9999-12-31").cast("date")).otherwise(F.greatest(opened, landed))
    # Rows without a valid open time go after the aggregation, so that times are parsed once.
    steps = (
        with_open_time(bills.select(KEY, "bill_open_date_time", "bill_total", "ingested_at"))
        .groupBy(KEY, F.col("bill_date").alias("date"), known_from.alias("known_from"))
        .agg(F.sum(to_units(F.col("bill_total"))).alias("_units"))
        .where(F.col("date").isNotNull())
    )
    so_far = Window.partitionBy(KEY, "date").orderBy("known_from")
    return steps.repartition(KEY).select(
        KEY, "date", "known_from", units_to_cents(F.sum("_units").over(so_far)).alias("total_sales"))


def sales_features_as_known(bills: DataFrame) -> DataFrame:
    """One row per tenant and observed date: its final ``total_sales``, and features from what was known at its midnight.

    Lags and windows count the known dates before the day, latest first. A
    feature is null where fewer dates were known than it needs.
    """
    longest = max(*LAGS, *MEAN_WINDOWS, STD_WINDOW)

    def replay(tenant: pa.Table) -> pa.Table:
        date, known_from = (tenant[c].cast(pa.int32()).to_numpy() for c in ("date", "known_from"))
        order = np.lexsort((date, known_from))
        date, known_from, totals = date[order], known_from[order], tenant["total_sales"].to_numpy()[order]
        days, place = np.unique(date, return_inverse=True)
        landed = np.searchsorted(known_from, days, "right")
        known = np.full(len(days), np.nan)
        features = np.full((len(AS_KNOWN_FEATURES), len(days)), np.nan)
        done = 0
        for i, upto in enumerate(landed):
            # Later totals of a day follow its earlier ones and replace them.
            known[place[done:upto]] = totals[done:upto]
            done = upto
            width = longest
            while True:
                recent = known[max(0, i - width):i]
                recent = recent[~np.isnan(recent)]
                if len(recent) >= longest or width >= i:
                    break
                width *= 2
            lags = [recent[-n] if len(recent) >= n else np.nan for n in LAGS]
            means = [recent[-n:].mean() if len(recent) >= n else np.nan for n in MEAN_WINDOWS]
            spread = recent[-STD_WINDOW:].std(ddof=1) if len(recent) >= STD_WINDOW else np.nan
            features[:, i] = [*lags, *means, spread]
        final = np.empty(len(days))
        final[place] = totals
        client = pa.array([tenant[KEY][0].as_py()] * len(days), pa.string())
        return pa.Table.from_arrays(
            [client, pa.array(days, pa.int32()).cast(pa.date32()), pa.array(final),
             *(pa.array(values, from_pandas=True) for values in features)],
            names=[KEY, "date", "total_sales", *AS_KNOWN_FEATURES])

    schema = ", ".join([f"{KEY} string, date date, total_sales double", *(f"{c} double" for c in AS_KNOWN_FEATURES)])
    rows = known_totals(bills).groupBy(KEY).applyInArrow(replay, schema)
    return rows.select(KEY, "date", "total_sales", day_of_week("date").alias("day_of_week"), F.month("date").alias("month"),
                       *AS_KNOWN_FEATURES)
