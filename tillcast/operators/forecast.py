"""Recursive multi-step sales forecasting inside one Spark expression.

Each tenant's forecast state is one row: the last (at most 30) usable daily
totals as an array, oldest first, and the forecast origin. The serving
features of a step are array expressions over that history, and the model is
linear, so the whole recursion is a fold over the horizon with
``aggregate``: each step computes its features from the history, predicts,
and appends the prediction for the next step. Steps run in order within a
tenant and in parallel across tenants, with no driver loop and no plan
growth per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.time import day_of_week
from tillcast.models.linear import prediction
from tillcast.operators.sales import HISTORY_TAIL, LAGS, MEAN_WINDOWS, STD_WINDOW, with_position

KEY = "client_id"
HORIZON_DAYS = 7


def forecast_state(usable: DataFrame, daily: DataFrame, tail: int = HISTORY_TAIL) -> DataFrame:
    """One row per tenant that can forecast: ``history`` (last usable totals, oldest first) and ``origin``.

    A tenant needs at least as many usable rows as the longest lag, that is
    43 observed dates with the default features; shorter tenants are left out
    (``tenant_readiness`` reports them). The tail is bounded, so collecting it
    per tenant is safe.
    """
    tails = (
        with_position(usable.select(KEY, "date", "total_sales"))
        .where(F.col("from_end") <= tail)
        .groupBy(KEY)
        .agg(
            F.array_sort(F.collect_list(F.struct("date", "total_sales"))).alias("_tail"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= max(LAGS))
    )
    origins = daily.groupBy(KEY).agg(F.max("date").alias("origin"))
    return tails.join(origins, KEY).select(
        KEY, F.transform("_tail", lambda s: s["total_sales"]).alias("history"), "origin"
    )


def _mean_last(h: Column, n: int) -> Column:
    m = F.least(F.lit(n), F.size(h))
    return F.aggregate(F.slice(h, -m, m), F.lit(0.0), lambda a, x: a + x) / m


def _std_last(h: Column, n: int) -> Column:
    m = F.least(F.lit(n), F.size(h))
    tail = F.slice(h, -m, m)
    mean = F.aggregate(tail, F.lit(0.0), lambda a, x: a + x) / m
    ss = F.aggregate(tail, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(m > 1, F.sqrt(ss / (m - 1)))


def step_features(history: Column, target: Column) -> dict[str, Column]:
    """Serving features of the day ``target`` given the history array (predictions included)."""
    feats = {"day_of_week": day_of_week(target).cast("double"), "month": F.month(target).cast("double")}
    for n in LAGS:
        # Null rather than an error for a history shorter than the lag: the
        # optimizer may evaluate this before a filter on the history length.
        feats[f"lag_{n}"] = F.try_element_at(history, F.lit(-n))
    for n in MEAN_WINDOWS:
        feats[f"rolling_mean_{n}"] = _mean_last(history, n)
    feats[f"rolling_std_{STD_WINDOW}"] = _std_last(history, STD_WINDOW)
    return feats


def serving_features(state: DataFrame) -> DataFrame:
    """The feature row of each tenant's first forecast day."""
    target = F.date_add("origin", 1)
    feats = step_features(F.col("history"), target)
    order = ["day_of_week", "month", "lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_14",
             "rolling_mean_30", "rolling_std_7"]
    cols = [feats[c].cast("int").alias(c) if c in ("day_of_week", "month") else feats[c].alias(c) for c in order]
    return state.select(KEY, target.alias("date"), *cols)


def recursive_forecast(state: DataFrame, params: DataFrame, features, horizon: int = HORIZON_DAYS,
                       with_origin: bool = False) -> DataFrame:
    """``horizon`` daily predictions per state row, each fed back into the next step's features.

    ``params`` holds each tenant's linear model (intercept, coefficients over
    ``features`` in order, optional weekday effects). A tenant may have
    several state rows (one per origin); ``with_origin`` keeps the origin.
    """
    joined = state.join(params.select(KEY, "intercept", "coefficients", "weekday_coefficients"), KEY)

    def step(acc, k):
        target = F.date_add(F.col("origin"), k)
        feats = step_features(acc, target)
        x = F.array(*[feats[c] for c in features])
        p = prediction(x, weekday=day_of_week(target))
        return F.concat(acc, F.array(p))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("history"), step)
    out = joined.select(KEY, "origin", F.slice(folded, -horizon, horizon).alias("_pred"))
    exploded = out.select(KEY, "origin", F.posexplode("_pred").alias("_pos", "predicted_sales"))
    date = F.date_add("origin", F.col("_pos") + 1).alias("date")
    if with_origin:
        return exploded.select(KEY, "origin", date, "predicted_sales")
    return exploded.select(KEY, date, "predicted_sales")


def origin_states(usable: DataFrame, tail: int = HISTORY_TAIL, min_values: int = max(LAGS)) -> DataFrame:
    """A forecast state at every usable date: the last ``tail`` totals up to and including it.

    Used to replay forecasts from past origins. The history is a bounded
    row frame of the tenant's date-ordered window, so no group is collected
    whole.
    """
    w = Window.partitionBy(KEY).orderBy("date")
    history = F.collect_list("total_sales").over(w.rowsBetween(1 - tail, 0))
    return usable.select(KEY, F.col("date").alias("origin"), history.alias("history")).where(
        F.size("history") >= min_values
    )
