"""Forecasts for tenants that opened a few weeks ago, from their own level and the weekday pattern of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.time import day_of_week
from tillcast.operators.forecast import HORIZON_DAYS
from tillcast.operators.sales import LAGS, WARMUP_ROWS

KEY = "client_id"
# From this many observed dates on, a tenant has its own model and counts as established.
ESTABLISHED_DAYS = WARMUP_ROWS + max(LAGS)


def weekday_factors(daily: DataFrame, min_days: int = ESTABLISHED_DAYS) -> DataFrame:
    """Sales of each weekday as a multiple of the tenant's mean, over all days of established tenants; 1 where there are none."""
    levels = daily.groupBy(KEY).agg(F.count("*").alias("days"), F.avg("total_sales").alias("mean")).where(
        (F.col("days") >= min_days) & (F.col("mean") > 0))
    seen = daily.join(levels, KEY).groupBy("day_of_week").agg(F.avg(F.col("total_sales") / F.col("mean")).alias("seen"))
    weekdays = daily.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    return weekdays.join(seen, "day_of_week", "left").select("day_of_week", F.coalesce("seen", F.lit(1.0)).alias("factor"))


def new_tenant_forecast(daily: DataFrame, min_days: int = ESTABLISHED_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The ``horizon`` days after the last date of every tenant with fewer than ``min_days`` dates.

    The level of a tenant is what it sold divided by what a tenant of level 1 sells
    on the same weekdays, so a history without weekends isn't taken for a weak one.
    ``predicted_sales`` is null where the other tenants never sell on these weekdays.
    """
    factors = weekday_factors(daily, min_days)
    levels = daily.join(factors, "day_of_week").groupBy(KEY).agg(
        F.count("*").alias("days"), F.max("date").alias("last"), F.try_divide(F.sum("total_sales"), F.sum("factor")).alias("level"))
    dates = levels.where(F.col("days") < min_days).select(
        KEY, "level", F.explode(F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda k: F.date_add("last", k))).alias("date"))
    return dates.withColumn("day_of_week", day_of_week("date")).join(factors, "day_of_week").select(
        KEY, "date", (F.col("level") * F.col("factor")).alias("predicted_sales"))
