"""Sales forecasts with a range, and how the range did on the latest days.

A day's forecast is the tenant's recent level plus what the weekday usually
adds. The same rule is replayed on earlier days, always a week ahead, and the
spread of its errors there gives the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.time import day_of_week
from tillcast.operators.forecast import HORIZON_DAYS
from tillcast.operators.sales import with_position

KEY = "client_id"
# Tenants with fewer observed dates have too few earlier errors to measure a range by.
MIN_DAYS = 50
# Observed days that make up the level, and those whose errors count.
LEVEL_DAYS, ERROR_DAYS = 28, 182
# A weekday's effect is drawn towards none, as if it had been seen this many more times without any.
PRIOR_DAYS = 2
COVERAGE = 0.8


def forecast_ranges(daily: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Forecast and range of every tenant's ``HORIZON_DAYS`` latest observed dates and as many calendar days after them.

    ``lower_sales`` and ``upper_sales`` enclose ``predicted_sales`` and are meant
    to hold ``coverage`` of the days. The past dates are predicted together from
    the days before the first of them; ``actual_sales`` is null on future days.
    Tenants with fewer than ``MIN_DAYS`` dates are left out.
    """
    tenant = Window.partitionBy(KEY)
    days = with_position(daily.select(KEY, "date", "total_sales")).withColumn("_days", F.max("from_end").over(tenant))
    days = days.where(F.col("_days") >= MIN_DAYS).withColumn("_weekday", day_of_week("date"))

    # Both forecasts at once: ``_held`` latest dates are held back from the history.
    held = F.explode(F.array(F.lit(0), F.lit(HORIZON_DAYS))).alias("_held")
    history = days.select("*", held).withColumn("_age", F.col("from_end") - F.col("_held"))
    history = history.where(F.col("_age").between(1, ERROR_DAYS + LEVEL_DAYS + HORIZON_DAYS - 1))
    by_date = Window.partitionBy(KEY, "_held").orderBy("date")
    level = F.avg("total_sales").over(by_date.rowsBetween(1 - HORIZON_DAYS - LEVEL_DAYS, -HORIZON_DAYS))
    excess = history.withColumn("_excess", F.when(F.col("_age") <= ERROR_DAYS, F.col("total_sales") - level))
    weekday = Window.partitionBy(KEY, "_held", "_weekday")
    effect = F.coalesce(F.sum("_excess").over(weekday), F.lit(0.0)) / (F.count("_excess").over(weekday) + PRIOR_DAYS)
    tail = (1 - coverage) / 2
    error = F.col("_excess") - F.col("_effect")
    models = excess.withColumn("_effect", effect).groupBy(KEY, "_held").agg(
        F.avg(F.when(F.col("_age") <= LEVEL_DAYS, F.col("total_sales"))).alias("_level"),
        F.map_from_entries(F.collect_set(F.struct("_weekday", "_effect"))).alias("_effects"),
        F.percentile(error, F.array(F.lit(tail), F.lit(1 - tail))).alias("_errors"),
        F.max("date").alias("_last"))

    actual = days.where(F.col("from_end") <= HORIZON_DAYS).groupBy(KEY).agg(
        F.collect_list(F.struct("date", F.col("total_sales").alias("actual_sales"))).alias("_past"))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)), lambda k: F.struct(
        F.date_add("_last", k).alias("date"), F.lit(None).cast("double").alias("actual_sales")))
    rows = models.join(actual, KEY).select(
        "*", F.inline(F.when(F.col("_held") == 0, ahead).otherwise(F.col("_past"))))
    predicted = F.col("_level") + F.coalesce(F.try_element_at("_effects", day_of_week("date")), F.lit(0.0))
    return rows.select(
        KEY, "date", "actual_sales", predicted.alias("predicted_sales"),
        (predicted + F.least(F.col("_errors")[0], F.lit(0.0))).alias("lower_sales"),
        (predicted + F.greatest(F.col("_errors")[1], F.lit(0.0))).alias("upper_sales"))
