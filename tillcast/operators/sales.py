"""Daily sales and the lag / rolling features of the sales model.

Bills are first reduced to one row per tenant and calendar date (a partial
and a final hash aggregation). Every window afterwards runs on that daily
table, partitioned by tenant and ordered by date, so its size is days per
tenant however many bills a tenant has. Windows count rows, not calendar
days: after a closed day, lag_7 comes from a different weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.money import to_units, units_to_cents
from tillcast.functions.time import calendar_columns
from tillcast.operators.bills import with_open_time

KEY = "client_id"
LAGS = (1, 7, 14)
MEAN_WINDOWS = (7, 14, 30)
STD_WINDOW = 7
# Rows per tenant lost to feature warm-up: the 30-row mean needs 29 earlier rows.
WARMUP_ROWS = max(MEAN_WINDOWS) - 1
HOLDOUT_DATES = 7
HISTORY_TAIL = 30

DAILY_COLUMNS = ["client_id", "date", "total_sales", "day_of_week", "month", "day_of_month", "week_of_year"]
FEATURE_COLUMNS_IN_TABLE = [
    "lag_1",
    "lag_7",
    "rolling_mean_7",
    "rolling_std_7",
    "lag_14",
    "rolling_mean_14",
    "rolling_mean_30",
]
# The sales model reads features by position, in this order.
SALES_FEATURES = [
    "day_of_week",
    "month",
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_mean_14",
    "rolling_mean_30",
    "rolling_std_7",
]


def _by_date() -> Window:
    return Window.partitionBy(KEY).orderBy("date")


def daily_sales(bills: DataFrame) -> DataFrame:
    """Total bill amount per tenant and calendar date of the open time, with calendar attributes.

    Rows without a valid open time are left out; every other row counts,
    refunds and repeats included. An all-null day sums to 0. Only observed
    dates appear. Amounts are summed as integer micro-units, so the total
    does not depend on row order, then rounded to cents.
    """
    # Rows without a valid time form one null-date group per tenant, dropped
    # after the aggregation: a filter on the parsed date before it would make
    # Spark parse every open time twice (once in the filter, once for the key).
    daily = (
        with_open_time(bills.select(KEY, "bill_open_date_time", "bill_total"))
        .groupBy(KEY, F.col("bill_date").alias("date"))
        .agg(F.sum(to_units(F.col("bill_total"))).alias("_total"), F.count("bill_date").alias("_dated"))
        .where(F.col("_dated") > 0)
    )
    return daily.select(KEY, "date", units_to_cents(F.col("_total")).alias("total_sales"), *calendar_columns("date"))


def _full_frame_mean(values: Column, frame: Window, n: int) -> Column:
    return F.when(F.count(values).over(frame) == n, F.avg(values).over(frame))


def feature_columns(leak_free: bool = False) -> dict[str, Column]:
    """Lag and rolling feature expressions over the tenant's date-ordered rows.

    Rolling frames include the current row by default. With ``leak_free`` they
    end on the previous row, so no feature contains its own row's sales.
    A feature is null until its frame is full.
    """
    w = _by_date()
    y = F.col("total_sales")

    def frame(n):
        return w.rowsBetween(-n, -1) if leak_free else w.rowsBetween(1 - n, 0)

    cols = {f"lag_{n}": F.lag(y, n).over(w) for n in LAGS}
    for n in MEAN_WINDOWS:
        cols[f"rolling_mean_{n}"] = _full_frame_mean(y, frame(n), n)
    std_frame = frame(STD_WINDOW)
    cols[f"rolling_std_{STD_WINDOW}"] = F.when(
        F.count(y).over(std_frame) == STD_WINDOW, F.stddev_samp(y).over(std_frame)
    )
    return cols


def sales_lags(daily: DataFrame) -> DataFrame:
    cols = feature_columns()
    return daily.select(KEY, "date", "total_sales", *[cols[f"lag_{n}"].alias(f"lag_{n}") for n in LAGS])


def rolling_means(daily: DataFrame) -> DataFrame:
    cols = feature_columns()
    names = [f"rolling_mean_{n}" for n in MEAN_WINDOWS]
    return daily.select(KEY, "date", *[cols[c].alias(c) for c in names])


def rolling_std(daily: DataFrame) -> DataFrame:
    cols = feature_columns()
    name = f"rolling_std_{STD_WINDOW}"
    return daily.select(KEY, "date", cols[name].alias(name))


def sales_features(daily: DataFrame, leak_free: bool = False) -> DataFrame:
    """The daily table plus every lag and rolling feature, warm-up rows included (null features)."""
    cols = feature_columns(leak_free)
    return daily.select(*DAILY_COLUMNS, *[cols[c].alias(c) for c in FEATURE_COLUMNS_IN_TABLE])


def drop_warmup(features: DataFrame) -> DataFrame:
    """Rows with every feature present: the rows usable for training and forecasting."""
    return features.dropna()


def with_position(usable: DataFrame) -> DataFrame:
    """Adds ``from_end``: 1 for a tenant's latest usable date, 2 for the one before, ...

    It reuses the date-ascending order of the feature window, so it adds
    neither a shuffle nor a sort.
    """
    w = _by_date()
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return usable.withColumn("from_end", (F.count(F.lit(1)).over(everything) - F.row_number().over(w) + 1).cast("int"))


def last_n_dates(usable: DataFrame, n: int = HOLDOUT_DATES) -> DataFrame:
    """The n latest distinct usable dates per tenant, rank 1 the latest."""
    return (
        with_position(usable.select(KEY, "date"))
        .where(F.col("from_end") <= n)
        .select(KEY, "date", F.col("from_end").alias("rank"))
    )


def holdout_split(usable: DataFrame, n: int = HOLDOUT_DATES) -> DataFrame:
    """Usable rows with ``is_test`` marking the tenant's n latest dates; every column kept."""
    return with_position(usable).withColumn("is_test", F.col("from_end") <= n).drop("from_end")


def design_matrix(usable: DataFrame, features=SALES_FEATURES) -> DataFrame:
    """Feature vector (doubles, fixed order) and label per usable row."""
    return usable.select(
        KEY,
        "date",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col("total_sales").alias("label"),
    )


def history_tail(usable: DataFrame, n: int = HISTORY_TAIL) -> DataFrame:
    """The n latest usable daily totals per tenant, from_end 1 the latest."""
    return (
        with_position(usable.select(KEY, "date", "total_sales"))
        .where(F.col("from_end") <= n)
        .select(KEY, "date", "from_end", "total_sales")
    )


def sales_gaps(daily: DataFrame) -> DataFrame:
    """Per tenant: first and last date, observed days, missing calendar days and the longest gap."""
    w = _by_date()
    gaps = daily.select(KEY, "date").withColumn(
        "_gap", F.coalesce(F.datediff("date", F.lag("date", 1).over(w)) - 1, F.lit(0))
    )
    return gaps.groupBy(KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("observed_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_days"),
        F.max("_gap").cast("bigint").alias("longest_gap_days"),
    )


def tenant_readiness(daily: DataFrame) -> DataFrame:
    """Per tenant, whether its history is long enough to train and to forecast."""
    min_forecast_days = WARMUP_ROWS + max(LAGS)
    counts = daily.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("observed_days"))
    usable = F.greatest(F.col("observed_days") - WARMUP_ROWS, F.lit(0)).cast("bigint")
    test = F.least(F.lit(HOLDOUT_DATES).cast("bigint"), F.col("usable_rows"))
    return (
        counts.withColumn("usable_rows", usable)
        .withColumn("test_rows", test)
        .withColumn("train_rows", F.col("usable_rows") - F.col("test_rows"))
        .select(
            KEY,
            "observed_days",
            "usable_rows",
            "train_rows",
            "test_rows",
            (F.col("train_rows") > 0).alias("can_train"),
            (F.col("observed_days") >= min_forecast_days).alias("can_forecast"),
            ((F.col("observed_days") >= min_forecast_days) & (F.col("usable_rows") < max(MEAN_WINDOWS))).alias(
                "short_mean"
            ),
        )
    )
