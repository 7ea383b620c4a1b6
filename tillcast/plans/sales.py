"""Sales jobs: training with holdout scoring, recursive forecasting and their baselines.

The jobs take DataFrames and optional output locations. Bills are reduced
to the daily table once; everything after that (features, split, moments,
forecast state) is tenants × days in size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.metrics import holdout_metrics
from tillcast.models import linear, store
from tillcast.operators import forecast, sales
from tillcast.operators.tenants import tenant_fanout, tenant_scan
from tillcast.sources.sinks import cut_lineage, write_tenant_csv

KEY = "client_id"
METRICS = ["mae", "mse", "rmse", "r2", "mape", "confidence_score"]


@dataclass
class SalesOutputs:
    """Where a sales job writes; any location left as None is skipped."""

    daily_csv: str | None = None
    features_csv: str | None = None
    models: str | None = None
    published: str | None = None
    forecast_csv: str | None = None
    skipped: str | None = None


def selected_bills(configs: DataFrame, bills: DataFrame) -> DataFrame:
    """Bills of the registry tenants that are processed."""
    return tenant_fanout(bills, tenant_scan(configs))


def usable_rows(daily: DataFrame, leak_free: bool = False) -> DataFrame:
    """Feature rows with every feature present."""
    return sales.drop_warmup(sales.sales_features(daily, leak_free))


def holdout_predictions(split: DataFrame, params: DataFrame, features=sales.SALES_FEATURES,
                        weekday_column: str | None = "day_of_week") -> DataFrame:
    """Test rows scored one step ahead on their own features."""
    test = split.where(F.col("is_test"))
    return linear.predict(test, params, features, weekday_column)


def fit_sales_model(split: DataFrame, features=sales.SALES_FEATURES, weekday_column: str | None = "day_of_week",
                    alpha: float = linear.DEFAULT_ALPHA, fit=linear.fit) -> DataFrame:
    """Ridge per tenant on its training rows only, for the least squared error or what ``fit`` aims at."""
    return fit(split.where(~F.col("is_test")), features, "total_sales", alpha, weekday_column)


def training_report(split: DataFrame, params: DataFrame, features=sales.SALES_FEATURES,
                    weekday_column: str | None = "day_of_week") -> DataFrame:
    """train_rows, test_rows and the holdout metrics per tenant with a training row."""
    scored = holdout_predictions(split, params, features, weekday_column)
    metrics = holdout_metrics(scored, actual="total_sales", predicted="prediction")
    return params.select(KEY, "train_rows").join(metrics, KEY).select(KEY, "train_rows", "test_rows", *METRICS)


def sales_training(
    spark: SparkSession,
    configs: DataFrame,
    bills: DataFrame,
    out: SalesOutputs | None = None,
    leak_free: bool = False,
) -> DataFrame:
    """Daily sales and features per tenant, a ridge model per tenant, and its holdout metrics.

    Writes (when ``out`` names locations) the daily table and the feature
    table per tenant as CSV, the models with their feature list, and a
    published copy that replaces only these tenants' models of this task, and
    the tenants without a training row with the reason.
    """
    out = out or SalesOutputs()
    daily = sales.daily_sales(selected_bills(configs, bills))
    if out.daily_csv or out.features_csv or out.models:
        daily = cut_lineage(daily, "daily")
    if out.skipped:
        skipped = skipped_tenants(daily, tenant_scan(configs))
        skipped.where(F.col("reason").isin("no_bills", "no_training_row")).write.parquet(out.skipped)
    return train_from_daily(spark, daily, out, leak_free)


def train_from_daily(spark: SparkSession, daily: DataFrame, out: SalesOutputs | None = None,
                     leak_free: bool = False) -> DataFrame:
    """Sales training from an already built daily table (see :func:`sales_training`)."""
    out = out or SalesOutputs()
    task = store.LEAK_FREE_SALES_TASK if leak_free else store.SALES_TASK
    if out.daily_csv:
        write_tenant_csv(daily, out.daily_csv, sales.DAILY_COLUMNS[1:], ["date"])
    feats = sales.sales_features(daily, leak_free)
    if out.features_csv:
        cols = [c for c in feats.columns if c != KEY]
        write_tenant_csv(feats, out.features_csv, cols, ["date"])
    split = sales.holdout_split(sales.drop_warmup(feats))
    params = fit_sales_model(split)
    if out.models:
        params = cut_lineage(params, "params")
        store.save(store.linear_models(params, task, "ridge", sales.SALES_FEATURES), out.models)
        if out.published:
            store.publish(spark, out.models, out.published, task)
    return training_report(split, params)


def skipped_tenants(daily: DataFrame, tenants: DataFrame | None = None) -> DataFrame:
    """Tenants that cannot train or forecast, with the reason, so they are reported rather than failing.

    With ``tenants`` given, those without any dated bill are listed as ``no_bills``.
    """
    ready = sales.tenant_readiness(daily)
    reason = F.when(~F.col("can_train"), F.lit("no_training_row")).when(~F.col("can_forecast"), F.lit("short_history"))
    skipped = ready.select(KEY, "observed_days", reason.alias("reason")).where(F.col("reason").isNotNull())
    if tenants is None:
        return skipped
    absent = tenants.select(KEY).join(ready.select(KEY), KEY, "left_anti")
    return skipped.unionByName(absent.select(KEY, F.lit(0).cast("bigint").alias("observed_days"), F.lit("no_bills").alias("reason")))


def seasonal_naive_holdout_metrics(daily: DataFrame) -> DataFrame:
    """Holdout metrics of the fixed predictor 'prediction = lag_7'."""
    split = sales.holdout_split(usable_rows(daily))
    return holdout_metrics(split.where(F.col("is_test")), actual="total_sales", predicted="lag_7")


def forecast_with(daily: DataFrame, params: DataFrame, features=sales.SALES_FEATURES) -> DataFrame:
    """Recursive 7-day forecast per tenant that has parameters and a long enough history."""
    state = forecast.forecast_state(usable_rows(daily), daily)
    return forecast.recursive_forecast(state, params, features)


def fixed_forecast(daily: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Recursive forecast with a fixed linear model, e.g. lag_7 or the 7-day mean."""
    state = forecast.forecast_state(usable_rows(daily), daily)
    params = linear.fixed(state.select(KEY), sales.SALES_FEATURES, weights)
    return forecast.recursive_forecast(state, params, sales.SALES_FEATURES)


def forecast_backtest(daily: DataFrame, window: int = 28, horizon: int = forecast.HORIZON_DAYS) -> DataFrame:
    """Replays recursive forecasts from past origins and scores them against what happened.

    Per tenant, a leak-free ridge model is fitted on usable rows before the
    last ``window`` dates (its features end on the previous day, as serving
    features do). Every usable date among the last ``window`` that still has
    ``horizon`` rows after it is an origin: the forecast starts from the 30
    values up to it. Predictions are compared with the daily totals of the
    dates that were open. The lag_7 recursion from the same origins is scored
    alongside as a baseline (``naive_mae``).
    """
    usable = usable_rows(daily)
    positioned = sales.with_position(usable.select(KEY, "date", "total_sales"))
    train = sales.with_position(usable_rows(daily, leak_free=True)).where(F.col("from_end") > window)
    params = linear.fit(train, sales.SALES_FEATURES, "total_sales", linear.DEFAULT_ALPHA, "day_of_week")
    states = forecast.origin_states(positioned.drop("from_end")).join(
        positioned.select(KEY, F.col("date").alias("origin"), "from_end"), [KEY, "origin"]
    ).where((F.col("from_end") > horizon) & (F.col("from_end") <= window))
    states = states.drop("from_end")
    actual = daily.select(KEY, "date", F.col("total_sales").alias("y"))
    model = forecast.recursive_forecast(states, params, sales.SALES_FEATURES, horizon, with_origin=True)
    naive_params = linear.fixed(params.select(KEY), sales.SALES_FEATURES, {"lag_7": 1.0})
    naive = forecast.recursive_forecast(states, naive_params, sales.SALES_FEATURES, horizon, with_origin=True)
    scored = model.join(naive.withColumnRenamed("predicted_sales", "naive"), [KEY, "origin", "date"]).join(
        actual, [KEY, "date"]
    )
    metrics = holdout_metrics(scored, actual="y", predicted="predicted_sales")
    extra = scored.groupBy(KEY).agg(
        F.count_distinct("origin").cast("bigint").alias("origins"),
        F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive_mae"),
    )
    return metrics.join(extra, KEY).select(KEY, "origins", "test_rows", *METRICS, "naive_mae")


def seasonal_naive_forecast(daily: DataFrame) -> DataFrame:
    return fixed_forecast(daily, {"lag_7": 1.0})


def moving_average_forecast(daily: DataFrame) -> DataFrame:
    return fixed_forecast(daily, {"rolling_mean_7": 1.0})


def sales_forecast(
    spark: SparkSession,
    configs: DataFrame,
    bills: DataFrame,
    models_path: str,
    forecast_csv: str | None = None,
    report: list | None = None,
) -> DataFrame:
    """Loads each tenant's saved sales model and forecasts the 7 days after its last bill date.

    Tenants without a model or with too short a history are skipped; pass a
    list as ``report`` to receive the DataFrame of skipped tenants.
    """
    daily = sales.daily_sales(selected_bills(configs, bills))
    if forecast_csv:
        daily = cut_lineage(daily, "daily")
    return forecast_from_daily(spark, daily, models_path, forecast_csv, report)


def forecast_from_daily(spark: SparkSession, daily: DataFrame, models_path: str, forecast_csv: str | None = None,
                        report: list | None = None) -> DataFrame:
    """Forecasting from an already built daily table (see :func:`sales_forecast`)."""
    params = store.as_linear_params(store.load(spark, models_path, store.SALES_TASK, sales.SALES_FEATURES))
    result = forecast_with(daily, params)
    if forecast_csv:
        result = cut_lineage(result, "result")
        write_tenant_csv(result, forecast_csv, ["date", "predicted_sales"], ["date"])
    if report is not None:
        no_model = daily.select(KEY).distinct().join(params.select(KEY), KEY, "left_anti")
        report.append(
            skipped_tenants(daily).select(KEY, "reason").unionByName(
                no_model.select(KEY, F.lit("no_model").alias("reason"))
            )
        )
    return result


def metrics_report(metrics: DataFrame) -> DataFrame:
    """The printed report: each metric at 2 decimals, MAPE as a percentage."""
    from tillcast.functions.report import format_two_decimals, format_percent

    return metrics.select(
        KEY,
        format_two_decimals(F.col("mae")).alias("mae_text"),
        format_two_decimals(F.col("mse")).alias("mse_text"),
        format_two_decimals(F.col("rmse")).alias("rmse_text"),
        format_two_decimals(F.col("r2")).alias("r2_text"),
        format_percent(F.col("mape")).alias("mape_text"),
        format_two_decimals(F.col("confidence_score")).alias("confidence_text"),
    )


FORECAST_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("predicted_sales", T.DoubleType()),
        T.StructField(KEY, T.StringType()),
    ]
)
