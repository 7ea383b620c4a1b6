"""The weekly run: both models trained, sales forecast and shifts planned for every tenant, with one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import sales
from tillcast.operators.tenants import tenant_scan
from tillcast.plans import sales as sales_plans
from tillcast.plans import staffing as staffing_plans
from tillcast.sources.sinks import cut_lineage

KEY = "client_id"
HORIZON_ROWS, PLAN_ROWS = 7, 21
_COUNTS = ["observed_days", "sales_train_rows", "forecast_rows", "demand_slots", "demand_train_rows", "plan_rows"]


def _counted(rows: DataFrame, name: str, count: str = "1") -> DataFrame:
    """``rows`` as counts named ``name``, so that counts of several tables add up in one aggregation."""
    return rows.select(KEY, F.lit(name).alias("what"), F.expr(count).cast("bigint").alias("n"))


def weekly_run(spark: SparkSession, configs: DataFrame, bills: DataFrame, root: str) -> DataFrame:
    """Trains, forecasts and plans for every tenant to process, and reports what each one got.

    Under ``root`` it writes ``daily_sales`` and ``sales_features`` (CSV per tenant),
    ``models`` and ``published_models``, ``forecast`` and ``plan`` (CSV per tenant) and
    ``run_report``. A later run with the same ``root`` replaces a tenant's files and
    the whole report. Tenants with too short a history are skipped where it does not
    suffice and go on elsewhere; the report has a row for them and for tenants
    without any bill. Bills are read twice: for daily sales and for shifts.
    """
    tenants = cut_lineage(tenant_scan(configs), "tenants")
    chosen = bills.join(tenants, KEY, "left_semi")
    daily = cut_lineage(sales.daily_sales(chosen), "daily")
    shifts = cut_lineage(staffing_plans.activity(chosen), "shifts")

    models = f"{root}/models"
    trained = sales_plans.train_from_daily(spark, daily, sales_plans.SalesOutputs(
        daily_csv=f"{root}/daily_sales", features_csv=f"{root}/sales_features", models=models, published=f"{root}/published_models"))
    forecast = sales_plans.forecast_from_daily(spark, daily, models, f"{root}/forecast")
    demand_trained = staffing_plans.train_from_shifts(spark, shifts, staffing_plans.StaffingOutputs(
        models=models, published=f"{root}/published_models"))
    plan = staffing_plans.plan_from_shifts(shifts, staffing_plans.load_demand_cells(spark, models), f"{root}/plan")

    counts = _counted(daily, "observed_days")
    for part in (_counted(trained, "sales_train_rows", "train_rows"), _counted(forecast, "forecast_rows"),
                 _counted(shifts, "demand_slots"), _counted(demand_trained, "demand_train_rows", "train_rows"),
                 _counted(plan, "plan_rows")):
        counts = counts.unionByName(part)
    sums = counts.groupBy(KEY).agg(*[F.sum(F.when(F.col("what") == name, F.col("n"))).alias(name) for name in _COUNTS])
    report = tenants.join(sums, KEY, "left").fillna(0, _COUNTS)
    sales_status = (F.when(F.col("forecast_rows") == HORIZON_ROWS, "forecast").when(F.col("sales_train_rows") > 0, "trained")
                    .when(F.col("observed_days") > 0, "short_history").otherwise("no_history"))
    staffing_status = (F.when(F.col("plan_rows") == PLAN_ROWS, "planned").when(F.col("demand_slots") > 0, "short_history")
                       .otherwise("no_history"))
    report = report.select(KEY, "observed_days", "sales_train_rows", "forecast_rows", sales_status.alias("sales_status"),
                           "demand_train_rows", "plan_rows", staffing_status.alias("staffing_status"))
    report.write.mode("overwrite").parquet(f"{root}/run_report")
    return spark.read.schema(report.schema).parquet(f"{root}/run_report")
