"""Ready-to-run jobs over a folder of Parquet tables, one function per report or product.

Each function takes a Spark session and the folder holding ``bills``,
``bill_updates`` and ``tenant_configs`` (``<name>.parquet`` each), reads the
whole tables and returns a DataFrame. Jobs that write (CSV exports, models,
plans, landed tables, streaming results) write under a fresh folder inside
the session's shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillcast.models import cell_mean, counts, linear, store
from tillcast.operators import as_known
from tillcast.operators import bills as bill_ops
from tillcast.operators import demand, forecast, sales, tenants
from tillcast.plans import forecast_range, landing, model_choice, new_tenants, refresh, weekly
from tillcast.plans import sales as sales_plans
from tillcast.plans import staffing as staffing_plans
from tillcast.session import checkpoint_root, run_folder
from tillcast.sources.sinks import cut_lineage, read_tenant_csv, write_tenant_csv
from tillcast.streaming import jobs as stream_jobs
from tillcast.sources.tables import read_bill_updates, read_bills, read_tenant_configs, table_path

KEY = "client_id"


def _bills(spark: SparkSession, folder: str) -> DataFrame:
    return read_bills(spark, table_path(folder, "bills"))


def _configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_tenant_configs(spark, table_path(folder, "tenant_configs"))


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_bill_updates(spark, table_path(folder, "bill_updates"))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales(_bills(spark, folder))


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return sales_plans.usable_rows(_daily(spark, folder))


# Registry and fan-out ---------------------------------------------------------

def tenant_scan(spark: SparkSession, folder: str) -> DataFrame:
    return tenants.tenant_scan(_configs(spark, folder))


def invalid_tenant_ids(spark: SparkSession, folder: str) -> DataFrame:
    return tenants.invalid_tenant_ids(_configs(spark, folder))


def tenant_include(spark: SparkSession, folder: str) -> DataFrame:
    return tenants.tenant_include(_configs(spark, folder))


def tenant_exclude(spark: SparkSession, folder: str) -> DataFrame:
    return tenants.tenant_exclude(_configs(spark, folder))


def tenant_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return tenants.tenant_fanout(_bills(spark, folder), tenants.tenant_scan(_configs(spark, folder)))


def orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    return tenants.orphan_bills(_bills(spark, folder), _configs(spark, folder))


# Bill quality -----------------------------------------------------------------

def bills_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return bill_ops.validation_report(_bills(spark, folder))


def bills_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return bill_ops.quarantine(_bills(spark, folder))


def duplicate_bill_ids(spark: SparkSession, folder: str) -> DataFrame:
    return bill_ops.duplicate_bill_ids(_bills(spark, folder))


def bill_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    return bill_ops.bill_time_parts(_bills(spark, folder))


def daypart(spark: SparkSession, folder: str) -> DataFrame:
    return bill_ops.bill_dayparts(_bills(spark, folder))


def operating_hours(spark: SparkSession, folder: str) -> DataFrame:
    return bill_ops.operating_hours(_bills(spark, folder))


# Daily sales and features -----------------------------------------------------

def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder)


def sales_lags(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_lags(_daily(spark, folder))


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    return sales.rolling_means(_daily(spark, folder))


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    return sales.rolling_std(_daily(spark, folder))


def sales_features(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_features(_daily(spark, folder))


def leak_free_sales_features(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_features(_daily(spark, folder), leak_free=True)


def sales_features_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every past day from the bills that had landed by its midnight, for models that train on what forecasts see."""
    return as_known.sales_features_as_known(_bills(spark, folder))


def drop_warmup(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(spark, folder)


def sales_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.design_matrix(_usable(spark, folder))


def sales_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_gaps(_daily(spark, folder))


def tenant_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return sales.tenant_readiness(_daily(spark, folder))


def last_n_dates(spark: SparkSession, folder: str) -> DataFrame:
    return sales.last_n_dates(_usable(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return sales.holdout_split(_usable(spark, folder)).select(KEY, "date", "total_sales", "is_test")


def history_tail(spark: SparkSession, folder: str) -> DataFrame:
    return sales.history_tail(_usable(spark, folder))


def last_observed_date(spark: SparkSession, folder: str) -> DataFrame:
    return demand.last_observed_date(_bills(spark, folder))


def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return demand.future_dates(demand.last_observed_date(_bills(spark, folder)))


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    daily = _daily(spark, folder)
    return forecast.serving_features(forecast.forecast_state(sales_plans.usable_rows(daily), daily))


def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return sales_plans.seasonal_naive_forecast(_daily(spark, folder))


def moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return sales_plans.moving_average_forecast(_daily(spark, folder))


def seasonal_naive_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sales_plans.seasonal_naive_holdout_metrics(_daily(spark, folder))


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales_plans.metrics_report(sales_plans.seasonal_naive_holdout_metrics(_daily(spark, folder)))


def sales_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's last 7 days predicted one step ahead, by the model with the least absolute error in training."""
    split = cut_lineage(sales.holdout_split(_usable(spark, folder)), "split")
    params = sales_plans.fit_sales_model(split, fit=linear.fit_absolute)
    return sales_plans.holdout_predictions(split, params).select(KEY, "date", "total_sales", "prediction")


# Staffing tables ----------------------------------------------------------------

def _activity(spark: SparkSession, folder: str) -> DataFrame:
    return staffing_plans.activity(_bills(spark, folder))


def daypart_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.daypart_demand(_activity(spark, folder))


def employee_shift(spark: SparkSession, folder: str) -> DataFrame:
    return demand.employee_shift(_activity(spark, folder))


def daypart_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return demand.daypart_productivity(demand.employee_shift(_activity(spark, folder)))


def headcount(spark: SparkSession, folder: str) -> DataFrame:
    return demand.headcount(_activity(spark, folder))


def daypart_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return demand.daypart_one_hot(demand.daypart_demand(_activity(spark, folder)))


def future_slots(spark: SparkSession, folder: str) -> DataFrame:
    return demand.future_slots(demand.last_observed_date(_bills(spark, folder)))


def productivity_join(spark: SparkSession, folder: str) -> DataFrame:
    shifts = _activity(spark, folder)
    slots = demand.future_slots(demand.staffing_origin(shifts))
    productivity = demand.daypart_productivity(demand.employee_shift(shifts))
    return demand.productivity_join(slots, productivity, demand.headcount(shifts)).select(
        KEY, "date", "daypart", "avg_bills_per_staff", "headcount"
    )


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    """The features of every future shift in the layout of its tenant's own demand history."""
    shifts = _activity(spark, folder)
    slots = demand.future_slots(demand.staffing_origin(shifts))
    return demand.conform_features(slots, demand.feature_layouts(shifts))


def cell_mean_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    return staffing_plans.cell_mean_model(_bills(spark, folder)).drop("train_rows")


def demand_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return staffing_plans.demand_holdout_predictions(_bills(spark, folder))


def ridge_demand_training(spark: SparkSession, folder: str) -> DataFrame:
    """Demand holdout metrics of registry tenants with the ridge backend instead of cell means."""
    return staffing_plans.ridge_demand_training(
        sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder))
    )


def cell_mean_demand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return staffing_plans.cell_mean_demand_metrics(_bills(spark, folder))


# End-to-end products --------------------------------------------------------------

def _sales_outputs(spark: SparkSession, job: str) -> sales_plans.SalesOutputs:
    root = run_folder(spark, job)
    return sales_plans.SalesOutputs(
        daily_csv=f"{root}/daily_sales",
        features_csv=f"{root}/sales_features",
        models=f"{root}/models",
        published=f"{root}/published_models",
        forecast_csv=f"{root}/forecast",
        skipped=f"{root}/skipped_tenants",
    )


def sales_training(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return sales_plans.sales_training(spark, _configs(spark, folder), _bills(spark, folder),
                                      _sales_outputs(spark, "sales_training"))


def leak_free_sales_training(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    out = _sales_outputs(spark, "leak_free_sales_training")
    out.daily_csv = out.features_csv = None
    return sales_plans.sales_training(spark, _configs(spark, folder), _bills(spark, folder), out, leak_free=True)


def forecast_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Registry tenants the sales forecast skips, with the reason, so none is dropped silently."""
    configs = _configs(spark, folder)
    daily = sales.daily_sales(sales_plans.selected_bills(configs, _bills(spark, folder)))
    return sales_plans.skipped_tenants(daily, tenants.tenant_scan(configs))


def sales_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive 7-day forecasts replayed from each tenant's recent origins, scored per tenant."""
    return sales_plans.forecast_backtest(_daily(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Trains and saves the sales models, then forecasts from the saved models and reports the tenants skipped."""
    checkpoint_root(spark)
    out = _sales_outputs(spark, "sales_forecast")
    configs = _configs(spark, folder)
    daily = cut_lineage(sales.daily_sales(sales_plans.selected_bills(configs, _bills(spark, folder))), "daily")
    sales_plans.train_from_daily(spark, daily, sales_plans.SalesOutputs(models=out.models))
    sales_plans.forecast_from_daily(spark, daily, out.models, out.forecast_csv)
    sales_plans.skipped_tenants(daily, tenants.tenant_scan(configs)).write.parquet(out.skipped)
    return read_tenant_csv(spark, out.forecast_csv, sales_plans.FORECAST_CSV_SCHEMA).select(
        KEY, "date", "predicted_sales"
    )


def demand_training(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    root = run_folder(spark, "demand_training")
    out = staffing_plans.StaffingOutputs(models=f"{root}/models", published=f"{root}/published_models")
    return staffing_plans.demand_training(spark, _configs(spark, folder), _bills(spark, folder), out)


def _plan_from_saved_model(spark: SparkSession, folder: str, job: str, detailed: bool, buffer: float = 1.0) -> DataFrame:
    checkpoint_root(spark)
    root = run_folder(spark, job)
    chosen = sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder))
    shifts = cut_lineage(staffing_plans.activity(chosen), "shifts")
    out = staffing_plans.StaffingOutputs(models=f"{root}/models", plan=f"{root}/plan")
    staffing_plans.train_from_shifts(spark, shifts, out).count()
    cells = staffing_plans.load_demand_cells(spark, out.models)
    staffing_plans.plan_from_shifts(shifts, cells, out.plan, detailed, buffer=buffer)
    cols = ["date", "daypart", "day_of_week", "predicted_bills", "avg_bills_per_staff", "headcount",
            "required_staff"] if detailed else ["date", "daypart", "predicted_bills", "required_staff"]
    return staffing_plans.read_plan(spark, out.plan, detailed).select(KEY, *cols)


def staffing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Trains and saves the demand models, then plans shifts from the saved models."""
    return _plan_from_saved_model(spark, folder, "staffing_plan", detailed=False)


def cell_mean_staffing_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _plan_from_saved_model(spark, folder, "cell_mean_staffing_plan", detailed=True)


# Demand raised by this factor before staff is rounded up, as a margin for busy days.
SAFETY_BUFFER = 1.1


def staffing_plan_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """The shift plan with a tenth more staff than expected demand asks for, within the tenant's headcount."""
    return _plan_from_saved_model(spark, folder, "staffing_plan_buffer", detailed=True, buffer=SAFETY_BUFFER)


def staffing_plan_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How the shift plan would have done on each tenant's last 7 demand dates."""
    chosen = sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder))
    return staffing_plans.staffing_backtest(cut_lineage(staffing_plans.activity(chosen), "shifts"))


def new_tenant_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the forecasts of tenants too new for a model of their own, as CSV per tenant, and returns them."""
    path = f"{run_folder(spark, 'new_tenant_forecast')}/forecast"
    daily = cut_lineage(sales.daily_sales(sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder))), "daily")
    forecasts = cut_lineage(new_tenants.new_tenant_forecast(daily), "new-tenant-forecast")
    write_tenant_csv(forecasts, path, ["date", "predicted_sales"], ["date"])
    return forecasts


def sales_forecast_range(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the coming week's forecasts with their ranges as CSV per tenant, and returns them with those of the last 7 dates."""
    path = f"{run_folder(spark, 'sales_forecast_range')}/forecast"
    daily = sales.daily_sales(sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder)))
    ranges = cut_lineage(forecast_range.forecast_ranges(daily), "forecast-ranges")
    write_tenant_csv(ranges.where("actual_sales is null"), path, ["date", "predicted_sales", "lower_sales", "upper_sales"], ["date"])
    return ranges


def weekly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Trains, forecasts and plans for every registry tenant and returns the report of the run."""
    return weekly.weekly_run(spark, _configs(spark, folder), _bills(spark, folder), run_folder(spark, "weekly_run"))


def sales_model_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Chooses, stores and publishes the best sales model of every registry tenant, and reports all candidates' errors."""
    root = run_folder(spark, "sales_model_choice")
    daily = cut_lineage(sales.daily_sales(sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder))), "daily")
    return model_choice.choose_sales_model(spark, daily, f"{root}/models", f"{root}/published_models")


def count_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits, stores and publishes the count model of demand for every registry tenant, and returns its expected bills."""
    root = run_folder(spark, "count_demand_model")
    split = staffing_plans.demand_split(sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder)))
    cells = cut_lineage(counts.fit(split.where("not is_test")), "count-model")
    store.save(store.cell_models(cells, store.COUNT_DEMAND_TASK, demand.DEMAND_FEATURES, "counts"), f"{root}/models")
    store.publish(spark, f"{root}/models", f"{root}/published_models", store.COUNT_DEMAND_TASK)
    published = store.load(spark, f"{root}/published_models", store.COUNT_DEMAND_TASK)
    return store.as_cells(published).select(KEY, "day_of_week", "daypart", "predicted_bills")


# Exports and model storage ----------------------------------------------------------

DAILY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField(KEY, T.StringType()),
    ]
)
FEATURES_CSV_SCHEMA = T.StructType(
    DAILY_CSV_SCHEMA.fields[:-1]
    + [T.StructField(c, T.DoubleType()) for c in sales.FEATURE_COLUMNS_IN_TABLE]
    + [T.StructField(KEY, T.StringType())]
)


def daily_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    path = f"{run_folder(spark, 'daily_sales_export')}/daily_sales"
    daily = sales.daily_sales(sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder)))
    write_tenant_csv(daily, path, sales.DAILY_COLUMNS[1:], ["date"])
    return read_tenant_csv(spark, path, DAILY_CSV_SCHEMA).select(*sales.DAILY_COLUMNS)


def sales_features_export(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    path = f"{run_folder(spark, 'sales_features_export')}/sales_features"
    daily = sales.daily_sales(sales_plans.selected_bills(_configs(spark, folder), _bills(spark, folder)))
    feats = sales.sales_features(daily)
    write_tenant_csv(feats, path, [c for c in feats.columns if c != KEY], ["date"])
    return read_tenant_csv(spark, path, FEATURES_CSV_SCHEMA).select(*feats.columns)


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Saves per-tenant sales models with their feature list, loads them back and scores the holdout."""
    checkpoint_root(spark)
    path = f"{run_folder(spark, 'model_save_load')}/models"
    split = sales.holdout_split(_usable(spark, folder))
    params = sales_plans.fit_sales_model(split)
    store.save(store.linear_models(params, store.SALES_TASK, "ridge", sales.SALES_FEATURES), path)
    loaded = store.as_linear_params(store.load(spark, path, store.SALES_TASK, sales.SALES_FEATURES))
    return sales_plans.holdout_predictions(split, loaded).select(KEY, "date", "total_sales", "prediction")


def model_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Trains sales and demand models, publishes both tasks, and lists the published models."""
    checkpoint_root(spark)
    root = run_folder(spark, "model_publish")
    configs, bills = _configs(spark, folder), _bills(spark, folder)
    sales_out = sales_plans.SalesOutputs(models=f"{root}/models", published=f"{root}/published")
    sales_plans.sales_training(spark, configs, bills, sales_out).count()
    demand_out = staffing_plans.StaffingOutputs(models=f"{root}/models", published=f"{root}/published")
    staffing_plans.demand_training(spark, configs, bills, demand_out).count()
    published = spark.read.schema(store.MODEL_SCHEMA).parquet(f"{root}/published")
    return published.select("task", KEY, "kind", "features", "train_rows")


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every tenant's future slots with its saved demand model: one join per tenant."""
    checkpoint_root(spark)
    path = f"{run_folder(spark, 'batch_predict')}/models"
    b = _bills(spark, folder)
    model = staffing_plans.cell_mean_model(b)
    store.save(store.cell_models(model, store.DEMAND_TASK, demand.DEMAND_FEATURES), path)
    cells = staffing_plans.load_demand_cells(spark, path)
    slots = demand.future_slots(demand.last_observed_date(b))
    return cell_mean.predict(slots, cells, output="predicted_bills").select(
        KEY, "date", "daypart", "day_of_week", "predicted_bills"
    )



# Landing, change feed and incremental tables -------------------------------------------

# Bills landed from this time on form the increment of the incremental daily-sales job.
INCREMENT_CUTOFF = "2025-12-01 00:00:00"


def bills_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the bills into a keyed table partitioned by tenant (bad rows quarantined) and reads it back."""
    checkpoint_root(spark)
    root = run_folder(spark, "bills_landing")
    landing.land_bills(_bills(spark, folder), f"{root}/landed", f"{root}/quarantine")
    return landing.read_landed(spark, f"{root}/landed")


def bills_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the bill version table, merges the change feed into it, and returns the current bills."""
    checkpoint_root(spark)
    path = f"{run_folder(spark, 'bills_upsert')}/versions"
    landing.create_version_table(_bills(spark, folder), path)
    landing.apply_changes(spark, path, _updates(spark, folder))
    return landing.read_current_bills(spark, path)


def sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales before and after repeats, corrections and deletions of bills."""
    return landing.sales_restatement(_bills(spark, folder), _updates(spark, folder))


def daily_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stores daily sales of bills landed before the cutoff, then adds the bills landed since."""
    checkpoint_root(spark)
    state = f"{run_folder(spark, 'daily_sales_incremental')}/state"
    bills = _bills(spark, folder)
    landing.update_daily_sales(spark, bills, state, until=INCREMENT_CUTOFF)
    landing.update_daily_sales(spark, bills, state)
    return landing.read_daily_sales(spark, state)


def sales_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stores features and models of the bills landed before the cutoff, then takes in the others and reports the change."""
    state = f"{run_folder(spark, 'sales_model_refresh')}/state"
    configs, bills = _configs(spark, folder), _bills(spark, folder)
    refresh.refresh_sales_models(spark, configs, bills, state, until=INCREMENT_CUTOFF)
    return refresh.refresh_sales_models(spark, configs, bills, state)


def _stream_source(folder: str, table: str) -> str:
    """A pattern for all files of a table, be it one file or a folder of files (a stream takes no single file)."""
    return f"{table_path(folder, table)}*"


def daily_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the bills file through the running daily totals and returns the result table."""
    checkpoint_root(spark)
    root = run_folder(spark, "daily_sales_stream")
    stream_jobs.run_daily_sales_stream(spark, _stream_source(folder, "bills"), f"{root}/result", f"{root}/checkpoint")
    return stream_jobs.read_daily_sales_result(spark, f"{root}/result")


def daypart_demand_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the bills file through the running daypart counts and returns the result table."""
    checkpoint_root(spark)
    root = run_folder(spark, "daypart_demand_stream")
    stream_jobs.run_daypart_demand_stream(spark, _stream_source(folder, "bills"), f"{root}/result",
                                          f"{root}/checkpoint")
    return stream_jobs.read_daypart_demand_result(spark, f"{root}/result")


def employee_shift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the bills through the distinct counts of every employee's shifts and returns the result table."""
    checkpoint_root(spark)
    root = run_folder(spark, "employee_shift_stream")
    stream_jobs.run_employee_shift_stream(spark, _stream_source(folder, "bills"), f"{root}/result", f"{root}/productivity",
                                          f"{root}/checkpoint")
    return stream_jobs.read_employee_shift_result(spark, f"{root}/result")


def bill_changes_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the change feed into the bill version table and returns the current bills."""
    checkpoint_root(spark)
    root = run_folder(spark, "bill_changes_stream_merge")
    stream_jobs.run_bill_changes_stream(spark, _bills(spark, folder), _stream_source(folder, "bill_updates"),
                                        f"{root}/versions", f"{root}/checkpoint")
    return landing.read_current_bills(spark, f"{root}/versions")
