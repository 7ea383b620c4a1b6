"""Staffing jobs: demand training with holdout scoring, and the 7-day shift plan.

Demand, productivity, headcount and origins all derive from one
operating-hours bills frame. The model, productivity and headcount tables
are one row per tenant and daypart (or cell) and are joined to the 21 future
slots per tenant; none of those joins touches bill-level rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.metrics import holdout_metrics
from tillcast.functions.staffing import daypart_position, required_staff
from tillcast.models import cell_mean, linear, store
from tillcast.operators import demand
from tillcast.plans.sales import METRICS, selected_bills
from tillcast.sources.sinks import cut_lineage, read_tenant_csv, write_tenant_csv

KEY = "client_id"


@dataclass
class StaffingOutputs:
    """Where a staffing job writes; any location left as None is skipped."""

    models: str | None = None
    published: str | None = None
    plan: str | None = None


def activity(bills: DataFrame) -> DataFrame:
    """Shift activity of the operating-hours bills: the one bill-level pass of staffing."""
    return demand.shift_activity_of_bills(bills)


def demand_split(bills: DataFrame) -> DataFrame:
    """Daypart demand rows with ``is_test`` on each tenant's 7 latest demand dates."""
    return demand.demand_holdout_split(demand.daypart_demand(activity(bills)))


def cell_mean_model(bills: DataFrame) -> DataFrame:
    """The fixed-by-definition demand model per tenant: 21 cells with fallbacks."""
    split = demand_split(bills)
    return cell_mean.fit(split.where(~F.col("is_test")))


def demand_holdout_predictions(bills: DataFrame) -> DataFrame:
    """Each test slot with its actual bills and the cell-mean prediction."""
    split = demand_split(bills)
    model = cell_mean.fit(split.where(~F.col("is_test")))
    test = split.where(F.col("is_test"))
    return cell_mean.predict(test, model).select(KEY, "date", "daypart", "total_bills", "prediction")


def cell_mean_demand_metrics(bills: DataFrame) -> DataFrame:
    """Holdout metrics of the cell-mean demand model per tenant."""
    scored = demand_holdout_predictions(bills)
    return holdout_metrics(scored, actual="total_bills", predicted="prediction")


def demand_training(spark: SparkSession, configs: DataFrame, bills: DataFrame,
                    out: StaffingOutputs | None = None) -> DataFrame:
    """Fits the demand model of every processed tenant, saves and publishes it, and scores its holdout."""
    return train_from_shifts(spark, activity(selected_bills(configs, bills)), out)


def train_from_shifts(spark: SparkSession, shifts: DataFrame, out: StaffingOutputs | None = None) -> DataFrame:
    """Demand training from already built shift activity (see :func:`demand_training`)."""
    out = out or StaffingOutputs()
    split = demand.demand_holdout_split(demand.daypart_demand(shifts))
    if out.models:
        split = cut_lineage(split, "split")
    model = cell_mean.fit(split.where(~F.col("is_test")))
    if out.models:
        model = cut_lineage(model, "model")
        store.save(store.cell_models(model, store.DEMAND_TASK, demand.DEMAND_FEATURES), out.models)
        if out.published:
            store.publish(spark, out.models, out.published, store.DEMAND_TASK)
    scored = cell_mean.predict(split.where(F.col("is_test")), model)
    metrics = holdout_metrics(scored, actual="total_bills", predicted="prediction")
    trained = model.select(KEY, "train_rows").distinct()
    return trained.join(metrics, KEY).select(KEY, "train_rows", "test_rows", *METRICS)


def ridge_demand_training(bills: DataFrame) -> DataFrame:
    """Demand training with the per-tenant ridge backend on the one-hot demand features.

    Weekday effects are added to the numeric weekday, so the model can follow
    a weekly profile; unlike the cell means it has no weekday × daypart
    interaction. Same report as :func:`demand_training`.
    """
    encoded = _encode_split(demand_split(bills))
    params = linear.fit(encoded.where(~F.col("is_test")), demand.DEMAND_FEATURES, "total_bills",
                        weekday_column="day_of_week")
    scored = linear.predict(encoded.where(F.col("is_test")), params, demand.DEMAND_FEATURES, "day_of_week")
    metrics = holdout_metrics(scored, actual="total_bills", predicted="prediction")
    return params.select(KEY, "train_rows").join(metrics, KEY).select(KEY, "train_rows", "test_rows", *METRICS)


def _encode_split(split: DataFrame) -> DataFrame:
    """One-hot demand rows that keep their holdout flag."""
    indicators = [(F.col("daypart") == c.split("_", 1)[1]).cast("int").alias(c) for c in demand.ONE_HOT_COLUMNS]
    return split.select(KEY, "date", "day_of_week", *indicators, "total_bills", "is_test")


def plan_rows(shifts: DataFrame, cells: DataFrame, min_staff: int = 1, buffer: float = 1.0) -> DataFrame:
    """Future slots with predicted bills, productivity, headcount and required staff, from shift activity."""
    slots = demand.future_slots(demand.staffing_origin(shifts))
    predicted = cell_mean.predict(slots, cells, output="predicted_bills")
    productivity = demand.daypart_productivity(demand.employee_shift(shifts))
    staff = demand.headcount(shifts)
    joined = demand.productivity_join(predicted, productivity, staff)
    return joined.withColumn(
        "required_staff", required_staff("predicted_bills", "avg_bills_per_staff", "headcount", min_staff, buffer)
    )


def staffing_plan(spark: SparkSession, configs: DataFrame, bills: DataFrame, cells: DataFrame,
                  plan_path: str | None = None, detailed: bool = False, min_staff: int = 1,
                  buffer: float = 1.0) -> DataFrame:
    """The 21-shift plan per processed tenant from a demand model given as a cell table.

    With ``plan_path`` the plan is written as CSV with a header, one folder
    per tenant, rows sorted by date, then Breakfast, Lunch, Dinner.
    """
    shifts = activity(selected_bills(configs, bills))
    if plan_path:
        shifts = cut_lineage(shifts, "shifts")
    return plan_from_shifts(shifts, cells, plan_path, detailed, min_staff, buffer)


def plan_from_shifts(shifts: DataFrame, cells: DataFrame, plan_path: str | None = None,
                     detailed: bool = False, min_staff: int = 1, buffer: float = 1.0) -> DataFrame:
    """The shift plan from already built shift activity (see :func:`staffing_plan`).

    ``buffer`` scales predicted demand before rounding up (1.1 plans 10% extra);
    ``min_staff`` is the lower bound of every shift.
    """
    rows = plan_rows(shifts, cells, min_staff, buffer)
    cols = ["date", "daypart", "day_of_week", "predicted_bills", "avg_bills_per_staff", "headcount",
            "required_staff"] if detailed else ["date", "daypart", "predicted_bills", "required_staff"]
    if plan_path:
        rows = cut_lineage(rows, "rows")
        write_tenant_csv(rows, plan_path, cols, ["date", daypart_position("daypart")])
    return rows.select(KEY, *cols)


def staffing_backtest(shifts: DataFrame) -> DataFrame:
    """Plans each tenant's last 7 demand dates from what was known before them, beside what they turned out to need.

    ``required_staff`` follows from predicted, ``needed_staff`` from actual bills, both
    with the productivity and headcount of earlier dates only; ``staff_on_shift``
    counts the employees who were there. Tenants without earlier demand have no rows.
    """
    split = demand.demand_holdout_split(demand.daypart_demand(shifts))
    test = split.where(F.col("is_test"))
    earlier = shifts.join(test.groupBy(KEY).agg(F.min("date").alias("_cut")), KEY).where(F.col("date") < F.col("_cut")).drop("_cut")
    predicted = cell_mean.predict(test, cell_mean.fit(split.where(~F.col("is_test"))), output="predicted_bills")
    known = demand.productivity_join(predicted, demand.daypart_productivity(demand.employee_shift(earlier)), demand.headcount(earlier))
    present = shifts.groupBy(KEY, "date", "daypart").agg(F.count("employee_id").alias("staff_on_shift"))
    staff = {name: required_staff(F.col(bills).cast("double"), "avg_bills_per_staff", "headcount").alias(name)
             for name, bills in (("required_staff", "predicted_bills"), ("needed_staff", "total_bills"))}
    return known.join(present, [KEY, "date", "daypart"]).select(
        KEY, "date", "daypart", "total_bills", "predicted_bills", *staff.values(), "staff_on_shift")


PLAN_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("daypart", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("predicted_bills", T.DoubleType()),
        T.StructField("avg_bills_per_staff", T.DoubleType()),
        T.StructField("headcount", T.LongType()),
        T.StructField("required_staff", T.LongType()),
        T.StructField(KEY, T.StringType()),
    ]
)


def read_plan(spark: SparkSession, path: str, detailed: bool = False) -> DataFrame:
    """Reads a written plan back (CSV with header, one folder per tenant)."""
    fields = [f for f in PLAN_CSV_SCHEMA.fields
              if detailed or f.name in ("date", "daypart", "predicted_bills", "required_staff", KEY)]
    return read_tenant_csv(spark, path, T.StructType(fields))


def load_demand_cells(spark: SparkSession, models_path: str) -> DataFrame:
    """Cell table of the saved demand models."""
    return store.as_cells(store.load(spark, models_path, store.DEMAND_TASK, demand.DEMAND_FEATURES))
