"""Hand-computed cases: edge bills, staffing arithmetic, a ramp series and metric values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import bills_frame, daily_frame
from tillcast.functions.staffing import required_staff
from tillcast.models import linear
from tillcast.operators import bills as bill_ops
from tillcast.operators import demand, forecast, sales
from tillcast.plans import sales as sales_plans

D = datetime.date

# Made-up bills around daypart boundaries, with a duplicate id, a null id, a
# null employee, a bad time, an all-null day and a refund at night.
EDGE_BILLS = [
    ("t1", 1, "e1", "2024-01-01 05:59:59", 10.00),
    ("t1", 2, "e1", "2024-01-01 06:00:00", 20.00),
    ("t1", 3, "e1", "2024-01-01 10:59:59", 5.50),
    ("t1", 3, "e1", "2024-01-01 10:59:59", 5.50),
    ("t1", 4, "e2", "2024-01-01 11:00:00", 12.00),
    ("t1", None, "e2", "2024-01-01 12:00:00", 4.00),
    ("t1", 5, None, "2024-01-01 15:59:59", 8.00),
    ("t1", 6, "e3", "not a time", 99.00),
    ("t1", 7, "e2", "2024-01-03 11:30:00", None),
    ("t1", 8, "e4", "2024-01-04 00:30:00", -3.00),
    ("t2", 1, "e1", "2024-01-01 16:00:00", 7.00),
    ("t2", 2, "e1", "2024-01-01 23:59:59", 9.00),
]


@pytest.fixture(scope="module")
def edge(spark):
    return bills_frame(spark, EDGE_BILLS)


def _as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_edge_daily_sales(edge):
    got = _as_set(sales.daily_sales(edge), "client_id", "date", "total_sales")
    assert got == {("t1", D(2024, 1, 1), 65.0), ("t1", D(2024, 1, 3), 0.0), ("t1", D(2024, 1, 4), -3.0),
                   ("t2", D(2024, 1, 1), 16.0)}


def test_edge_demand_productivity_headcount_origin(edge):
    shifts = demand.shift_activity(bill_ops.operating_hours(edge))
    assert _as_set(demand.daypart_demand(shifts), "client_id", "date", "daypart", "total_bills") == {
        ("t1", D(2024, 1, 1), "Breakfast", 3), ("t1", D(2024, 1, 1), "Lunch", 2),
        ("t1", D(2024, 1, 3), "Lunch", 1), ("t2", D(2024, 1, 1), "Dinner", 2)}
    prod = demand.daypart_productivity(demand.employee_shift(shifts))
    assert _as_set(prod, "client_id", "daypart", "avg_bills_per_staff") == {
        ("t1", "Breakfast", 2.0), ("t1", "Lunch", 1.0), ("t2", "Dinner", 2.0)}
    assert _as_set(demand.headcount(shifts), "client_id", "headcount") == {("t1", 3), ("t2", 1)}
    origins = demand.last_observed_date(edge)
    assert _as_set(origins, "client_id", "sales_origin", "staffing_origin") == {
        ("t1", D(2024, 1, 4), D(2024, 1, 3)), ("t2", D(2024, 1, 1), D(2024, 1, 1))}


def test_edge_dayparts(edge):
    parts = {(r["bill_id"], r["daypart"]) for r in bill_ops.bill_dayparts(edge).where("client_id = 't1'").collect()}
    assert (1, "Other") in parts and (2, "Breakfast") in parts and (4, "Lunch") in parts and (6, "Other") in parts
    assert ("Dinner",) in {(r["daypart"],) for r in bill_ops.bill_dayparts(edge).where("client_id = 't2'").collect()}


@pytest.mark.parametrize(
    "predicted, productivity, expected",
    [(4.0, 2.0, 2), (4.1, 2.0, 3), (10.0, 1.0, 3), (-1.0, 1.0, 1), (5.0, None, None), (5.0, 0.0, 3), (0.0, 0.0, None),
     (4.000000000000001, 2.0, 2)],
)
def test_required_staff(spark, predicted, productivity, expected):
    df = spark.createDataFrame([(predicted, productivity, 3)], "p double, a double, h bigint")
    assert df.select(required_staff("p", "a", "h").alias("r")).collect()[0]["r"] == expected


def test_time_parsing(spark):
    # Made-up open-time texts covering every accepted and rejected layout.
    texts = ["2024-01-01 10:00:00", " 2024-01-01T10:00:00.5 ", "2024-01-01 10:00:00.123456", "2024-02-30 10:00:00",
             "2024-01-01 24:00:00", "31/12/2024 19:05", "", None, "1900-01-01 00:00:00", "2024-01-01 10:00:00.1234567",
             "2024-01-01", "2024-01-01 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    from tillcast.functions.time import parse_open_time

    got = [r[0] for r in df.select(parse_open_time("s")).collect()]
    assert got[0] == datetime.datetime(2024, 1, 1, 10)
    assert got[1] == datetime.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert got[2] == datetime.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got[8] == datetime.datetime(1900, 1, 1)
    assert [got[i] for i in (3, 4, 5, 6, 7, 9, 10, 11)] == [None] * 8


RAMP = list(range(1, 61))


def _row(df, date):
    return df.where(F.col("date") == F.lit(date)).collect()[0]


def test_ramp_features(spark):
    daily = daily_frame(spark, "r", D(2024, 1, 1), RAMP)
    feats = sales.sales_features(daily)
    day30 = _row(feats, D(2024, 1, 30))
    assert (day30.lag_1, day30.lag_7, day30.lag_14) == (29, 23, 16)
    assert (day30.rolling_mean_7, day30.rolling_mean_14, day30.rolling_mean_30) == (27.0, 23.5, 15.5)
    assert day30.rolling_std_7 == pytest.approx(2.1602, abs=1e-4)
    assert _row(feats, D(2024, 1, 29)).rolling_mean_30 is None
    usable = sales.drop_warmup(feats)
    assert usable.count() == 31
    split = sales.holdout_split(usable)
    assert split.where("is_test").count() == 7 and split.where("not is_test").count() == 24
    leak_free = sales.drop_warmup(sales.sales_features(daily, leak_free=True))
    day31 = _row(leak_free, D(2024, 1, 31))
    assert (day31.lag_1, day31.lag_7, day31.lag_14) == (30, 24, 17)
    assert (day31.rolling_mean_7, day31.rolling_mean_14, day31.rolling_mean_30) == (27.0, 23.5, 15.5)
    assert leak_free.agg(F.min("date")).collect()[0][0] == D(2024, 1, 31)


def test_row_based_lags_after_a_gap(spark):
    values = list(RAMP)
    values[27] = None
    feats = sales.sales_features(daily_frame(spark, "r", D(2024, 1, 1), values))
    assert _row(feats, D(2024, 1, 30)).lag_7 == 22


def test_ramp_serving_features_and_stub_forecasts(spark):
    daily = daily_frame(spark, "r", D(2024, 1, 1), RAMP)
    state = forecast.forecast_state(sales_plans.usable_rows(daily), daily)
    row = forecast.serving_features(state).collect()[0]
    assert row.date == D(2024, 3, 1) and row.day_of_week == 4
    assert (row.lag_1, row.lag_7, row.lag_14) == (60, 54, 47)
    assert (row.rolling_mean_7, row.rolling_mean_14, row.rolling_mean_30) == (57.0, 53.5, 45.5)
    assert row.rolling_std_7 == pytest.approx(2.1602, abs=1e-4)
    plus_one = linear.fixed(state.select("client_id"), sales.SALES_FEATURES, {"lag_1": 1.0}, intercept=1.0)
    got = forecast.recursive_forecast(state, plus_one, sales.SALES_FEATURES).orderBy("date").collect()
    assert [r.predicted_sales for r in got] == [61.0, 62.0, 63.0, 64.0, 65.0, 66.0, 67.0]
    assert [r.date for r in got] == [D(2024, 3, 1) + datetime.timedelta(days=k) for k in range(7)]
    naive = sales_plans.seasonal_naive_forecast(daily).orderBy("date").collect()
    assert [r.predicted_sales for r in naive] == [54.0, 55.0, 56.0, 57.0, 58.0, 59.0, 60.0]


def test_short_histories(spark):
    daily43 = daily_frame(spark, "r", D(2024, 1, 1), RAMP[:43])
    state = forecast.forecast_state(sales_plans.usable_rows(daily43), daily43)
    assert forecast.serving_features(state).collect()[0].rolling_mean_30 == pytest.approx(36.5)
    daily42 = daily_frame(spark, "r", D(2024, 1, 1), RAMP[:42])
    assert forecast.forecast_state(sales_plans.usable_rows(daily42), daily42).count() == 0
    ready = sales.tenant_readiness(daily42).collect()[0]
    assert not ready.can_forecast and ready.can_train and ready.short_mean is False


def test_align_features_fills_absent_and_drops_extra(spark):
    rows = spark.createDataFrame([("c", D(2024, 1, 1), 2, 1, 7)],
                                 "client_id string, date date, day_of_week int, daypart_Lunch int, extra int")
    out = demand.align_features(rows, demand.DEMAND_FEATURES)
    assert out.columns == ["client_id", "date", *demand.DEMAND_FEATURES]
    assert tuple(out.collect()[0])[2:] == (2, 0, 0, 1)
