"""The weekly run and the jobs around it, on made-up bills with results worked out by hand."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest

from helpers import bills_frame, daily_frame
from tillcast import schemas
from tillcast.operators import demand, sales
from tillcast.plans import new_tenants, staffing, weekly
from tillcast.plans import sales as sales_plans

D, T = datetime.date, datetime.datetime
START = D(2024, 1, 1)  # a Monday


def _days(client: str, days: int, hour: int = 12, total: float = 10.0) -> list[tuple]:
    return [(client, i, "e1", f"{START + datetime.timedelta(days=i)} {hour:02d}:30:00", total + i % 7) for i in range(days)]


def _configs(spark, clients):
    return spark.createDataFrame([(str(i), c, None, "active", None, None, T(2024, 6, 1)) for i, c in enumerate(clients)],
                                 schemas.TENANT_CONFIGS)


def _files(root: Path) -> set:
    return {str(p.parent.relative_to(root)) for p in root.rglob("part-*") if "models" not in str(p)}


def test_weekly_run_reports_every_tenant_and_replaces_its_last_run(spark, tmp_path):
    # "night" sells outside operating hours only, "short" is too new for any model, "silent" has no bills at all.
    bills = bills_frame(spark, _days("long", 60) + _days("trained", 40) + _days("short", 5) + _days("night", 50, hour=3)
                        + _days("stranger", 60))
    configs = _configs(spark, ["long", "trained", "short", "night", "silent", "silent", None])
    want = {
        ("long", 60, 24, 7, "forecast", 53, 21, "planned"), ("trained", 40, 4, 0, "trained", 33, 21, "planned"),
        ("short", 5, 0, 0, "short_history", 0, 0, "short_history"), ("night", 50, 14, 7, "forecast", 0, 0, "no_history"),
        ("silent", 0, 0, 0, "no_history", 0, 0, "no_history")}
    written = []
    for _ in range(2):
        assert set(map(tuple, weekly.weekly_run(spark, configs, bills, str(tmp_path / "week")).collect())) == want
        written.append((_files(tmp_path / "week"), sum(1 for _ in (tmp_path / "week").rglob("part-*"))))
    assert written[0][0] == written[1][0] and written[0][1] == written[1][1]
    assert {"forecast/client_id=long", "plan/client_id=trained"} <= written[0][0]
    assert spark.read.option("header", True).csv(str(tmp_path / "week/plan")).count() == 42


def test_new_tenants_follow_the_weekdays_of_established_ones(spark):
    # The established tenant sells 1 on weekdays and 3 on Saturdays and Sundays; the new one has only been open on a weekend.
    old = daily_frame(spark, "old", START, [3.0 if i % 7 > 4 else 1.0 for i in range(49)])
    new = daily_frame(spark, "new", D(2024, 3, 2), [60.0, 30.0])
    empty = daily_frame(spark, "empty", START, [0.0] * 50)
    rows = sorted(tuple(r) for r in new_tenants.new_tenant_forecast(old.unionByName(new).unionByName(empty)).collect())
    assert [r[:2] for r in rows] == [("new", D(2024, 3, 4 + k)) for k in range(7)]
    # 90 sold where level 1 sells 2 * 3 / (11 / 7); weekdays sell a third of weekend days.
    assert [r[2] for r in rows] == pytest.approx([15.0] * 5 + [45.0] * 2)
    alone = new_tenants.new_tenant_forecast(new).collect()
    assert [r.predicted_sales for r in alone] == pytest.approx([45.0] * 7)


def test_doubled_sales_double_one_forecast_only(spark):
    frames = [daily_frame(spark, "old", START, [5.0 + i % 7 for i in range(60)]), daily_frame(spark, "b", START, [4.0, 8.0, 1.0])]
    once, twice = (frames[0].unionByName(frames[1]).unionByName(daily_frame(spark, "a", START, [s * v for v in (3, 2, 7, 1)])) for s in (1, 2))
    first, second = ({(r.client_id, r.date): r.predicted_sales for r in new_tenants.new_tenant_forecast(d).collect()} for d in (once, twice))
    assert second == pytest.approx({k: v * (2 if k[0] == "a" else 1) for k, v in first.items()})


def test_features_follow_each_tenants_own_layout(spark):
    bills = bills_frame(spark, [("late", 1, "e", "2024-01-01 12:00:00", 1.0), ("late", 2, "e", "2024-01-01 19:00:00", 1.0),
                                ("early", 1, "e", "2024-01-01 08:00:00", 1.0)])
    shifts = staffing.activity(bills)
    rows = demand.conform_features(demand.future_slots(demand.staffing_origin(shifts)), demand.feature_layouts(shifts)).collect()
    found = {(r.client_id, r.date, r.daypart): (r.feature_names, r.features) for r in rows}
    assert len(rows) == 42
    layout = ["day_of_week", "daypart_Dinner", "daypart_Lunch"]
    assert found["late", D(2024, 1, 2), "Breakfast"] == (layout, [1.0, 0.0, 0.0])
    assert found["late", D(2024, 1, 2), "Lunch"] == (layout, [1.0, 0.0, 1.0])
    assert found["early", D(2024, 1, 8), "Breakfast"] == (["day_of_week", "daypart_Breakfast"], [0.0, 1.0])
    assert found["early", D(2024, 1, 8), "Dinner"] == (["day_of_week", "daypart_Breakfast"], [0.0, 0.0])


def test_backtest_plans_from_earlier_bills_only(spark):
    # Two employees with 4 bills each at lunch on 10 days; on the last 7 of them, the second set of bills is three times as many.
    def bills(copies):
        return bills_frame(spark, [("t", 1000 * day + 10 * n + e, f"e{e}", f"2024-01-{day + 1:02d} 12:00:00", 1.0)
                                   for day in range(10) for e in range(2) for n in range(4 * (copies if day > 2 else 1))])

    for copies in (1, 3):
        rows = staffing.staffing_backtest(staffing.activity(bills(copies))).collect()
        assert sorted(r.date for r in rows) == [D(2024, 1, 4 + k) for k in range(7)]
        assert {(r.total_bills, r.predicted_bills, r.required_staff, r.needed_staff, r.staff_on_shift) for r in rows} == {
            (8 * copies, 8.0, 2, 2, 2)}


def test_printed_report_rounds_the_stored_numbers(spark):
    metrics = spark.createDataFrame([("a", 1091.384, 1673691.9, 1293.705, 0.7855, 0.12915, 0.7855), ("b", 1.005, 0.0, 0.0, None, 2.0, None)],
                                    "client_id string, mae double, mse double, rmse double, r2 double, mape double, confidence_score double")
    assert [tuple(r) for r in sales_plans.metrics_report(metrics).orderBy("client_id").collect()] == [
        ("a", "1091.38", "1673691.90", "1293.70", "0.79", "12.91%", "0.79"), ("b", "1.00", "0.00", "0.00", None, "200.00%", None)]


def test_weeks_follow_the_iso_calendar_at_the_turn_of_the_year(spark):
    bills = bills_frame(spark, [("t", i, "e", f"{d} 12:00:00", 1.0) for i, d in enumerate(["2024-12-29", "2024-12-30", "2021-01-03", "2021-01-04"])])
    assert {str(r.date): r.week_of_year for r in sales.daily_sales(bills).collect()} == {
        "2024-12-29": 52, "2024-12-30": 1, "2021-01-03": 53, "2021-01-04": 1}


def test_design_matrix_holds_the_features_in_model_order(spark):
    daily = daily_frame(spark, "t", START, range(1, 61))
    row = sales.design_matrix(sales_plans.usable_rows(daily)).orderBy("date").first()
    # Day 30 of 1, 2, 3, ...: a Tuesday in January.
    assert (row.date, row.label) == (D(2024, 1, 30), 30.0)
    assert row.features == pytest.approx([1, 1, 29, 23, 16, 27, 23.5, 15.5, 2.160247], rel=1e-6)
