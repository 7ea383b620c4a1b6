"""Jobs on a few made-up bills and registry documents, against results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from helpers import bills_frame
from tillcast import schemas
from tillcast.plans import jobs

D, T = datetime.date, datetime.datetime
LANDED = T(2024, 4, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """``steady`` has one bill a day for 45 days, worth 1, 2, ... 45; ``gappy`` has odd rows and is not registered."""
    steady = [("steady", i, "e1", f"{D(2024, 1, 1) + datetime.timedelta(days=i - 1)} 12:30:00", float(i)) for i in range(1, 46)]
    gappy = [
        ("gappy", 1, "e1", "2024-03-01 09:00:00", 10.0, T(2024, 3, 1, 10)),
        ("gappy", 1, "e1", "2024-03-01 09:00:00", 12.0, T(2024, 3, 2, 10)),
        ("gappy", 2, "e2", "2024-03-02 12:00:00", -4.0, T(2024, 3, 2, 13)),
        ("gappy", 2, "e2", "2024-03-02 12:00:00", -4.0, T(2024, 3, 2, 13)),
        ("gappy", 3, None, "2024-03-06 18:00:00", 0.0, T(2024, 3, 9, 18)),
        ("gappy", 4, "e2", "2024-03-08 18:00:00", None, T(2024, 3, 8, 19)),
        ("gappy", None, "e2", "2024-03-08 19:00:00", 1.0, T(2024, 3, 8, 20)),
        ("gappy", 5, "e2", "08/03/2024", 2.0, T(2024, 3, 8, 21)),
    ]
    path = tmp_path_factory.mktemp("tables")
    bills_frame(spark, steady + gappy, LANDED).write.parquet(str(path / "bills.parquet"))
    registry = [(str(i), c, None, "active", None, None, LANDED) for i, c in enumerate(
        ["steady", "steady", None, "demo_sandbox", "TEMPLATE_DEFAULT", "bayside_taqueria_flagship", "Demo_Sandbox"])]
    spark.createDataFrame(registry, schemas.TENANT_CONFIGS).write.parquet(str(path / "tenant_configs.parquet"))
    return str(path)


def _rows(df, *cols, tenant=None):
    return sorted(tuple(r[c] for c in cols) for r in df.collect() if tenant is None or r["client_id"] == tenant)


def test_latest_dates_and_history(spark, folder):
    last = D(2024, 2, 14)
    days = [last - datetime.timedelta(days=i) for i in range(16)]
    assert _rows(jobs.last_n_dates(spark, folder), "client_id", "rank", "date") == [
        ("steady", i + 1, days[i]) for i in range(7)]
    assert _rows(jobs.history_tail(spark, folder), "client_id", "from_end", "date", "total_sales") == [
        ("steady", i + 1, days[i], 45.0 - i) for i in range(16)]


def test_gaps_between_observed_dates(spark, folder):
    cols = ("client_id", "first_date", "last_date", "observed_days", "missing_days", "longest_gap_days")
    assert _rows(jobs.sales_gaps(spark, folder), *cols) == [
        ("gappy", D(2024, 3, 1), D(2024, 3, 8), 4, 4, 3), ("steady", D(2024, 1, 1), D(2024, 2, 14), 45, 0, 0)]


def test_coming_dates_and_shifts(spark, folder):
    dates = [(k, D(2024, 2, 14) + datetime.timedelta(days=k)) for k in range(1, 8)]
    assert _rows(jobs.future_dates(spark, folder), "step", "date", "day_of_week", "month", tenant="steady") == [
        (k, d, d.weekday(), 2) for k, d in dates]
    slots = [(3 * (k - 1) + i, d, part) for k, d in dates for i, part in enumerate(("Breakfast", "Lunch", "Dinner"), 1)]
    assert _rows(jobs.future_slots(spark, folder), "slot", "date", "daypart", tenant="steady") == slots
    # One employee serves one bill at lunch each day, and nothing is known of the other shifts.
    assert _rows(jobs.productivity_join(spark, folder).fillna(-1.0), "date", "daypart", "avg_bills_per_staff", "headcount",
                 tenant="steady") == sorted((d, part, 1.0 if part == "Lunch" else -1.0, 1) for _, d, part in slots)


def test_shifts_as_indicator_columns(spark, folder):
    cols = ("date", "daypart_Breakfast", "daypart_Dinner", "daypart_Lunch", "total_bills")
    assert _rows(jobs.daypart_one_hot(spark, folder), *cols, tenant="steady") == [
        (D(2024, 1, 1) + datetime.timedelta(days=i), 0, 0, 1, 1) for i in range(45)]


def test_moving_average_feeds_on_its_own_predictions(spark, folder):
    values = [float(v) for v in range(39, 46)]
    for _ in range(7):
        values.append(sum(values[-7:]) / 7)
    found = _rows(jobs.moving_average_forecast(spark, folder), "client_id", "date", "predicted_sales")
    assert [r[:2] for r in found] == [("steady", D(2024, 2, 15 + k)) for k in range(7)]
    assert [r[2] for r in found] == pytest.approx(values[7:])


def test_registry_choices(spark, folder):
    assert _rows(jobs.tenant_include(spark, folder), "client_id") == [("bayside_taqueria_flagship",)]
    assert _rows(jobs.tenant_exclude(spark, folder), "client_id") == [
        ("Demo_Sandbox",), ("bayside_taqueria_flagship",), ("steady",)]
    assert _rows(jobs.orphan_bills(spark, folder), "client_id", "bill_rows", "first_ingested_at", "last_ingested_at") == [
        ("gappy", 8, T(2024, 3, 1, 10), T(2024, 3, 9, 18))]


def test_repeated_bills_and_quarantine(spark, folder):
    assert _rows(jobs.duplicate_bill_ids(spark, folder), "client_id", "bill_id", "row_count", "versions", "total_changed") == [
        ("gappy", 1, 2, 2, True), ("gappy", 2, 2, 1, False)]
    assert _rows(jobs.bills_quarantine(spark, folder), "client_id", "bill_total", "reason") == [
        ("gappy", 1.0, "null_bill_id"), ("gappy", 2.0, "invalid_open_time")]
    landed = [r for r in jobs.bills_landing(spark, folder).collect() if r.client_id == "gappy"]
    assert sorted((r.bill_id, r.employee_id, r.bill_total, r.bill_open_date_time) for r in landed) == [
        (1, "e1", 12.0, T(2024, 3, 1, 9)), (2, "e2", -4.0, T(2024, 3, 2, 12)),
        (3, None, 0.0, T(2024, 3, 6, 18)), (4, "e2", None, T(2024, 3, 8, 18))]


def test_validation_counts(spark, folder):
    report = {r.client_id: r.asDict() for r in jobs.bills_validation_report(spark, folder).collect()}
    assert report["gappy"] == {
        "client_id": "gappy", "rows": 8, "null_bill_id": 1, "invalid_open_time": 1, "null_total": 1, "negative_total": 2,
        "zero_total": 1, "null_employee": 1, "repeated_rows": 1, "repeated_ids": 2, "late_rows": 1}
