"""Jobs read whole tables in every layout, survive stops and report what they leave out; all bills here are made up."""

from __future__ import annotations

import datetime
import os
import time

import pytest

from helpers import bills_frame, daily_frame
from tillcast import schemas
from tillcast.operators import sales
from tillcast.plans import jobs
from tillcast.plans import sales as sales_plans

T = datetime.datetime
ROWS = [("a", i, "e1", f"2024-03-{1 + i % 9:02d} 12:00:00", 1.5 * i, T(2024, 3, 10, i % 24)) for i in range(60)]


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols or df.columns) for r in df.collect())


@pytest.fixture
def layouts(spark, tmp_path):
    """The same tables as single files and as folders of files."""
    updates = spark.createDataFrame(
        [("a", i, "update", T(2024, 4, 1), datetime.date(2024, 3, 1), "e2", 99.0, "2024-03-01 12:00:00", None) for i in range(5)],
        schemas.BILL_UPDATES)
    single, parted = tmp_path / "single", tmp_path / "parted"
    single.mkdir()
    for name, df in (("bills", bills_frame(spark, ROWS)), ("bill_updates", updates)):
        df.repartition(3).write.parquet(str(parted / f"{name}.parquet"))
        df.coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("*.parquet")).rename(single / f"{name}.parquet")
    return str(single), str(parted)


@pytest.mark.parametrize("job,batch", [(jobs.daily_sales_stream, jobs.daily_sales), (jobs.daypart_demand_stream, jobs.daypart_demand),
                                       (jobs.bill_changes_stream_merge, jobs.bills_upsert)])
def test_stream_jobs_read_files_and_folders_alike(spark, layouts, job, batch):
    want = batch(spark, layouts[0])
    for folder in layouts:
        assert _rows(job(spark, folder), *want.columns) == _rows(want)


@pytest.fixture
def driver_in_tokyo(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    yield
    os.environ.pop("TZ")
    time.tzset()


def test_every_selected_tenant_is_forecast_or_reported(spark):
    start = datetime.date(2024, 1, 1)
    daily = daily_frame(spark, "long", start, [100.0 + i % 7 for i in range(90)]).unionByName(daily_frame(spark, "short", start, [1.0] * 5))
    chosen = spark.createDataFrame([("long",), ("short",), ("silent",)], "client_id string")
    skipped = {r.client_id: (r.observed_days, r.reason) for r in sales_plans.skipped_tenants(daily, chosen).collect()}
    assert skipped == {"short": (5, "no_training_row"), "silent": (0, "no_bills")}


def test_amounts_that_are_no_numbers_count_as_missing(spark):
    bills = bills_frame(spark, [("a", 1, "e", "2024-03-01 12:00:00", float("nan")), ("a", 2, "e", "2024-03-01 12:00:00", 2.5),
                                ("a", 3, "e", "2024-03-01 12:00:00", float("inf"))])
    assert sales.daily_sales(bills).first().total_sales == 2.5
