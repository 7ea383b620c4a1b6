"""Features as they were known at the time, and forecasts with ranges, on made-up bills worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql.types import StructField, StructType

from helpers import daily_frame
from tillcast import schemas
from tillcast.operators import as_known, sales
from tillcast.plans import forecast_range, jobs

D, T = datetime.date, datetime.datetime
START = D(2024, 1, 1)


def _landed(spark, rows):
    """Bills of (client, open day number, total, landing day number); a landing day of None was not recorded."""
    def at(day, hour):
        return T.combine(START, datetime.time(hour)) + datetime.timedelta(days=day)
    nullable = StructType([StructField(f.name, f.dataType) for f in schemas.BILLS.fields])
    full = [dict(client_id=c, bill_id=i, bill_total=t, bill_open_date_time=None if d is None else str(at(d, 12)),
                 ingested_at=None if landed is None else at(landed, 0 if landed > (d or 0) else 13))
            for i, (c, d, t, landed) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.BILLS.fields) for r in full], nullable)


def test_a_day_sees_only_what_had_landed_before_it(spark):
    # Day 0 gets 5 more at the midnight that starts day 2: day 2 does not see them, day 3 does. Day 1 lands on day 3, too late
    # for days 2 and 3.
    bills = _landed(spark, [("a", 0, 10.0, 0), ("a", 0, 5.0, 2), ("a", 1, 7.0, 3), ("a", 2, 1.0, 2), ("a", 3, 2.0, 3),
                            ("a", 4, 3.0, 4), ("a", 4, 9.0, None), ("a", 5, None, 5), ("a", None, 99.0, 0)])
    rows = {(r.date - START).days: (r.total_sales, r.lag_1, r.rolling_mean_7) for r in
            as_known.sales_features_as_known(bills).collect()}
    assert rows == {0: (15.0, None, None), 1: (7.0, 10.0, None), 2: (1.0, 10.0, None), 3: (2.0, 1.0, None), 4: (3.0 + 9.0, 2.0, None),
                    5: (0.0, 3.0, None)}


def test_bills_that_land_at_once_give_the_leak_free_features(spark):
    bills = _landed(spark, [(c, d, float(d * d % 31), d) for c in "ab" for d in range(0, 120, 1 + (c == "b"))])
    got = as_known.sales_features_as_known(bills)
    want = sales.sales_features(sales.daily_sales(bills), leak_free=True).select(*got.columns)
    for a, b in zip(sorted(map(tuple, got.collect())), sorted(map(tuple, want.collect())), strict=True):
        assert a == pytest.approx(b)


def test_days_that_stay_unknown_for_long_push_the_windows_back(spark):
    # Days 10 to 99 land on day 200 only, so day 100 looks back to days 0 to 9.
    bills = _landed(spark, [("a", d, float(d), 200 if 10 <= d < 100 else d) for d in range(101)])
    row = as_known.sales_features_as_known(bills).where("date = date'2024-04-10'").first()
    assert (row.total_sales, row.lag_1, row.lag_7, row.lag_14, row.rolling_mean_7) == (100.0, 9.0, 3.0, None, 6.0)


def test_ranges_follow_the_errors_of_earlier_weeks(spark):
    steady = daily_frame(spark, "steady", START, [10.0] * 60)
    short = daily_frame(spark, "short", START, [10.0] * 49)
    # Every second day sells 20 more. Weekdays swap sides from week to week, so the forecast lies in the middle.
    swinging = daily_frame(spark, "swinging", START, [100.0 + 20 * (i % 2) for i in range(70)])
    rows = forecast_range.forecast_ranges(steady.unionByName(short).unionByName(swinging)).orderBy("client_id", "date").collect()
    assert [(r.client_id, (r.date - START).days) for r in rows] == [("steady", d) for d in range(53, 67)] + [
        ("swinging", d) for d in range(63, 77)]
    assert {tuple(r)[2:] for r in rows[:7]} == {(10.0, 10.0, 10.0, 10.0)}
    assert {tuple(r)[2:] for r in rows[7:14]} == {(None, 10.0, 10.0, 10.0)}
    for r in rows[14:]:
        assert r.predicted_sales == pytest.approx(110, abs=3)
        assert (r.lower_sales, r.upper_sales) == pytest.approx((100, 120), abs=5)


def test_past_forecasts_ignore_the_days_they_predict(spark):
    totals = [float(50 + i * i % 17) for i in range(80)]
    before, after = (
        {r.date: tuple(r)[3:] for r in forecast_range.forecast_ranges(daily_frame(spark, "a", START, t)).collect()}
        for t in (totals, totals[:-7] + [9999.0] * 7))
    past = [START + datetime.timedelta(days=d) for d in range(73, 80)]
    assert [before[d] for d in past] == [after[d] for d in past]
    assert before[START + datetime.timedelta(days=80)] != after[START + datetime.timedelta(days=80)]


def test_ranges_hold_about_four_days_in_five(spark, dirty_dir):
    rows = jobs.sales_forecast_range(spark, dirty_dir).where("actual_sales is not null").collect()
    held = [r.lower_sales <= r.actual_sales <= r.upper_sales for r in rows]
    assert len(held) >= 100 and 0.6 <= sum(held) / len(held) <= 0.95
