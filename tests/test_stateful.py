"""Streaming, incremental and merge jobs: batch splits, restarts and replays change nothing."""

from __future__ import annotations

import datetime
from pathlib import Path

from helpers import bills_frame
from tillcast import schemas
from tillcast.operators import bills as bill_ops
from tillcast.operators import demand, sales
from tillcast.session import checkpoint_root
from tillcast.streaming import jobs as stream_jobs

T = datetime.datetime

# Made-up bills landing over three days, one of them weeks late for its date,
# with a repeated row and rows that have no valid time.
ROWS = [
    ("a", 1, "e1", "2024-03-01 09:00:00", 10.0, T(2024, 3, 1, 10)),
    ("a", 2, "e2", "2024-03-01 12:00:00", 5.25, T(2024, 3, 1, 13)),
    ("a", 2, "e2", "2024-03-01 12:00:00", 5.25, T(2024, 3, 1, 13)),
    ("b", 1, None, "2024-03-01 20:00:00", None, T(2024, 3, 1, 21)),
    ("a", 3, "e1", "2024-03-02 07:00:00", -2.5, T(2024, 3, 2, 8)),
    ("b", 2, "e9", "not a time", 1.0, T(2024, 3, 2, 9)),
    ("a", 4, "e1", "2024-03-01 18:00:00", 7.0, T(2024, 3, 20, 9)),
    ("b", 3, "e9", "2024-03-03 02:00:00", 3.0, T(2024, 3, 20, 10)),
]


def _write_files(spark, groups, folder, scratch):
    """Writes each group of rows as one Parquet file into ``folder``, named in arrival order."""
    folder.mkdir(parents=True, exist_ok=True)
    start = len(list(folder.glob("*.parquet")))
    for i, rows in enumerate(groups):
        out = scratch / f"g{start + i}"
        bills_frame(spark, rows).coalesce(1).write.parquet(str(out))
        next(out.glob("*.parquet")).rename(folder / f"{start + i:04d}.parquet")


def _by_landing_day(rows):
    days = sorted({r[5].date() for r in rows})
    return [[r for r in rows if r[5].date() == d] for d in days]


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_sales_stream_matches_batch_across_batches_and_restart(spark, tmp_path):
    source, scratch = tmp_path / "in", tmp_path / "scratch"
    first, late = ROWS[:6], ROWS[6:]
    _write_files(spark, _by_landing_day(first), source, scratch)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    stream_jobs.run_daily_sales_stream(spark, str(source), result, ckpt, max_files_per_trigger=1)
    # A second run with the same checkpoint and no new file must not count anything twice.
    stream_jobs.run_daily_sales_stream(spark, str(source), result, ckpt, max_files_per_trigger=1)
    partial = stream_jobs.read_daily_sales_result(spark, result)
    assert _rows(partial, "client_id", "date", "total_sales") == _rows(
        sales.daily_sales(bills_frame(spark, first)), "client_id", "date", "total_sales")
    _write_files(spark, _by_landing_day(late), source, scratch)
    stream_jobs.run_daily_sales_stream(spark, str(source), result, ckpt, max_files_per_trigger=1)
    full = stream_jobs.read_daily_sales_result(spark, result)
    assert _rows(full, "client_id", "date", "total_sales") == _rows(
        sales.daily_sales(bills_frame(spark, ROWS)), "client_id", "date", "total_sales")


def test_daypart_demand_stream_matches_batch(spark, tmp_path):
    source = tmp_path / "in"
    _write_files(spark, [[row] for row in ROWS], source, tmp_path / "scratch")
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    stream_jobs.run_daypart_demand_stream(spark, str(source), result, ckpt, max_files_per_trigger=2)
    got = stream_jobs.read_daypart_demand_result(spark, result)
    want = demand.daypart_demand(demand.shift_activity(bill_ops.operating_hours(bills_frame(spark, ROWS))))
    cols = ("client_id", "date", "daypart", "total_bills", "day_of_week")
    assert _rows(got, *cols) == _rows(want, *cols)


def test_employee_shift_stream_counts_a_bill_once_in_any_batch(spark, tmp_path):
    # Besides the rows above: a bill sent again later, once for the same employee and once for another, and codes that differ in case.
    again = [("a", 1, "e1", "2024-03-01 09:30:00", 10.0, T(2024, 3, 21)), ("a", 1, "e2", "2024-03-01 09:00:00", 10.0, T(2024, 3, 22)),
             ("a", None, "e3", "2024-03-01 09:00:00", 1.0, T(2024, 3, 22)), ("a", 9, "E1", "2024-03-01 09:00:00", 1.0, T(2024, 3, 23))]
    source, result, parts, ckpt = (str(tmp_path / name) for name in ("in", "result", "productivity", "ckpt"))
    for rows in (ROWS, again):
        _write_files(spark, _by_landing_day(rows), tmp_path / "in", tmp_path / "scratch")
        stream_jobs.run_employee_shift_stream(spark, source, result, parts, ckpt, max_files_per_trigger=2)
    want = demand.employee_shift(demand.shift_activity(bill_ops.operating_hours(bills_frame(spark, ROWS + again))))
    cols = ("client_id", "date", "daypart", "employee_id", "bills_per_employee")
    assert _rows(stream_jobs.read_employee_shift_result(spark, result), *cols) == _rows(want, *cols)
    assert _rows(stream_jobs.read_productivity_result(spark, parts), "client_id", "daypart", "avg_bills_per_staff") == _rows(
        demand.daypart_productivity(want), "client_id", "daypart", "avg_bills_per_staff")


def _updates(spark, rows):
    full = [(c, b, kind, at, None if kind == "delete" else datetime.date(2024, 3, 1), emp,
             None if kind == "delete" else total, None if kind == "delete" else text, None)
            for c, b, kind, at, emp, total, text in rows]
    return spark.createDataFrame(full, schemas.BILL_UPDATES)


def _staged_folders(spark) -> set:
    return set(Path(checkpoint_root(spark).removeprefix("file:"), "tillcast").glob("stage-*"))
