"""Builders of small bills tables for tests; every row here is made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas

LANDED = datetime.datetime(2024, 6, 1, 12, 0, 0)


def bills_frame(spark: SparkSession, rows, ingested=LANDED) -> DataFrame:
    """Rows of (client_id, bill_id, employee, open-time text, total[, ingested_at]) as a raw bills table."""
    full = []
    for r in rows:
        client, bill, employee, opened, total = r[:5]
        at = r[5] if len(r) > 5 else ingested
        full.append((client, bill, None, employee, total, opened, None, at))
    return spark.createDataFrame(full, schemas.BILLS)


def daily_frame(spark: SparkSession, client: str, start: datetime.date, values) -> DataFrame:
    """A daily sales table with ``values`` on consecutive days (None skips a day)."""
    from tillcast.operators.sales import DAILY_COLUMNS

    rows = []
    for i, v in enumerate(values):
        if v is None:
            continue
        d = start + datetime.timedelta(days=i)
        rows.append((client, d, float(v), d.weekday(), d.month, d.day, d.isocalendar()[1]))
    return spark.createDataFrame(
        rows, "client_id string, date date, total_sales double, day_of_week int, month int, day_of_month int, "
        "week_of_year int"
    ).select(*DAILY_COLUMNS)
