"""Bill-level operators: time parts, dayparts, data-quality reports and quarantine.

All of them run on the raw ``bills`` table of every tenant. They are narrow
(one pass, no shuffle) except the reports, which aggregate per tenant or per
bill key with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.staffing import OTHER, daypart
from tillcast.functions.time import day_of_week, parse_open_time

BILL_COLUMNS = [
    "client_id",
    "bill_id",
    "business_day",
    "bill_created_by",
    "bill_total",
    "bill_open_date_time",
    "date_key",
    "ingested_at",
]

# A row counts as late when it landed more than this long after the bill opened.
LATE_AFTER_SECONDS = 172800


def with_open_time(bills: DataFrame, source: str = "bill_open_date_time") -> DataFrame:
    """Adds ``open_time`` (parsed, null when invalid), ``bill_date``, ``hour`` and ``day_of_week``."""
    dtype = dict(bills.dtypes)[source]
    parsed = F.col(source).cast("timestamp_ntz") if dtype.startswith("timestamp") else parse_open_time(source)
    return (
        bills.withColumn("open_time", parsed)
        .withColumn("bill_date", F.to_date("open_time"))
        .withColumn("hour", F.hour("open_time"))
        .withColumn("day_of_week", day_of_week("bill_date"))
    )


def bill_time_parts(bills: DataFrame) -> DataFrame:
    """Each bill row with its parsed open time, calendar date, hour and weekday."""
    return with_open_time(bills).select("client_id", "bill_id", "open_time", "bill_date", "hour", "day_of_week")


def bill_dayparts(bills: DataFrame) -> DataFrame:
    """Each bill row with its open hour and daypart ('Other' when the time is missing)."""
    return with_open_time(bills).select("client_id", "bill_id", "hour", daypart("hour").alias("daypart"))


def operating_hours(bills: DataFrame) -> DataFrame:
    """Bill rows opened in Breakfast, Lunch or Dinner: the input of all staffing work."""
    return (
        with_open_time(bills)
        .withColumn("daypart", daypart("hour"))
        .where(F.col("daypart") != OTHER)
        .select(
            "client_id",
            "bill_id",
            F.col("bill_created_by").alias("employee_id"),
            "open_time",
            "bill_date",
            "day_of_week",
            "daypart",
        )
    )


def quarantine(bills: DataFrame) -> DataFrame:
    """Rows that cannot be keyed (null bill_id) or placed in time (invalid open time), with the reason."""
    parsed = parse_open_time("bill_open_date_time")
    reason = F.when(F.col("bill_id").isNull(), F.lit("null_bill_id")).when(parsed.isNull(), F.lit("invalid_open_time"))
    return bills.select(*BILL_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def _distinct_rows(bills: DataFrame) -> DataFrame:
    """Distinct bill rows over all columns with their multiplicity ``copies``.

    Rows are hash-partitioned once on (client_id, ``_spread``), where
    ``_spread`` is the bill id, or a hash of the whole row when the id is
    null, so that both this grouping and the later grouping by bill key reuse
    one shuffle, a large tenant spreads over all partitions, and its rows
    without a bill id do not all land in one task.
    """
    # Hash only non-float columns, so rows equal for grouping (0.0 and -0.0 are
    # equal there) always share a spread value.
    spread = F.coalesce(
        F.col("bill_id"), F.xxhash64("ingested_at", "bill_open_date_time", "bill_created_by", "business_day", "date_key")
    )
    return (
        bills.withColumn("_spread", spread)
        .repartition("client_id", "_spread")
        .groupBy(*BILL_COLUMNS, "_spread")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def validation_report(bills: DataFrame) -> DataFrame:
    """Per tenant, counts of the defects that change forecasting and staffing results."""
    rows = _distinct_rows(bills).withColumn("_open", parse_open_time("bill_open_date_time"))
    copies = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0)))

    late = F.col("_open").isNotNull() & (
        F.col("ingested_at") > F.col("_open") + F.make_dt_interval(secs=F.lit(LATE_AFTER_SECONDS))
    )
    per_key = rows.groupBy("client_id", "bill_id", "_spread").agg(
        F.sum(copies).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(F.col("_open").isNull()).alias("invalid_open_time"),
        weighted(F.col("bill_total").isNull()).alias("null_total"),
        weighted(F.col("bill_total") < 0).alias("negative_total"),
        weighted(F.col("bill_total") == 0).alias("zero_total"),
        weighted(F.col("bill_created_by").isNull()).alias("null_employee"),
        weighted(late).alias("late_rows"),
    )
    null_id = F.col("bill_id").isNull()
    return per_key.groupBy("client_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(null_id, F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("null_bill_id"),
        F.sum("invalid_open_time").cast("bigint").alias("invalid_open_time"),
        F.sum("null_total").cast("bigint").alias("null_total"),
        F.sum("negative_total").cast("bigint").alias("negative_total"),
        F.sum("zero_total").cast("bigint").alias("zero_total"),
        F.sum("null_employee").cast("bigint").alias("null_employee"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count(F.when(~null_id & (F.col("rows") > 1), F.lit(1))).cast("bigint").alias("repeated_ids"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


def duplicate_bill_ids(bills: DataFrame) -> DataFrame:
    """Bill keys delivered more than once: copies, distinct versions and whether the total changed."""
    return (
        _distinct_rows(bills.where(F.col("bill_id").isNotNull()))
        .groupBy("client_id", "bill_id", "_spread")
        .agg(
            F.sum("copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            (F.min("bill_total") != F.max("bill_total")).alias("total_changed"),
        )
        .where(F.col("row_count") > 1)
        .select(
            "client_id",
            "bill_id",
            "row_count",
            "versions",
            "first_ingested_at",
            "last_ingested_at",
            F.coalesce("total_changed", F.lit(False)).alias("total_changed"),
        )
    )
