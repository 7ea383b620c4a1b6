"""Daypart demand, staff productivity and the slots of a shift plan.

All staffing tables come from the operating-hours bills. Demand and shift
counts are grouped aggregations with map-side partial aggregation; exact
distinct counts are planned by Spark as a two-level aggregation, so no
tenant's bills ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.staffing import DAYPARTS, OTHER, daypart
from tillcast.functions.time import day_of_week
from tillcast.operators.bills import with_open_time
from tillcast.operators.sales import HOLDOUT_DATES

KEY = "client_id"
HORIZON_DAYS = 7
# One-hot columns of the demand model, in the order the model reads them.
ONE_HOT_COLUMNS = ["daypart_Breakfast", "daypart_Dinner", "daypart_Lunch"]
DEMAND_FEATURES = ["day_of_week", *ONE_HOT_COLUMNS]


def shift_activity(operating: DataFrame) -> DataFrame:
    """One row per tenant, date, daypart and employee code (null included) in operating hours.

    ``bill_rows`` counts rows with a non-null bill id, repeats included;
    ``distinct_bills`` counts distinct bill ids. Every staffing table (demand,
    productivity, headcount, staffing origin) derives from this one
    aggregation, so a staffing job scans the bills once; the distinct count is
    planned as a two-level aggregation keyed first by bill id, which spreads a
    large tenant over all tasks.
    """
    return operating.groupBy(KEY, F.col("bill_date").alias("date"), "daypart", "employee_id").agg(
        F.count("bill_id").cast("bigint").alias("bill_rows"),
        F.count_distinct("bill_id").cast("bigint").alias("distinct_bills"),
    )


def shift_activity_of_bills(bills: DataFrame) -> DataFrame:
    """:func:`shift_activity` of the operating-hours rows of raw bills, parsing each open time once.

    Rows outside operating hours are grouped too and their groups dropped
    after the aggregation; filtering them first would make Spark parse every
    open time again inside the filter.
    """
    timed = with_open_time(bills.select(KEY, "bill_id", "bill_created_by", "bill_open_date_time"))
    return (
        timed.withColumn("daypart", daypart("hour"))
        .groupBy(KEY, F.col("bill_date").alias("date"), "daypart", F.col("bill_created_by").alias("employee_id"))
        .agg(
            F.count("bill_id").cast("bigint").alias("bill_rows"),
            F.count_distinct("bill_id").cast("bigint").alias("distinct_bills"),
            F.max(F.col("daypart") != OTHER).alias("_in_hours"),
        )
        .where(F.col("_in_hours"))
        .drop("_in_hours")
    )


def daypart_demand(activity: DataFrame) -> DataFrame:
    """Bills per tenant, date and daypart: non-null bill ids counted with repeats."""
    return (
        activity.groupBy(KEY, "date", "daypart")
        .agg(F.sum("bill_rows").cast("bigint").alias("total_bills"))
        .withColumn("day_of_week", day_of_week("date"))
    )


def employee_shift(activity: DataFrame) -> DataFrame:
    """Distinct bills each employee opened per tenant, date and daypart (null employees left out)."""
    return activity.where(F.col("employee_id").isNotNull()).select(
        KEY, "date", "daypart", "employee_id", F.col("distinct_bills").alias("bills_per_employee")
    )


def daypart_productivity(shifts: DataFrame) -> DataFrame:
    """Plain mean of bills per employee-slot, per tenant and daypart."""
    return shifts.groupBy(KEY, "daypart").agg(F.avg("bills_per_employee").alias("avg_bills_per_staff"))


def headcount(activity: DataFrame) -> DataFrame:
    """Distinct employee codes per tenant in operating hours; a null code counts as one more."""
    return activity.groupBy(KEY).agg(F.count_distinct(F.struct("employee_id")).cast("bigint").alias("headcount"))


def staffing_origin(activity: DataFrame) -> DataFrame:
    """The latest operating-hours bill date per tenant."""
    return activity.groupBy(KEY).agg(F.max("date").alias("staffing_origin"))


def daypart_one_hot(demand: DataFrame) -> DataFrame:
    """Demand rows encoded for the model: numeric weekday and one indicator per daypart."""
    indicators = [(F.col("daypart") == c.split("_", 1)[1]).cast("int").alias(c) for c in ONE_HOT_COLUMNS]
    return demand.select(KEY, "date", "day_of_week", *indicators, "total_bills")


def align_features(rows: DataFrame, features, keep=(KEY, "date")) -> DataFrame:
    """Conforms encoded rows to a stored feature list: absent columns are 0, extra ones dropped.

    Scoring rows may lack an indicator (a daypart never seen) or carry extra
    ones; the model reads exactly its stored list, in its order, after the
    ``keep`` columns.
    """
    present = set(rows.columns)
    cols = [F.col(c) if c in present else F.lit(0).alias(c) for c in features]
    return rows.select(*[c for c in keep if c in present], *cols)


def feature_layouts(demand: DataFrame) -> DataFrame:
    """The demand features each tenant's own history has: the weekday, and an indicator for every daypart it ever had."""
    seen = demand.groupBy(KEY).agg(F.collect_set(F.concat(F.lit("daypart_"), F.col("daypart"))).alias("_seen"))
    names = F.filter(F.array(*map(F.lit, DEMAND_FEATURES)), lambda c: (c == "day_of_week") | F.array_contains("_seen", c))
    return seen.select(KEY, names.alias("feature_names"))


def conform_features(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Slots with the values of their tenant's features, in the order in which its layout names them.

    A slot of a daypart that the tenant never had is 0 in every indicator.
    """
    own = F.concat(F.lit("daypart_"), F.col("daypart"))
    value = lambda name: F.when(name == "day_of_week", F.col("day_of_week").cast("double")).otherwise((name == own).cast("double"))
    return slots.join(layouts, KEY).select(KEY, "date", "daypart", "feature_names", F.transform("feature_names", value).alias("features"))


def demand_holdout_split(rows: DataFrame, n: int = HOLDOUT_DATES) -> DataFrame:
    """Marks rows on each tenant's n latest distinct demand dates as test rows."""
    w = Window.partitionBy(KEY).orderBy(F.col("date").desc())
    return rows.withColumn("is_test", F.dense_rank().over(w) <= n)


def last_observed_date(bills: DataFrame) -> DataFrame:
    """Forecast origins: the latest bill date (sales) and latest operating-hours bill date (staffing)."""
    timed = with_open_time(bills.select(KEY, "bill_open_date_time")).where(F.col("bill_date").isNotNull())
    in_hours = daypart("hour") != OTHER
    return timed.groupBy(KEY).agg(
        F.max("bill_date").alias("sales_origin"),
        F.max(F.when(in_hours, F.col("bill_date"))).alias("staffing_origin"),
    )


def future_dates(origins: DataFrame, origin: str = "sales_origin", horizon: int = HORIZON_DAYS) -> DataFrame:
    """The ``horizon`` calendar days after each tenant's origin, with weekday and month."""
    return (
        origins.where(F.col(origin).isNotNull())
        .select(KEY, origin, F.posexplode(F.sequence(F.lit(1), F.lit(horizon))).alias("_pos", "step"))
        .withColumn("date", F.date_add(origin, F.col("step")))
        .select(KEY, F.col("step").cast("int"), "date", day_of_week("date").alias("day_of_week"), F.month("date").alias("month"))
    )


def future_slots(origins: DataFrame, origin: str = "staffing_origin", horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per tenant the ``horizon`` days after the staffing origin times the three dayparts.

    ``slot`` numbers rows in plan order: by date, then Breakfast, Lunch, Dinner.
    """
    days = future_dates(origins, origin, horizon)
    parts = F.posexplode(F.array(*[F.lit(d) for d in DAYPARTS])).alias("_dp", "daypart")
    return days.select(KEY, "step", "date", "day_of_week", parts).select(
        KEY,
        "date",
        "daypart",
        ((F.col("step") - 1) * len(DAYPARTS) + F.col("_dp") + 1).cast("int").alias("slot"),
        "day_of_week",
    )


def productivity_join(slots: DataFrame, productivity: DataFrame, staff: DataFrame) -> DataFrame:
    """Each future slot with its daypart productivity (null when unseen) and the tenant's headcount."""
    return slots.join(productivity, [KEY, "daypart"], "left").join(staff, KEY, "left")
