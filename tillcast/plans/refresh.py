"""Keeping stored sales features and models current as bills land, late ones included.

A bill changes its day's total, and a day's total enters the features of that day
and of the tenant's next 29 observed days. Only these rows are computed anew, and
only the models of their tenants are fitted again. The feature table is written
last: a run that stopped before finds the same days changed and does its work again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.models import store
from tillcast.operators import sales
from tillcast.operators.tenants import tenant_scan
from tillcast.plans import landing
from tillcast.plans import sales as sales_plans
from tillcast.sources.partitioned import read_table, rewrite_partitions, touched_rows
from tillcast.sources.sinks import cut_lineage, stages_removed

KEY = "client_id"
# All tenants of a calendar month share a folder, which a change in that month rewrites.
PARTITIONS = ["period"]
FEATURES_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField("date", T.DateType()), T.StructField("total_sales", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in sales.DAILY_COLUMNS[3:]]
    + [T.StructField(c, T.DoubleType()) for c in sales.FEATURE_COLUMNS_IN_TABLE]
    + [T.StructField("period", T.StringType())])


def affected_features(daily: DataFrame, stored: DataFrame) -> DataFrame:
    """The feature rows that differ from ``stored`` because their own day or one of the 29 before it has changed."""
    order = Window.partitionBy(KEY).orderBy("date")
    reach = sales.WARMUP_ROWS
    known = stored.select(KEY, "date", F.col("total_sales").alias("_stored"))
    marked = (daily.join(known, [KEY, "date"], "left")
              .withColumn("_changed", ~F.col("_stored").eqNullSafe(F.col("total_sales")))
              .withColumn("_affected", F.max("_changed").over(order.rowsBetween(-reach, 0)))
              # An affected row needs the days before it, so those are kept until its features are computed.
              .withColumn("_needed", F.max("_affected").over(order.rowsBetween(0, reach))).where("_needed"))
    flags = marked.where("_affected").select(KEY, "date")
    return sales.sales_features(marked.select(*sales.DAILY_COLUMNS)).join(flags, [KEY, "date"], "left_semi")


def read_features(spark: SparkSession, state: str) -> DataFrame:
    """The stored feature table, with the rows and columns of :func:`tillcast.operators.sales.sales_features`."""
    return read_table(spark, f"{state}/features", FEATURES_SCHEMA).drop("period")


def refresh_sales_models(spark: SparkSession, configs: DataFrame, bills: DataFrame, state: str, until: str | None = None) -> DataFrame:
    """Takes in bills landed since the last run (before ``until``, if given) and reports what that changed per tenant.

    ``state`` holds the daily totals with the landing time up to which they count
    bills, the ``features`` of all tenants, and ``models`` and ``published_models`` of
    the tenants to process. The report has a row for each of these with an affected
    feature row: how many there are, the first one's date, and the new model's
    errors (null without a training row). Taking in the same bills again gives none.
    """
    landing.update_daily_sales(spark, bills, f"{state}/totals", until)
    with stages_removed(spark) as keep:
        daily = cut_lineage(landing.read_daily_sales(spark, f"{state}/totals"), "daily")
        stored = read_features(spark, state)
        fresh = cut_lineage(affected_features(daily, stored).withColumn("period", F.date_format("date", "yyyy-MM")), "fresh-features")
        changes = fresh.join(tenant_scan(configs), KEY, "left_semi").groupBy(KEY).agg(
            F.count("*").alias("affected_rows"), F.min("date").alias("first_affected_date"))
        changes = cut_lineage(changes, "changed-tenants")

        current = stored.join(changes.select(KEY), KEY, "left_semi").join(fresh.select(KEY, "date"), [KEY, "date"], "left_anti").unionByName(
            fresh.drop("period").join(changes.select(KEY), KEY, "left_semi"))
        split = cut_lineage(sales.holdout_split(sales.drop_warmup(current)), "split")
        params = cut_lineage(sales_plans.fit_sales_model(split), "params")
        store.save(store.linear_models(params, store.SALES_TASK, "ridge", sales.SALES_FEATURES), f"{state}/models")
        store.publish(spark, f"{state}/models", f"{state}/published_models", store.SALES_TASK, params)
        errors = sales_plans.training_report(split, params).select(KEY, "train_rows", "test_rows", "mae", "r2")
        report = keep(changes.join(errors, KEY, "left").fillna(0, ["train_rows", "test_rows"]), "refresh-report")

        months = touched_rows(spark, f"{state}/features", FEATURES_SCHEMA, fresh, PARTITIONS)
        merged = months.join(fresh.select(KEY, "date"), [KEY, "date"], "left_anti").unionByName(fresh)
        rewrite_partitions(merged.select(*FEATURES_SCHEMA.names), f"{state}/features", PARTITIONS, "features")
    return report
