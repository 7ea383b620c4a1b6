"""Structured Streaming jobs that keep daily sales, daypart demand and bill versions current.

Bills (or change records) arrive as Parquet files in a folder. Aggregating
streams keep exact running totals per key in Spark's checkpointed state
store, with no watermark: a bill landing weeks late still updates its own
day, and nothing is dropped for lateness. Every micro-batch emits the keys
it changed with their full current values (update mode), and
``foreachBatch`` writes them into a result table partitioned by month,
rewriting only the months that hold changed keys: a batch mostly touches the
current month, plus the old months of late bills, and one month of all
tenants is one well-sized file rather than a tiny file per tenant. Because
written values are totals rather than increments, a micro-batch replayed
after a restart writes the same values again; the checkpoint makes every
input file count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import schemas
from tillcast.functions.time import calendar_columns, day_of_week
from tillcast.operators.bills import operating_hours, with_open_time
from tillcast.functions.money import to_units, units_to_cents
from tillcast.operators.sales import DAILY_COLUMNS
from tillcast.plans.landing import apply_changes, create_version_table
from tillcast.sources.partitioned import path_exists, rewrite_partitions, touched_rows
from tillcast.sources.sinks import cut_lineage, stages_removed

KEY = "client_id"
RESULT_PARTITIONS = ["month"]


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that ``source`` names: a folder, or a pattern of files and folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _upsert_totals(spark: SparkSession, batch: DataFrame, result_path: str, keys: list[str],
                   schema: T.StructType) -> None:
    """Replaces the rows of ``keys`` present in ``batch`` inside their month partitions.

    The micro-batch is written once to the shared checkpoint root first, so
    the stateful plan behind it is not executed again for each use below.
    """
    with stages_removed(spark):
        updated = cut_lineage(batch.withColumn("month", F.date_format("date", "yyyy-MM")), "stream-batch")
        existing = touched_rows(spark, result_path, schema, updated, RESULT_PARTITIONS)
        kept = existing.join(updated.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updated.select(*[f.name for f in schema.fields]))
        rewrite_partitions(merged, result_path, RESULT_PARTITIONS, "stream-result")


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


DAILY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def run_daily_sales_stream(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Processes every bills file available in ``source`` and stops; rerun to pick up new files."""
    bills = read_file_stream(spark, source, schemas.BILLS, max_files_per_trigger)
    valid = with_open_time(bills.select(KEY, "bill_open_date_time", "bill_total")).where(F.col("bill_date").isNotNull())
    totals = valid.groupBy(KEY, F.col("bill_date").alias("date")).agg(
        F.coalesce(F.sum(to_units(F.col("bill_total"))), F.lit(0).cast("bigint")).alias("amount")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert_totals(spark, batch, result_path, [KEY, "date"], DAILY_RESULT_SCHEMA)

    _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_daily_sales_result(spark: SparkSession, result_path: str) -> DataFrame:
    table = spark.read.schema(DAILY_RESULT_SCHEMA).parquet(result_path)
    return table.select(
        KEY, "date", units_to_cents(F.col("amount")).alias("total_sales"), *calendar_columns("date")
    ).select(*DAILY_COLUMNS)


DEMAND_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("daypart", T.StringType()),
        T.StructField("total_bills", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def run_daypart_demand_stream(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Keeps bills per tenant, date and daypart of operating hours current from a bills file stream."""
    bills = read_file_stream(spark, source, schemas.BILLS, max_files_per_trigger)
    counts = operating_hours(bills).groupBy(KEY, F.col("bill_date").alias("date"), "daypart").agg(
        F.count("bill_id").cast("bigint").alias("total_bills")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert_totals(spark, batch, result_path, [KEY, "date", "daypart"], DEMAND_RESULT_SCHEMA)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_daypart_demand_result(spark: SparkSession, result_path: str) -> DataFrame:
    table = spark.read.schema(DEMAND_RESULT_SCHEMA).parquet(result_path)
    return table.select(KEY, "date", "daypart", "total_bills", day_of_week("date").alias("day_of_week"))


SHIFT_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("daypart", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("bills_per_employee", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)
PRODUCTIVITY_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("daypart", T.StringType()),
        T.StructField("bills", T.LongType()),
        T.StructField("shifts", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def run_employee_shift_stream(spark: SparkSession, source: str, result_path: str, productivity_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Keeps distinct bills per employee and shift current, and with them staff productivity, from a bills file stream.

    A bill sent again must not count twice, in whatever later batch it comes, so
    the state of a shift is the set of its bill ids: a few dozen for one employee.
    Productivity is kept as sums per month, and a batch renews those of the months
    it touches from the shift table, which makes a repeated batch harmless.
    """
    bills = read_file_stream(spark, source, schemas.BILLS, max_files_per_trigger)
    shifts = operating_hours(bills).where(F.col("employee_id").isNotNull()).groupBy(
        KEY, F.col("bill_date").alias("date"), "daypart", "employee_id").agg(
        F.size(F.collect_set("bill_id")).cast("bigint").alias("bills_per_employee"))

    def write(batch: DataFrame, batch_id: int) -> None:
        with stages_removed(spark):
            changed = cut_lineage(batch, "changed-shifts")
            _upsert_totals(spark, changed, result_path, [KEY, "date", "daypart", "employee_id"], SHIFT_RESULT_SCHEMA)
            months = changed.select(F.date_format("date", "yyyy-MM").alias("month"))
            parts = touched_rows(spark, result_path, SHIFT_RESULT_SCHEMA, months, RESULT_PARTITIONS).groupBy(KEY, "month", "daypart").agg(
                F.sum("bills_per_employee").alias("bills"), F.count("*").alias("shifts"))
            rewrite_partitions(parts.select(*PRODUCTIVITY_PARTS_SCHEMA.names), productivity_path, RESULT_PARTITIONS, "productivity")

    _run(shifts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_employee_shift_result(spark: SparkSession, result_path: str) -> DataFrame:
    table = spark.read.schema(SHIFT_RESULT_SCHEMA).parquet(result_path)
    return table.select(KEY, "date", "daypart", "employee_id", "bills_per_employee")


def read_productivity_result(spark: SparkSession, productivity_path: str) -> DataFrame:
    """Average bills per employee and shift, per tenant and daypart."""
    parts = spark.read.schema(PRODUCTIVITY_PARTS_SCHEMA).parquet(productivity_path)
    return parts.groupBy(KEY, "daypart").agg((F.sum("bills") / F.sum("shifts")).alias("avg_bills_per_staff"))


def run_bill_changes_stream(spark: SparkSession, bills: DataFrame, source: str, version_table: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Merges change-feed files into the bill version table as they arrive.

    The version table is created from ``bills`` on the first run; a marker
    written beside it afterwards says that it is whole, and while that is
    missing the next run writes the table anew. Each
    micro-batch is merged in place (latest version per key wins, deletes are
    tombstones), so batches may be split or ordered any way and a replayed
    batch changes nothing.
    """
    marker = f"{version_table.rstrip('/')}-complete"
    if not path_exists(spark, f"{marker}/_SUCCESS"):
        create_version_table(bills, version_table)
        spark.range(1).write.mode("append").parquet(marker)
    changes = read_file_stream(spark, source, schemas.BILL_UPDATES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, version_table, batch)

    _run(changes.writeStream.foreachBatch(write), checkpoint)
