"""Readers for the raw tables, always with an explicit schema.

The shared tables are one Parquet dataset each (a file or a folder of files).
Bills of tenants that live in one database table per tenant are read through
JDBC and tagged with their tenant id, so that downstream jobs always see one
DataFrame keyed by ``client_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.tenants import is_valid_tenant_id_text


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_bills(spark: SparkSession, path: str) -> DataFrame:
    """Landed bills of all tenants (one row per delivered bill row)."""
    return spark.read.schema(schemas.BILLS).parquet(path)


def read_bill_updates(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of bills: inserts, updates and deletes."""
    return spark.read.schema(schemas.BILL_UPDATES).parquet(path)


def read_tenant_configs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Tenant registry documents, as Parquet or as JSON lines exported from a document store."""
    reader = spark.read.schema(schemas.TENANT_CONFIGS)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def read_tenant_bill_tables_jdbc(
    spark: SparkSession,
    url: str,
    tenant_ids: Iterable[str],
    properties: dict | None = None,
    table_suffix: str = "_bills",
) -> DataFrame:
    """Union of ``<client_id>_bills`` tables read over JDBC, tagged with their tenant.

    ``tenant_ids`` is the (small) list of registry ids; each must be valid for a
    table name, so an id can never inject SQL into the table reference. Land
    the result into one partitioned table before heavy work: thousands of
    per-tenant JDBC reads in one plan are slow to plan and to run.
    """
    frames = []
    for tenant in tenant_ids:
        if not is_valid_tenant_id_text(tenant):
            raise ValueError(f"tenant id cannot name a table: {tenant!r}")
        raw = spark.read.jdbc(url, f'"{tenant}{table_suffix}"', properties=dict(properties or {}))
        frames.append(
            raw.select(
                F.lit(tenant).alias("client_id"),
                F.col("bill_id").cast("bigint"),
                F.col("business_day").cast("date"),
                F.col("bill_created_by").cast("string"),
                F.col("bill_total").cast("double"),
                F.col("bill_open_date_time").cast("string"),
                F.col("date_key").cast("int"),
                F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"),
            )
        )
    if not frames:
        return spark.createDataFrame([], schemas.BILLS)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
