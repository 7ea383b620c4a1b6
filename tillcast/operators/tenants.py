"""Tenant selection from the registry, and fan-out of the shared bills table.

The registry holds one or more documents per tenant. It is small next to the
bills, so joins against it are planned as broadcasts when Spark's size
estimate allows and fall back to a shuffle join when the registry is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.tenants import is_valid_tenant_id

# Registry ids that are never processed: the configuration template.
DEFAULT_EXCLUDE = ("TEMPLATE_DEFAULT",)
# Ids left out of a plain listing by default: the template and the demo tenant.
LISTING_EXCLUDE = ("TEMPLATE_DEFAULT", "demo_sandbox")
# Tenant selected by default when one named tenant is wanted.
DEFAULT_INCLUDE = ("bayside_taqueria_flagship",)


def registry_ids(configs: DataFrame) -> DataFrame:
    """Distinct non-null client_ids of the registry, as stored."""
    return configs.select("client_id").where(F.col("client_id").isNotNull()).distinct()


def tenant_scan(configs: DataFrame, exclude: Sequence[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """Tenants to process: distinct ids that are valid table names and not excluded."""
    ids = configs.select("client_id").where(F.col("client_id").isNotNull() & is_valid_tenant_id("client_id"))
    if exclude:
        ids = ids.where(~F.col("client_id").isin(list(exclude)))
    return ids.distinct()


def invalid_tenant_ids(configs: DataFrame) -> DataFrame:
    """Registry documents whose id is missing ('null') or cannot form a table name ('invalid')."""
    reason = F.when(F.col("client_id").isNull(), F.lit("null")).when(
        ~is_valid_tenant_id("client_id"), F.lit("invalid")
    )
    return configs.select("doc_id", "client_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def tenant_include(configs: DataFrame, include: Sequence[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Registry tenants whose id equals one of ``include`` exactly."""
    return registry_ids(configs).where(F.col("client_id").isin(list(include)))


def tenant_exclude(configs: DataFrame, exclude: Sequence[str] = LISTING_EXCLUDE) -> DataFrame:
    """Registry tenants except the ``exclude`` list, with no validity check."""
    ids = registry_ids(configs)
    if exclude:
        ids = ids.where(~F.col("client_id").isin(list(exclude)))
    return ids


def tenant_fanout(bills: DataFrame, tenants: DataFrame) -> DataFrame:
    """Bills rows of the selected tenants, unchanged, so one job serves all of them."""
    return bills.join(tenants.select("client_id"), "client_id", "left_semi")


def orphan_bills(bills: DataFrame, configs: DataFrame) -> DataFrame:
    """Tenants with bills but no registry document, with their row counts and landing span."""
    per_tenant = bills.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("bill_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_tenant.join(registry_ids(configs), "client_id", "left_anti")
