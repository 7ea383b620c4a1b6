"""Readers and writers: registry documents as JSON lines, per-tenant CSV folders."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from helpers import daily_frame
from tillcast.operators import tenants
from tillcast.sources.sinks import read_tenant_csv, spread_by_tenant, write_tenant_csv
from tillcast.sources.tables import read_tenant_configs


def test_registry_json_lines(spark, tmp_path):
    # Made-up registry documents: a duplicate tenant, a padded id, a template and a null id.
    docs = [
        {"doc_id": "d1", "client_id": "cafe_one", "status": "active", "updated_at": "2024-01-01T00:00:00"},
        {"doc_id": "d2", "client_id": "cafe_one", "status": "inactive ", "updated_at": "2024-02-01T00:00:00",
         "settings": {"currency": "USD", "max_staff": 9}},
        {"doc_id": "d3", "client_id": " cafe_two", "updated_at": "2024-01-01T00:00:00"},
        {"doc_id": "d4", "client_id": "TEMPLATE_DEFAULT", "updated_at": "2024-01-01T00:00:00"},
        {"doc_id": "d5", "client_id": None, "updated_at": "2024-01-01T00:00:00"},
    ]
    path = tmp_path / "registry.json"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    configs = read_tenant_configs(spark, str(path), fmt="json")
    assert [r.client_id for r in tenants.tenant_scan(configs).collect()] == ["cafe_one"]
    invalid = {(r.doc_id, r.reason) for r in tenants.invalid_tenant_ids(configs).collect()}
    assert invalid == {("d3", "invalid"), ("d4", "invalid"), ("d5", "null")}
    assert configs.where("doc_id = 'd2'").collect()[0].settings.max_staff == 9


def test_tenant_csv_round_trip_and_overwrite_only_written_tenants(spark, tmp_path):
    from tillcast.plans.jobs import DAILY_CSV_SCHEMA
    from tillcast.operators.sales import DAILY_COLUMNS

    start = datetime.date(2024, 1, 1)
    a = daily_frame(spark, "a", start, [1.5, None, 3.25, 4.0])
    b = daily_frame(spark, "b", start, [10.0, 20.0])
    path = str(tmp_path / "daily")
    write_tenant_csv(a.unionByName(b), path, DAILY_COLUMNS[1:], ["date"])
    write_tenant_csv(daily_frame(spark, "b", start, [7.0]), path, DAILY_COLUMNS[1:], ["date"])
    back = read_tenant_csv(spark, path, DAILY_CSV_SCHEMA).select(*DAILY_COLUMNS)
    rows = sorted((r.client_id, r.date, r.total_sales) for r in back.collect())
    assert rows == [("a", start, 1.5), ("a", datetime.date(2024, 1, 3), 3.25), ("a", datetime.date(2024, 1, 4), 4.0),
                    ("b", start, 7.0)]
    files = sorted((tmp_path / "daily" / "client_id=a").glob("*.csv"))
    lines = files[0].read_text().splitlines()
    assert lines[0].startswith("date,total_sales") and lines[1].startswith("2024-01-01")


def test_tenant_folders_are_written_by_several_tasks(spark):
    tenants = spark.range(200).selectExpr("cast(id as string) AS client_id")
    placed = spread_by_tenant(tenants).select("client_id", F.spark_partition_id().alias("task")).collect()
    assert len({r.task for r in placed}) == 4 and len(placed) == 200
