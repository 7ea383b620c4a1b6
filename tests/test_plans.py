"""Physical plans: pruned scans, pushed filters, no Python on bill rows, broadcast registry joins."""

from __future__ import annotations

import re

import pytest
from tillcast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_daily_sales_reads_only_its_columns(spark, folder):
    plan = _plan(jobs.daily_sales(spark, folder))
    assert "ReadSchema: struct<client_id:string,bill_total:double,bill_open_date_time:string>" in plan


@pytest.mark.parametrize("name", ["daily_sales", "sales_features", "daypart_demand", "bills_validation_report",
                                  "sales_training", "demand_training", "seasonal_naive_forecast"])
def test_no_python_evaluation(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_registry_join_is_broadcast_and_filters_reach_the_scan(spark, folder):
    plan = _plan(jobs.tenant_fanout(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "PushedFilters: [Not(EqualTo(client_id,TEMPLATE_DEFAULT)), IsNotNull(client_id)]" in plan


def test_features_use_one_window_and_one_shuffle_after_the_daily_aggregate(spark, folder):
    plan = _plan(jobs.holdout_split(spark, folder))
    assert len(re.findall(r"Exchange hashpartitioning\(client_id#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(client_id#\d+, bill_date#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange") == 2
