"""Laws: tenants never influence each other, row order and partitioning do not matter, leak-free
features ignore their own label, and required staff stays within [1, headcount]."""

from __future__ import annotations

import datetime

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import daily_frame
from tillcast.functions.staffing import required_staff
from tillcast.operators import sales
from tillcast.plans import sales as sales_plans
from tillcast.plans import staffing as staffing_plans
from tillcast.plans import jobs

START = datetime.date(2024, 1, 1)


def _series(seed: int, n: int = 120):
    rng = np.random.default_rng(seed)
    return [round(float(v), 2) for v in 100 + 30 * np.sin(np.arange(n) * 2 * np.pi / 7) + rng.normal(0, 10, n)]


def _report(daily):
    split = sales.holdout_split(sales_plans.usable_rows(daily))
    return {r.client_id: (r.train_rows, round(r.mae, 9), round(r.r2, 9))
            for r in sales_plans.training_report(split, sales_plans.fit_sales_model(split)).collect()}


def test_a_tenant_never_depends_on_another(spark):
    a = daily_frame(spark, "a", START, _series(1))
    b = daily_frame(spark, "b", START, _series(2))
    b_changed = daily_frame(spark, "b", START, [v * 3 + 5 for v in _series(3)])
    assert _report(a.unionByName(b))["a"] == _report(a.unionByName(b_changed))["a"] == _report(a)["a"]


def test_row_order_and_partitioning_do_not_matter(spark, dirty_dir):
    bills = jobs._bills(spark, dirty_dir)
    shuffled = bills.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5))
    base = {tuple(r) for r in sales.daily_sales(bills).collect()}
    assert base == {tuple(r) for r in sales.daily_sales(shuffled).collect()}
    dem = staffing_plans.demand_split(bills).collect()
    dem2 = staffing_plans.demand_split(shuffled).collect()
    assert {tuple(r) for r in dem} == {tuple(r) for r in dem2}


def test_train_and_test_rows_are_disjoint_and_complete(spark, dirty_dir):
    usable = sales_plans.usable_rows(jobs._daily(spark, dirty_dir))
    split = sales.holdout_split(usable)
    assert split.count() == usable.count()
    per_tenant = split.groupBy("client_id").agg(F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    assert all(r.t == 7 for r in per_tenant if r.t is not None)


def test_leak_free_features_ignore_their_own_label(spark):
    values = _series(4, 80)
    changed = list(values)
    changed[60] = changed[60] + 1000
    f1 = sales.sales_features(daily_frame(spark, "a", START, values), leak_free=True)
    f2 = sales.sales_features(daily_frame(spark, "a", START, changed), leak_free=True)
    day = START + datetime.timedelta(days=60)
    cols = sales.FEATURE_COLUMNS_IN_TABLE
    r1 = f1.where(F.col("date") == F.lit(day)).select(*cols).collect()[0]
    r2 = f2.where(F.col("date") == F.lit(day)).select(*cols).collect()[0]
    assert tuple(r1) == tuple(r2)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.floats(min_value=-50, max_value=500, allow_nan=False), min_size=1, max_size=30),
    st.floats(min_value=0, max_value=40, allow_nan=False),
    st.integers(min_value=1, max_value=20),
)
def test_required_staff_bounds_and_monotone(spark, predicted, productivity, heads):
    rows = [(float(p), float(productivity), heads) for p in sorted(predicted)]
    df = spark.createDataFrame(rows, "p double, a double, h bigint")
    staff = [r.s for r in df.select(required_staff("p", "a", "h").alias("s"), "p").orderBy("p").collect()]
    known = [s for s in staff if s is not None]
    assert all(1 <= s <= heads for s in known)
    assert known == sorted(known)
