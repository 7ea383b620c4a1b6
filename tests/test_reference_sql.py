"""Every job with reference SQL returns exactly the SQL's rows on the dirty test tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from tillcast.plans import jobs, reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_matches_reference_sql(spark, dirty_dir, name):
    expected = duckdb_result(dirty_dir, reference_sql.ALL[name])
    assert_same_rows(getattr(jobs, name)(spark, dirty_dir), expected)
