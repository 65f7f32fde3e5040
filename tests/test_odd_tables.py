"""Every job with reference SQL, on the small tables with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tallyspark import jobs
from tallyspark.plans.sql import available, reference_sql


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_on_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name), rel=1e-7)
