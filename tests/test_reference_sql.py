"""Every job with a reference statement returns exactly the statement's rows."""

import pytest

from offerscope import jobs
from offerscope.reference_sql import available, reference_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, reference_sql(name))
