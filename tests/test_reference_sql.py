"""Every query with reference SQL returns exactly what DuckDB computes from that SQL."""

import os

import pytest

from sitelake.jobs import job_functions
from sitelake.operators.sql import available, reference_sql
from tests.oracle import assert_same, duck

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    job = job_functions()[name]
    con = duck(root)
    df = job(spark, root)
    assert_same(df, con, reference_sql(name))
    assert len(df.columns) == len(set(df.columns))
