"""Each job with reference SQL returns the rows the SQL returns (as a multiset)."""

import os

import pytest

from tests.compare import assert_same_bag, duck, spark_rows
from tests.conftest import data_root
from tradewire.plans import reference_sql, reference_sql_names
from tradewire.plans.registry import JOBS

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    df = JOBS[name](spark, d)
    expected = duck(d).execute(reference_sql(name)).fetchall()
    assert_same_bag(spark_rows(df), expected, f"{name}@{folder}")
    assert len(df.columns) == len(set(df.columns))
