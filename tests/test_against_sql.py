"""Every job with expected-result SQL returns exactly the rows the SQL returns (order aside)."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from eventkiln.plans.catalog import EXPECTED_SQL, JOBS
from tests.compare import diff, duck, duck_rows, spark_rows

SF = os.environ.get("TEST_SF", "sf0.01")


@pytest.fixture(scope="module")
def con(data_root):
    return duck(os.path.join(data_root, SF))


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, data_root, con, name):
    df = JOBS[name](spark, os.path.join(data_root, SF))
    got = spark_rows(df)
    want = duck_rows(con, EXPECTED_SQL[name])
    assert len(got) > 0
    assert len(got) == len(want), diff(got, want)
    assert Counter(got) == Counter(want), diff(got, want)
