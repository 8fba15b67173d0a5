"""Every query that has a reference statement returns exactly what DuckDB returns.

Runs on the smallest sample and on the sample with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from starmart import jobs
from starmart.plans.sql import available, reference_sql

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_small_sample(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_sample(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, reference_sql(name))
