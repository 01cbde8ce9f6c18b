"""Every report that has a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from clickcart import jobs
from clickcart.plans.reference import reference_sql, reference_sql_names

from .compare import assert_same_rows, duck_rows, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_mid, name):
    got_cols, got = spark_rows(getattr(jobs, name)(spark, sf_mid))
    want_cols, want = duck_rows(reference_sql(name), sf_mid)
    assert_same_rows(got_cols, got, want_cols, want)
    assert got, f"{name} returned no rows"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows")
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    want_cols, want = duck_rows(reference_sql(name), folder)
    assert_same_rows(got_cols, got, want_cols, want)
