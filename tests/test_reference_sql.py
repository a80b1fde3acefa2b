"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tickwise.plans import jobs, reference_sql
from tests.conftest import assert_same_rows, data_dir, duck

APPROX_DOUBLE = {"vwap_bands"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.queries()))
def test_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    expected = duck(tables, reference_sql.queries()[name])
    got = getattr(jobs, name)(spark, tables)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sliding_vwap_matches_reference_sql(spark, folder):
    tables = data_dir(folder)
    expected = duck(tables, reference_sql.SLIDING_VWAP_CLOCK_FREE)
    assert_same_rows(jobs.sliding_vwap(spark, tables), expected)
