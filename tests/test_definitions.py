"""Test that every job with an exact result matches its reference SQL definition."""

import pytest

from tests.support import assert_matches_definition, get_sample_data_path
from tillmart.definitions import find_definition_files
from tillmart.jobs import JOBS

EXACT_JOBS = [name for name in JOBS if name in find_definition_files()]
APPROXIMATE_JOBS = [name for name in JOBS if name not in EXACT_JOBS]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = get_sample_data_path("sf0.001")
    assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_cases_with_hot_key_splitting_and_no_broadcast(
    spark, odd_data, as_if_huge, name
):
    assert_matches_definition(JOBS[name](spark, odd_data), odd_data, name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_empty_tables(spark, no_data, name):
    assert_matches_definition(JOBS[name](spark, no_data), no_data, name)


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_jobs_return_no_rows_for_empty_tables(spark, no_data, name):
    assert JOBS[name](spark, no_data).collect() == []
