"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from editlife.catalog import QUERIES
from editlife.session import session_settings
from editlife.statements import find_sql_files
from tests.comparing import assert_matches_statement
from tests.conftest import HOT_KEY_SETTINGS
from tests.side_by_side import run_cases

QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]


def compare_all(request, spark, data_dir):
    return run_cases(
        request,
        lambda name: assert_matches_statement(
            QUERIES[name](spark, data_dir), data_dir, name
        ),
    )


@pytest.fixture(scope="module")
def compared_on_generated(request, spark, small_data):
    return compare_all(request, spark, small_data)


@pytest.fixture(scope="module")
def compared_on_odd(request, spark, odd_data):
    with session_settings(spark, HOT_KEY_SETTINGS):
        return compare_all(request, spark, odd_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_generated_data(compared_on_generated, name):
    compared_on_generated[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_key_splitting(compared_on_odd, name):
    assert (
        compared_on_odd[name].result() > 0
    ), "the odd rows should give this query some work"
