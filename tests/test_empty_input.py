"""Every query handles empty input tables."""

import pytest

from editlife.catalog import QUERIES
from tests.side_by_side import run_cases

EXPECTED_EMPTY_INPUT_ROWS = {
    "run_counts": [(0,) * 7],
    "approx_counts": [(0,) * 4],
    "convert_shards": [(shard, 0, 0, 0, 0, None, None) for shard in range(10)],
}


@pytest.fixture(scope="module")
def rows_of_nothing(request, spark, empty_data):
    return run_cases(request, lambda name: QUERIES[name](spark, empty_data).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(rows_of_nothing, name):
    assert sorted(
        map(tuple, rows_of_nothing[name].result())
    ) == EXPECTED_EMPTY_INPUT_ROWS.get(name, [])
