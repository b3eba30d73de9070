"""Run parametrized test cases concurrently, since queries on small tables mostly wait on Spark's scheduler."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` with the ``name`` parameter of each selected test case that uses the calling fixture.

    Return the completed futures, keyed by ``name``.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_case, name)
            for name in (case.callspec.params["name"] for case in cases)
        }
