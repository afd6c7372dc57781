"""Pytest plugin that runs a module's tests concurrently, since small Spark jobs leave most cores idle.

A module opts in with the ``side_by_side`` marker. Tests that need only a Spark session, sample data and their own
temp directory run in a thread pool before any result is reported. Others, such as those that patch, run serially.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_SESSION_FIXTURES = {"spark", "splitting_spark", "either_spark"}
_SHAREABLE_FIXTURES = _SESSION_FIXTURES | {
    "data_root",
    "empty_corpus",
    "odd_dir",
    "sample_dir",
    "tmp_path",
}
_FUTURE_KEY = pytest.StashKey[Future]()


def _resolve_arguments(
    item: pytest.Function, request: pytest.FixtureRequest
) -> Iterator[tuple[str, object]]:
    params = item.callspec.params if hasattr(item, "callspec") else {}
    for name in inspect.signature(item.function).parameters:
        if name == "tmp_path":
            yield name, request.getfixturevalue("tmp_path_factory").mktemp("test")
        elif name in _SHAREABLE_FIXTURES:
            yield name, request.getfixturevalue(params.get(name, name))
        else:
            yield name, params[name]


def _can_run_concurrently(item: pytest.Function) -> bool:
    arg_names = set(inspect.signature(item.function).parameters)
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return (
        bool(arg_names & _SESSION_FIXTURES)
        and arg_names <= _SHAREABLE_FIXTURES | params.keys()
    )


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request: pytest.FixtureRequest) -> None:
    if request.node.get_closest_marker("side_by_side"):
        with ThreadPoolExecutor(6) as pool:
            for item in request.session.items:
                if item.module is request.module and _can_run_concurrently(item):
                    item.stash[_FUTURE_KEY] = pool.submit(
                        item.function, **dict(_resolve_arguments(item, request))
                    )


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stored result of a test that already ran instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
