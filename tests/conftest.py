"""Shared Spark session and data directory fixtures, and hooks for running tests concurrently."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from footfall.session import build_session
from footfall.sources.schemas import INPUT_SCHEMAS
from footfall.sources.warehouse import Warehouse
from tests import odd_data
from tests.samples import write_input

pytest.register_assert_rewrite("tests.comparing")

_FUTURE_KEY = pytest.StashKey[Future]()
_DATA_DIR_FIXTURES = {"tiny_dir", "small_dir", "large_dir", "odd_dir", "empty_dir"}


def _get_params(case) -> dict:
    return case.callspec.params if hasattr(case, "callspec") else {}


def _can_run_concurrently(case) -> bool:
    """Return whether a test uses Spark and otherwise only data directories and per-test storage."""
    parametrized = {
        name
        for mark in case.iter_markers("parametrize")
        for name in _parse_argnames(mark.args[0])
    }
    fixtures = (
        set(inspect.signature(case.function).parameters)
        - parametrized
        - _DATA_DIR_FIXTURES
    )
    return bool(fixtures & {"spark", "warehouse"}) and fixtures <= {
        "spark",
        "warehouse",
        "tmp_path",
    }


def _parse_argnames(names) -> list[str]:
    return names.replace(" ", "").split(",") if isinstance(names, str) else list(names)


def _submit_test(case, get_fixture) -> Future:
    session = get_fixture("spark").newSession()
    tmp_dir = get_fixture("tmp_path_factory").mktemp("case")
    available_args = {
        name: get_fixture(name) for name in _DATA_DIR_FIXTURES
    } | _get_params(case)
    available_args |= {"spark": session, "tmp_path": tmp_dir}
    available_args["warehouse"] = Warehouse(session, str(tmp_dir / "warehouse"))
    parameters = inspect.signature(case.function).parameters
    return get_fixture("pool").submit(
        case.function, **{name: available_args[name] for name in parameters}
    )


def pytest_collection_modifyitems(items):
    """Run concurrent tests first, so they finish before any test that mutates shared state."""
    items.sort(key=lambda case: not _can_run_concurrently(case))


@pytest.fixture(autouse=True)
def _overlapping_tests_are_started(request):
    if _can_run_concurrently(request.node) and _FUTURE_KEY not in request.node.stash:
        for case in filter(_can_run_concurrently, request.session.items):
            case.stash[_FUTURE_KEY] = _submit_test(case, request.getfixturevalue)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _can_run_concurrently(pyfuncitem):
        pyfuncitem.stash[_FUTURE_KEY].result()
        return True
    return None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler. Use vfork because
        # Hadoop spawns a process for every local file it writes.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -Djdk.lang.Process.launchMechanism=VFORK",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def pool():
    """Provide a thread pool for small Spark jobs, which leave most cores idle when run serially."""
    executor = ThreadPoolExecutor(max_workers=7)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, pool):
    """Run a check concurrently for all selected parametrized cases and wait for the current one."""

    def run(check):
        if _FUTURE_KEY not in request.node.stash:
            for case in request.session.items:
                if case.function is request.function:
                    case.stash[_FUTURE_KEY] = pool.submit(check, **case.callspec.params)
        request.node.stash[_FUTURE_KEY].result()

    return run


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for name, rows in odd_data.generate_inputs().items():
        write_input(data_dir, name, rows[::2])
        write_input(data_dir, name, rows[1::2])
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in INPUT_SCHEMAS:
        write_input(data_dir, name, [])
    return data_dir
