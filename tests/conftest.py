import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

from roadflow.session import get_spark_session
from tests.odd_tables import edge_case_tables
from tests.support import write_tables

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        "roadflow-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory (about 40,000 readings and 9,000 messages)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's tests marked ``overlap`` concurrently, since each uses only one core.

    These tests may use parametrized arguments, ``tmp_path``, and fixtures shared by the whole module.
    """
    if not pyfuncitem.get_closest_marker("overlap"):
        return None
    get_fixture = pyfuncitem.funcargs["shared_fixture"]

    def resolve_argument(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            get_fixture("tmp_path_factory").mktemp("test")
            if name == "tmp_path"
            else get_fixture(name)
        )

    if OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and item.get_closest_marker(
                    "overlap"
                ):
                    kwargs = {
                        name: resolve_argument(item, name)
                        for name in signature(item.function).parameters
                    }
                    item.stash[OUTCOME_KEY] = pool.submit(item.function, **kwargs)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(autouse=True)
def shared_fixture(request):
    return request.getfixturevalue
