"""Shared fixtures for the Spark session and test data."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from sellerbooks.filesystem import Folder
from sellerbooks.session import build_session, settings
from tests.builders import write_data_folder
from tests.oddities import build_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a large UTC offset to catch results that depend on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "3g",
        # The tests run hundreds of tiny queries, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, spark, outcomes):
    """Run ``check(session, **parameters)`` concurrently for a test's selected cases and report this case's result.

    Jobs on small inputs spend most of their time in query planning, so running them concurrently improves CPU usage.
    """

    def run(check):
        if request.node not in outcomes:
            with ThreadPoolExecutor(max_workers=5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        outcomes[case] = pool.submit(
                            check, spark.newSession(), **case.callspec.params
                        )
        outcomes[request.node].result()

    return run


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data folder with a few hundred synthetic rows and files covering the edge cases jobs must handle."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a failure between writing and committing a table's files."""

    @contextmanager
    def inject_commit_failure(table_name: str):
        original_create_text = Folder.create_text

        def create_text_or_fail(folder, name, text):
            if folder.path.endswith(f"/{table_name}/_commits"):
                raise InterruptedError("stopped for the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure
