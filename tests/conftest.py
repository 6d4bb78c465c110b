from collections import Counter
from contextlib import contextmanager

import pytest

from plumbline import Settings
from plumbline.operators.skew import HOT_KEY_ROWS_OPTION
from plumbline.session import build_session
from plumbline.sources.warehouse import StoredTable, Warehouse
from tests.rough_sources import write_edge_case_sources
from tests.support import configured


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also compare every job with its SQL on empty, random, larger and hot-keyed tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    """Write small source tables that cover edge cases."""
    return write_edge_case_sources(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def settings(tmp_path):
    return Settings(warehouse_dir=str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.warehouse_dir)


@pytest.fixture(params=["no hot keys", "some hot keys"])
def any_skew(request, spark):
    """Run a test twice: with the default hot key threshold, and with a threshold of four rows."""
    with configured(
        spark, {HOT_KEY_ROWS_OPTION: 4} if request.param == "some hot keys" else {}
    ):
        yield


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that injects and expects a failure before a table's `nth` write."""

    @contextmanager
    def fail_before_write(table_name: str, nth: int = 1):
        write_counts = Counter()
        original_writer = StoredTable._writer

        def failing_writer(self, *args):
            write_counts[self.path] += 1
            if (
                self.path.endswith(table_name.replace(".", "/"))
                and write_counts[self.path] == nth
            ):
                raise RuntimeError("stopped for the test")
            return original_writer(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(StoredTable, "_writer", failing_writer)
            yield

    return fail_before_write
