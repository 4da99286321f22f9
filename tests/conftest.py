import os

import pytest

from meterflow.operators import ordered
from meterflow.session import build_session
from tests.rough_data import write_empty_copy, write_dirty_copy

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the slice threshold so that keys with a few dozen rows are split across tasks."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 8)


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tiny_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_copy(tiny_dir, folder)
    return str(folder)
