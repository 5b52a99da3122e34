import os
from pathlib import Path

import pytest

from roomtide import build_session
from roomtide.sources.versioned import VersionedTable
from tests.samples import edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "roomtide-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that fails the next write to a versioned table, matched by path suffix."""

    def inject_failure(path_suffix):
        original_replace = VersionedTable.replace

        def failing_replace(table, *args, **kwargs):
            if str(table.path).endswith(path_suffix):
                monkeypatch.setattr(VersionedTable, "replace", original_replace)
                raise RuntimeError("simulated crash")
            original_replace(table, *args, **kwargs)

        monkeypatch.setattr(VersionedTable, "replace", failing_replace)

    return inject_failure
