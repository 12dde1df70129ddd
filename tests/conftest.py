import os
from collections.abc import Callable
from pathlib import Path

import pytest

from marlstone.session import build_session
from marlstone.sources.tables import SCHEMAS
from marlstone.workspace import create_literal_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("marlstone-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes tables to a new directory. Rows are tuples or dicts; missing keys become null."""

    def write_tables(**tables: list) -> str:
        tables_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            columns = create_literal_df(spark, [], SCHEMAS[name]).columns
            tuples = [
                tuple(map(row.get, columns)) if isinstance(row, dict) else row
                for row in rows
            ]
            create_literal_df(spark, tuples, SCHEMAS[name]).write.parquet(
                str(tables_dir / f"{name}.parquet")
            )
        return str(tables_dir)

    return write_tables


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def bare_workers(spark, tmp_path_factory, monkeypatch):
    """Make importing the package fail on Python workers, simulating a cluster where it is not installed."""
    stub_dir = tmp_path_factory.getbasetemp() / "bare"
    stub_dir.mkdir(exist_ok=True)
    (stub_dir / "marlstone.py").write_text(
        "raise ImportError('The workers lack this package.')"
    )
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONPATH", str(stub_dir))
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
