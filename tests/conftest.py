import os
from pathlib import Path

import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.rows import make_event, reading, make_report, make_tick, write_table
from tidewatch import build_session
from tidewatch.operators.cuts import MIN_HEAVY_ROWS_CONF
from tidewatch.session import temporary_settings
from tidewatch.storage import Folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tidewatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the generated tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with a hot key, ties, nulls, clock skew and malformed messages."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def one_cell_dir(tmp_path_factory) -> str:
    """Tables whose rows all share a single key and fall within one second."""
    output_dir = tmp_path_factory.mktemp("one-cell")
    write_table(output_dir, "stock_prices", [make_tick(ts) for ts in range(400)])
    write_table(
        output_dir,
        "user_events",
        [make_event(ts, "SEARCH", page="aapl") for ts in range(5)],
    )
    write_table(
        output_dir, "sensor_readings", [reading(ts, ts % 40) for ts in range(400)]
    )
    write_table(
        output_dir, "weather_reports", [make_report(ts, 3.0 * ts) for ts in range(5)]
    )
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so small keys are split into slices, as hot keys are at scale."""
    with temporary_settings(spark, {MIN_HEAVY_ROWS_CONF: "3"}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
