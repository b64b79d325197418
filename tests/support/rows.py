"""Factories and helpers for building test input records."""

from collections.abc import Iterable
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidewatch.sources.schemas import TABLE_SCHEMAS

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
# Midnight UTC on 3 March 2025. The ``at`` arguments below are millisecond offsets from this time.
START_MS = 1_740_960_000_000

_record_ids = count(1)


def _make_record(at: int, lag: int, defaults: dict, fields: dict) -> dict:
    timestamps = {"event_ms": START_MS + at, "received_ms": START_MS + at + lag}
    return {"record_id": next(_record_ids), **timestamps, **defaults, **fields}


def make_tick(
    at: int = 0, price: float | None = 100.0, lag: int = 10, **fields
) -> dict:
    return _make_record(
        at, lag, {"symbol": "AAPL", "price": price, "volume": 10}, fields
    )


def make_event(
    at: int = 0, event_type: str | None = "PAGE_VIEW", lag: int = 10, **fields
) -> dict:
    defaults = {
        "event_type": event_type,
        "user_id": "user_1",
        "session_id": "session_1",
    }
    return _make_record(at, lag, defaults, fields)


def reading(at: int = 0, value: float | None = 20.0, lag: int = 10, **fields) -> dict:
    defaults = {
        "record_key": "site_1",
        "sensor_id": "sensor_1",
        "sensor_type": "temperature",
        "reading": value,
        "battery_level": 80,
    }
    return _make_record(at, lag, defaults, fields)


def make_report(
    at: int = 0, temperature: float | None = 20.0, lag: int = 10, **fields
) -> dict:
    defaults = {
        "record_key": "site_1",
        "station_id": "station_1",
        "temperature": temperature,
        "wind_speed": 5.0,
    }
    return _make_record(at, lag, defaults, fields)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_table(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    pq.write_table(make_arrow_table(table, rows), data_dir / f"{table}.parquet")


def read_parquet_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        df.select(*columns).collect(), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]
