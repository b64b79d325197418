"""Tests that table loads are idempotent, incremental and atomic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.compare import assert_same_rows, records, run_reference_sql
from tests.support.inspection import unreadable_rows
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_event,
    make_dataframe,
    reading,
    make_tick,
    values,
    write_table,
)
from tidewatch.loads.alerts import AlertTable, build_alert_history
from tidewatch.loads.bars import BarTable
from tidewatch.loads.json_lines import import_json_lines
from tidewatch.loads.segments import SegmentHistory
from tidewatch.loads.sessions import SessionTable
from tidewatch.plans.sensors.queries import sensor_json_roundtrip
from tidewatch.plans.services.queries import all_alerts
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sources.schemas import TABLE_SCHEMAS
from tidewatch.storage import get_owned_folders


def list_day_partitions(folder, version: int) -> list[str]:
    return sorted(
        day.name for day in Path(folder.path).glob(f"version={version:010d}-*/day=*")
    )


def test_failed_load_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder / "table")
    table.replace(spark.range(3), "first")
    failing_df = spark.range(9).select(
        when(col("id") < 8, 0).otherwise(raise_error("made up"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("id"), "second")
    assert table.loads() == ["first"] and values(table.read(), "id") == [0, 1, 2]


def test_cleanup_removes_only_superseded_versions_owned_by_writer(spark, folder):
    def make_day_df(day: str, row_id: int):
        return spark.range(row_id, row_id + 1).withColumn("day", lit(day))

    VersionedTable(folder, ["day"]).replace(make_day_df("a", 0), "inherited")
    # Simulate a new process that restarts its job for every load.
    get_owned_folders(folder).clear()
    for i, day in enumerate("baaaa", 1):
        table = VersionedTable(folder, ["day"])
        table.replace(make_day_df(day, i), f"load{i}")
        table.remove_superseded(keep=1)
    assert table.loads() == ["inherited", "load1", "load4", "load5"]
    assert values(table.read(), "day", "id") == [("a", 5), ("b", 1)]


def test_sessions_are_extended_and_joined(spark, folder):
    def make_events_df(**session_offsets):
        rows = [
            make_event(ms, session_id=name)
            for name in session_offsets
            for ms in session_offsets[name]
        ]
        return make_dataframe(spark, "user_events", rows)

    table = SessionTable(folder)
    table.merge(
        make_events_df(idle=[5 * DAY], bridged=[0, 50 * MINUTE], moved=[2 * DAY])
    )
    incremental_df = make_events_df(bridged=[25 * MINUTE], moved=[2 * DAY - 1], new=[0])
    for _ in range(2):
        table.merge(incremental_df)
    assert values(
        table.read(), "session_id", "start_ms", "total_events", "merge_action"
    ) == [
        ("bridged", START_MS, 3, "JOINED"),
        ("idle", START_MS + 5 * DAY, 1, "UNCHANGED"),
        ("moved", START_MS + 2 * DAY - 1, 2, "EXTENDED"),
        ("new", START_MS, 1, "INSERTED"),
    ]
    assert list_day_partitions(folder, 1) == [
        "day=2025-03-03",
        "day=2025-03-04",
        "day=2025-03-05",
    ]


def test_late_ticks_rewrite_only_affected_partitions_once(spark, folder):
    bars = BarTable(folder)
    bars.add(
        make_dataframe(
            spark, "stock_prices", [make_tick(5, 10.0), make_tick(DAY, 30.0)]
        )
    )
    late_ticks = make_dataframe(
        spark, "stock_prices", [make_tick(0, 20.0), make_tick(HOUR, 40.0)]
    )
    for _ in range(2):
        bars.add(late_ticks, late=True)
    assert values(
        bars.read(), "open_price", "close_price", "tick_count", "merge_action"
    ) == [
        (20.0, 10.0, 2, "UPDATED"),
        (30.0, 30.0, 1, "UNCHANGED"),
        (40.0, 40.0, 1, "INSERTED"),
    ]
    assert (list_day_partitions(folder, 1), list_day_partitions(folder, 2)) == (
        ["day=2025-03-03"],
        [],
    )


def test_late_purchase_corrects_segment_history(spark, folder):
    history = SegmentHistory(folder)
    initial_events = [
        make_event(0, "PURCHASE"),
        make_event(DAY),
        make_event(2 * DAY, "PURCHASE"),
    ]
    history.merge(make_dataframe(spark, "user_events", initial_events))
    assert history.read().count() == 3
    incremental_df = make_dataframe(
        spark, "user_events", [make_event(DAY, "PURCHASE"), make_event(3 * DAY)]
    )
    for _ in range(2):
        history.merge(incremental_df)
    assert values(
        history.read(), "valid_from_ms", "valid_to_ms", "segment", "event_count"
    ) == [
        (START_MS, START_MS + 3 * DAY, "CUSTOMER", 4),
        (START_MS + 3 * DAY, None, "LOW_ENGAGEMENT", 1),
    ]


def test_backfill_overwrites_requested_partitions(spark, folder):
    def build_alerts(*readings):
        ticks = make_dataframe(spark, "stock_prices", [])
        reports = make_dataframe(spark, "weather_reports", [])
        return build_alert_history(
            ticks, make_dataframe(spark, "sensor_readings", readings), reports
        )

    table = AlertTable(folder)
    table.replace_days(
        build_alerts(*(reading(day * DAY, battery_level=1) for day in range(3)))
    )
    table.replace_days(
        build_alerts(reading(7, battery_level=2)), days=["2025-03-03", "2025-03-04"]
    )
    assert values(table.read(), "event_ms") == [START_MS + 7, START_MS + 2 * DAY]


def test_all_alerts_payloads_match_feed_records(spark, odd_dir):
    def flatten_payloads(alerts: list[dict]) -> list[dict]:
        return [{**json.loads(row.pop("payload")), **row} for row in alerts]

    expected = flatten_payloads(run_reference_sql("alert_records", odd_dir))
    assert len({row["alertType"] for row in expected}) == 6
    assert_same_rows(flatten_payloads(records(all_alerts(spark, odd_dir))), expected)


def test_malformed_json_lines_are_reported(folder):
    # The second and third lines are deliberately malformed.
    lines = [
        '{"record_id": 1, "colour": "red"}',
        '{"record_id": 2',
        '{"reading": "warm"}',
        "",
    ]
    (folder / "part.json").write_text("\n".join(lines))
    loaded = import_json_lines(folder, TABLE_SCHEMAS["sensor_readings"])
    assert values(loaded.records, "record_id") == [1]
    assert values(loaded.unreadable, "line") == sorted(lines[1:3])


def test_json_roundtrip_preserves_long_map_key(spark, tmp_path):
    key = "k" * 60_000
    write_table(
        tmp_path, "sensor_readings", [reading(0, -math.inf, metadata={key: "é"})]
    )
    loaded = sensor_json_roundtrip(spark, str(tmp_path))
    assert values(loaded, "event_ms", "reading", "metadata_pairs") == [
        (START_MS, -math.inf, [f"{key}=é"])
    ]


@pytest.mark.parametrize("make_table", [SessionTable, SegmentHistory])
def test_merge_prunes_unaffected_partitions(spark, folder, make_table):
    table = make_table(folder)
    event_types = ["PURCHASE", "CLICK", "PURCHASE"]
    history = [
        make_event(4 * DAY * i, event_type) for i, event_type in enumerate(event_types)
    ]
    table.merge(make_dataframe(spark, "user_events", history))
    old_files = list(Path(folder.path).rglob("day=2025-03-03/*.parquet"))
    assert old_files
    with unreadable_rows(old_files):
        table.merge(make_dataframe(spark, "user_events", [make_event(8 * DAY + 1)]))
    assert table.read().count() == 3
