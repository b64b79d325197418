"""Tests for producer and consumer monitoring: streaming rate alerts and downtime detection."""

from random import Random

from tests.support.compare import assert_matches_sql
from tests.support.inspection import unreadable_rows
from tests.support.live import StreamingHarness
from tests.support.rows import (
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    make_dataframe,
    read_parquet_rows,
    values,
    write_table,
)
from tidewatch.operators import uptime
from tidewatch.streaming.rates import read_published_rate_alerts, rate_alerts


def sample(offset_ms: int, value: int | None, instance_id: str = "a") -> dict:
    series_key = {"instance_id": instance_id, "metric": "producer_sent_total"}
    return {**series_key, "scraped_ms": START_MS + offset_ms, "counter_value": value}


def get_statuses(harness: StreamingHarness, batch_id: int) -> list[tuple]:
    records = harness.feed("rate-alerts", batch_id)
    assert all(record["severity"] == "high" for record in records)
    return [
        (record["status"], (record["end"] - START_MS) / MINUTE) for record in records
    ]


def test_alert_fires_resolves_and_is_withdrawn_by_late_samples(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, rate_alerts)
    harness.deliver(metric_samples=[sample(0, 0), sample(16 * MINUTE + SECOND, 10**6)])
    assert get_statuses(harness, 0) == [("FIRING", 16)]
    harness.deliver(metric_samples=[sample(17 * MINUTE, 10**6), sample(0, 0)])
    assert get_statuses(harness, 1) == [("RESOLVED", 16)]
    harness.deliver(metric_samples=[sample(8 * MINUTE, 500_000)])
    assert get_statuses(harness, 2) == [("WITHDRAWN", 16)]
    assert read_published_rate_alerts(harness.output).isEmpty()


def test_alerts_are_independent_of_sample_order(spark, tmp_path, odd_dir):
    rows = read_parquet_rows(odd_dir, "metric_samples")
    Random(7).shuffle(rows)
    harness = StreamingHarness(spark, tmp_path, rate_alerts)
    for batch_index in range(3):
        harness.deliver(metric_samples=rows[batch_index::3])
    assert_matches_sql(
        read_published_rate_alerts(harness.output), "rate_alerts_job", odd_dir
    )


def test_long_series_is_reevaluated_with_bounded_lookback(spark, tmp_path):
    slow_hours = {1, 9, 10, 11, 12, 13, 17}
    total = 0
    rows = []
    for offset_ms in range(0, 18 * HOUR, MINUTE):
        total += offset_ms // HOUR if offset_ms // HOUR in slow_hours else 10_000
        rows.append(sample(offset_ms, total))
    write_table(tmp_path, "metric_samples", rows)
    harness = StreamingHarness(spark, tmp_path, rate_alerts)
    harness.deliver(metric_samples=rows[:300])
    harness.deliver(metric_samples=rows[300:750])
    with unreadable_rows(
        list(tmp_path.glob("state/counter-history/batch=0/*.parquet"))
    ):
        harness.deliver(metric_samples=rows[750:])
    assert_matches_sql(
        read_published_rate_alerts(harness.output), "rate_alerts_job", tmp_path
    )


def test_outages_at_start_or_end_of_instance_lifetime(spark):
    rows = [sample(second * SECOND, 1, "crashed") for second in range(5)]
    rows += [sample(minute * MINUTE, None, "crashed") for minute in range(1, 61)]
    rows += [
        sample(0, None, "slow"),
        sample(2 * MINUTE, 1, "slow"),
        sample(3 * MINUTE, 1, "slow"),
    ]
    rows += [
        sample(0, None, "dead"),
        sample(HOUR, None, "dead"),
        sample(0, None, "brief"),
    ]
    outages_df = uptime.find_outages(make_dataframe(spark, "metric_samples", rows))
    assert values(outages_df, *outages_df.columns) == [
        ("crashed", START_MS + 4 * SECOND, None, HOUR - 4 * SECOND),
        ("dead", None, None, HOUR),
        ("slow", None, START_MS + 2 * MINUTE, 2 * MINUTE),
    ]


def test_planned_stop_is_not_counted_as_downtime(spark):
    rows = [sample(minute * MINUTE, 1) for minute in (0, 1, 2, 30, 60)]
    periods = [("a", 0, 2), ("a", 30, 40), ("a", 40, 45), ("absent", 50, 90)]
    roster = [
        {
            "instance_id": name,
            "from_ms": START_MS + start * MINUTE,
            "until_ms": START_MS + end * MINUTE,
        }
        for name, start, end in periods
    ]
    downtime_df = uptime.find_unplanned_downtime(
        make_dataframe(spark, "metric_samples", rows),
        make_dataframe(spark, "service_roster", roster),
    )
    assert values(downtime_df, "instance_id", "from_ms", "down_ms") == [
        ("a", START_MS + 30 * MINUTE, 15 * MINUTE),
        ("absent", START_MS + 50 * MINUTE, 10 * MINUTE),
    ]
