"""Tests for streaming jobs: per-trigger output, shutdown and crash recovery."""

import os
import threading
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain_wire
from tests.support.live import StreamingHarness
from tests.support.odd_tables import TICK_V2
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_event,
    reading,
    make_tick,
    values,
)
from tidewatch.loads.messages import Quarantine
from tidewatch.sources.registry import SchemaRegistry, SchemaVersion
from tidewatch.streaming import (
    carts,
    checks,
    dashboards,
    messages,
)
from tidewatch.streaming.deployment import Flow, Job
from tidewatch.streaming.progress import TRACK_STATE_ROWS_CONF, read_progress
from tidewatch.streaming.replay import replay
from tidewatch.streaming.runner import run_jobs


@pytest.fixture
def live(spark, tmp_path):
    return partial(
        StreamingHarness,
        spark,
        tmp_path,
        spark_settings={TRACK_STATE_ROWS_CONF: "true"},
    )


def to_sorted_tuples(records: list[dict], *fields: str) -> list[tuple]:
    return sorted(tuple(record[field] for field in fields) for record in records)


def with_crash_before_commit(job: Job) -> Job:
    """Wrap a job so it fails after processing a batch but before Spark commits it."""

    def inject_crash(flow: Flow) -> Flow:
        def handle_batch(batch_df, batch_id):
            flow.handle(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return replace(flow, handle=handle_batch)

    return lambda deployment: [inject_crash(flow) for flow in job(deployment)]


def test_late_purchase_retracts_abandoned_cart(live):
    harness = live(carts.abandoned_carts)
    other_user_event = make_event(31 * MINUTE, "ADD_TO_CART", user_id="user_2")
    harness.deliver(user_events=[make_event(0, "ADD_TO_CART"), other_user_event])
    assert values(carts.read_abandoned_carts(harness.output), "user_id") == ["user_1"]
    harness.deliver(
        user_events=[
            make_event(30 * MINUTE, "PURCHASE", lag=HOUR, session_id="another")
        ]
    )
    assert to_sorted_tuples(
        harness.feed("abandoned-carts", 1), "userId", "isAbandoned"
    ) == [
        ("user_1", False),
        ("user_2", True),
    ]
    assert values(carts.read_abandoned_carts(harness.output), "user_id") == ["user_2"]


def test_rejected_records_are_quarantined_and_counted(live):
    harness = live(checks.record_checks("stock_prices"))
    harness.deliver(stock_prices=[make_tick(), make_tick(price=-10.0)])
    harness.deliver(stock_prices=[make_tick()])
    results = checks.CheckResults(harness.output, "stock_prices")
    assert values(results.quarantine(), "price", "reason") == [(-10.0, "INVALID_PRICE")]
    assert values(results.counts(), "accepted", "rejected") == [(2, 1)]


def test_redelivered_messages_are_deduplicated_after_crash(live):
    def make_message(offset: int, price: float, day: int) -> dict:
        payload = plain_wire.encode(TICK_V2, ["AAPL", price, 200_000])
        position = {"topic": "stock_prices", "partition_no": 0, "offset_no": offset}
        arrival = {"received_ms": START_MS + day * DAY}
        return {**position, **arrival, "record_key": "AAPL", "payload": payload}

    checks_job = messages.message_checks(SchemaRegistry([SchemaVersion(**TICK_V2)]))
    harness = live(messages.topic_archive, checks_job)
    valid = make_message(1, 5.0, 0)
    invalid = make_message(2, -5.0, 0)
    much_later = make_message(3, 5.0, 90)
    harness.put(topic_messages=[valid, valid, invalid])
    with pytest.raises(StreamingQueryException):
        run_jobs(harness.deployment, with_crash_before_commit(checks_job))
    harness.deliver(topic_messages=[much_later])
    harness.deliver(topic_messages=[valid, invalid])

    assert values(messages.archive_table(harness.output).read(), "offset_no") == [
        1,
        2,
        3,
    ]
    assert (
        harness.output / "archive" / "topic_folder=stock_prices" / "day=2025-03-03"
    ).exists()
    summary = messages.summarize_outcomes(harness.output)
    assert values(summary, "messages", "rejected", "accepted", "findings") == [
        (3, 1, 2, 2)
    ]
    findings_df = messages.finding_table(harness.output).read()
    findings = values(findings_df, "offset_no", "record_key", "finding")
    assert findings == [(1, "AAPL", "HIGH_VOLUME"), (3, "AAPL", "HIGH_VOLUME")]
    quarantined = values(Quarantine(harness.output).read(), "reason", "payload")
    assert quarantined == [("INVALID_PRICE", invalid["payload"])]


def test_jobs_stop_on_request(spark, live):
    harness = live(trigger_seconds=1)
    stop = threading.Event()
    run_jobs(
        harness.deployment,
        dashboards.segments,
        on_running=lambda _: stop.set(),
        stop=stop,
    )
    assert not spark.streams.active


def test_dashboards_receive_only_updated_windows(live):
    harness = live(*dashboards.JOBS)
    first_ticks = [make_tick(0, 10.0), make_tick(HOUR, 5.0)]
    harness.deliver(
        stock_prices=first_ticks,
        user_events=[make_event()],
        sensor_readings=[reading(0, 1.0)],
    )
    harness.deliver(
        stock_prices=[make_tick(1, 20.0, lag=2 * HOUR)],
        sensor_readings=[reading(1, 3.0)],
    )
    updates = dashboards.read_published_updates(harness.output).filter("batch_id = 1")
    assert values(updates, "feed", "item_count", "headline_value") == [
        *[("live-moving-averages", 2, 15.0)] * 5,
        *[("live-sensor-statistics", 2, 2.0)] * 10,
        ("market-overview-feed", 1, 15.0),
    ]
    progress = read_progress(harness.output).filter("flow = 'live-sensor-statistics'")
    assert min(values(progress, "processing_ms")) > 0
    assert values(
        progress, "batch_id", "input_rows", "state_rows", "tapped_records"
    ) == [
        (batch_id, 1, 10, {"sensor_readings": 1, "live-sensor-statistics": 10})
        for batch_id in (0, 1)
    ]
    assert not list(Path(harness.output.path).rglob("_pending-*"))
