"""Tests for replay batching, out-of-order batches and state size."""

import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import max_by

from tests.support.compare import records
from tests.support.live import StreamingHarness
from tests.support.rows import (
    HOUR,
    MINUTE,
    make_tick,
    values,
    write_table,
)
from tidewatch.plans.catalog import queries
from tidewatch.sources.schemas import STREAMS
from tidewatch.sources.tables import read_table
from tidewatch.streaming import dashboards

QUERIES = queries()
SKEW = 10 * MINUTE


def test_progress_metrics_show_replay_lag_decreasing(spark, odd_dir):
    progress = QUERIES["live_progress_metrics"](spark, odd_dir)
    triggers = (
        progress.filter("flow = 'live-user-segments'").orderBy("batch_id").collect()
    )
    assert (
        sum(row.input_rows for row in triggers)
        == read_table(spark, odd_dir, STREAMS[1]).count()
    )
    assert triggers[0].behind_ms > triggers[-1].behind_ms + HOUR
    assert all(row.state_rows > 0 and row.dropped_by_watermark == 0 for row in triggers)


def get_final_updates(output):
    windows = dashboards.read_published_updates(output).groupBy(
        "feed", "entity_id", "window_start_ms"
    )
    return windows.agg(max_by("headline_value", "batch_id").alias("value"))


@pytest.mark.parametrize("huge", [1e15, 1e19, 1e300])
def test_previous_average_stays_exact_with_extreme_last_price(spark, tmp_path, huge):
    ticks = [make_tick(0, 100.37), make_tick(1, huge)]
    write_table(tmp_path, "stock_prices", ticks)
    averages = QUERIES["stock_moving_average"](spark, str(tmp_path))
    assert values(averages, "previous_average") == [100.37] * 5
    assert math.isclose(values(averages, "change_percent")[0], 50 * huge / 100.37)


def test_streaming_averages_track_latest_tick_across_batches(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, dashboards.moving_averages)
    harness.deliver(stock_prices=[make_tick(0, 100.25), make_tick(2, 1e19)])
    harness.deliver(stock_prices=[make_tick(1, 100.75, lag=MINUTE)])
    assert [
        row["previousAverage"] for row in harness.feed("live-moving-averages", 1)
    ] == [100.5] * 5
