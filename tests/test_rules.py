"""Example-based tests for the rules, mostly at threshold boundaries."""

import math

import pytest

from tests.support.rows import (
    HOUR,
    START_MS,
    make_event,
    make_dataframe,
    reading,
    make_report,
    make_tick,
    values,
)
from tidewatch import Rules
from tidewatch.operators import (
    checks,
    rates,
    stocks,
)
from tidewatch.operators.series import Series


def make_tick_series(spark, column: str, column_values: list):
    rows = [
        {**make_tick(offset), column: value}
        for offset, value in enumerate(column_values)
    ]
    ticks_df = make_dataframe(spark, "stock_prices", rows)
    return ticks_df, stocks.symbol_series(ticks_df)


@pytest.mark.parametrize(
    ("prices", "alerts"),
    [
        ([100.0], [(1, 0.0, 0.0)]),
        ([100.0, 109.0], [(1, 0.0, 0.0)]),
        ([100.0, 112.0], [(1, 0.0, 0.0), (2, 100.0, 6.0)]),
        ([100.0, 88.0], [(1, 0.0, 0.0), (2, 100.0, -6.0)]),
    ],
)
def test_moving_average_alerts(spark, prices, alerts):
    alerts_df = stocks.detect_moving_average_alerts(
        *make_tick_series(spark, "price", prices)
    )
    assert values(alerts_df, "tick_no", "previous_average", "change_percent") == sorted(
        alerts * 5
    )


def test_moving_average_percent_change(spark):
    panes_df = stocks.closing_panes(make_tick_series(spark, "price", [145.0, 155.0])[0])
    averages = stocks.compute_moving_averages(panes_df).collect()
    assert [
        (row.current_average, round(row.change_percent, 2)) for row in averages
    ] == [(150.0, 3.45)] * 5


@pytest.mark.parametrize(
    ("volumes", "averages"),
    [
        ([1, 1, 1, 10], [3.25]),
        ([1, 1, 1, 9], []),
        ([1, 1, 1000], []),
        ([0, 0, 0, 0], []),
    ],
)
def test_volume_surges(spark, volumes, averages):
    surges_df = stocks.detect_volume_surges(*make_tick_series(spark, "volume", volumes))
    assert values(surges_df, "average_volume") == averages


def test_rules_are_configurable(spark):
    ticks_df, series = make_tick_series(spark, "volume", [0, 1_000_000])
    surges_df = stocks.detect_volume_surges(ticks_df, series, Rules(surge_factor=1.5))
    assert values(surges_df, "average_volume", "surge_multiplier") == [(500_000.0, 2.0)]
    with pytest.raises(ValueError, match="multiple of hop_ms"):
        Rules(average_window_ms=90_000)


def test_volatility_uses_last_twenty_prices(spark):
    scored_df = stocks.with_volatility(
        *make_tick_series(spark, "price", [50.0] + [100.0] * 20)
    )
    scores = [
        row[1:]
        for row in values(scored_df, "event_ms", "price_count", "volatility_score")
    ]
    assert [scores[index] for index in (0, 1, 19, 20)] == [
        (1, 0),
        (2, 1),
        (20, 1 / 19),
        (20, 0),
    ]


@pytest.mark.parametrize(
    ("stream", "record", "expected"),
    [
        (
            "stock_prices",
            make_tick(price=150.0, bid=149.0, ask=151.0),
            [("WIDE_SPREAD", "1.33%")],
        ),
        (
            "stock_prices",
            make_tick(price=150.0, bid=147.0, ask=153.0),
            [("WIDE_SPREAD", "4.00%")],
        ),
        (
            "stock_prices",
            make_tick(volume=150_000, bid=1.0, ask=math.nan),
            [("HIGH_VOLUME", None)],
        ),
        ("stock_prices", make_tick(price=-10.0, volume=150_000), [("REJECTED", None)]),
        ("stock_prices", make_tick(volume=100_000, lag=HOUR), []),
        (
            "user_events",
            make_event(0, "PURCHASE", 600),
            [("HIGH_LAG", None), ("PURCHASE", "session_1")],
        ),
        ("user_events", make_event(0, "LOGIN", 500, page="/in"), [("LOGIN", "/in")]),
        ("user_events", make_event(event_ms=-(2**63)), [("HIGH_LAG", None)]),
        ("sensor_readings", reading(0, 60.0), [("TEMPERATURE_ANOMALY", None)]),
        ("sensor_readings", reading(0, 60.0, sensor_type="humidity"), []),
        (
            "sensor_readings",
            reading(0, math.nan, battery_level=5),
            [("LOW_BATTERY", None)],
        ),
        ("sensor_readings", reading(lag=3_000), [("HIGH_LAG", None)]),
        ("weather_reports", make_report(0, 55.0), [("EXTREME_TEMPERATURE", None)]),
        ("weather_reports", make_report(wind_speed=60.0), [("HIGH_WIND", None)]),
        ("weather_reports", make_report(lag=6_000), [("HIGH_LAG", None)]),
        ("weather_reports", make_report(0, None, lag=6_000), [("REJECTED", None)]),
    ],
)
def test_checks_report_expected_findings(spark, stream, record, expected):
    findings_df = checks.run_checks(make_dataframe(spark, stream, [record]), stream)
    assert values(findings_df, "finding", "detail") == expected


def test_decades_long_sample_gap_produces_one_episode(spark):
    labels = {"instance_id": "p", "metric": "producer_sent_total"}
    samples = [
        {**labels, "scraped_ms": ms, "counter_value": ms} for ms in (0, START_MS)
    ]
    episodes_df = rates.find_alert_episodes(
        make_dataframe(spark, "metric_samples", samples), rates.THROUGHPUT_RULES
    )
    assert values(episodes_df, "start_ms", "end_ms", "worst_rate") == [
        (300_000, START_MS - 30_000, 0.0)
    ]
