"""Record-level validation checks for each stream.

A record that cannot be evaluated is *rejected*. All others are accepted and may have *findings*.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline_outer,
    lit,
    struct,
    when,
)

from tidewatch.functions.millis import lag_exceeds, lag_ms
from tidewatch.functions.scoring import spread_percent
from tidewatch.functions.values import exceeds, finite, holds, is_out_of_range
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sources.schemas import (
    SENSOR_READINGS,
    STOCK_PRICES,
    ENTITY_KEYS,
    USER_EVENTS,
    WEATHER_REPORTS,
)

# Resolves a field by name, whether the record is a top-level row or a struct column.
FieldGetter = Callable[[str], Column]

_REQUIRED_FIELDS = {
    USER_EVENTS: ("event_type", "event_ms"),
    SENSOR_READINGS: ("sensor_type", "reading", "battery_level", "event_ms"),
    WEATHER_REPORTS: ("temperature", "wind_speed", "event_ms"),
}


class _Check(NamedTuple):
    finding: str
    fires: Column
    observed: Column | None = None
    detail: Column | None = None


def lag_limit_ms(stream: str, rules: Rules = DEFAULT_RULES) -> int | None:
    """Return the stream's maximum acceptable delivery lag, or None for stock prices."""
    return {
        USER_EVENTS: rules.user_lag_ms,
        SENSOR_READINGS: rules.sensor_lag_ms,
        WEATHER_REPORTS: rules.weather_lag_ms,
    }.get(stream)


def rejection_reason(stream: str, field: FieldGetter = col) -> Column:
    """Return a record's rejection reason, or null if it is accepted."""
    if stream == STOCK_PRICES:
        return when(
            ~holds(finite(field("price")) & (field("price") > 0)), "INVALID_PRICE"
        )
    required = _REQUIRED_FIELDS[stream]
    return coalesce(
        *(when(field(name).isNull(), f"NO_{name.upper()}") for name in required)
    )


def findings(
    stream: str, field: FieldGetter = col, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return an array of (``finding``, ``observed``, ``detail``) structs for an accepted record."""
    return array_compact(_check_results(stream, field, rules))


def run_checks(
    records: DataFrame, stream: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per record and finding. Rejected records get a single REJECTED finding."""
    is_accepted = rejection_reason(stream).isNull()
    results = when(is_accepted, _check_results(stream, col, rules))
    exploded = records.select("*", inline_outer(results))
    return exploded.filter(~is_accepted | col("finding").isNotNull()).select(
        "record_id",
        coalesce("finding", lit("REJECTED")).alias("finding"),
        ENTITY_KEYS[stream],
        "event_ms",
        "received_ms",
        when(is_accepted, lag_ms()).alias("lag_ms"),
        "observed",
        "detail",
    )


def rejected_records(records: DataFrame, stream: str) -> DataFrame:
    """Return rejected records with all their columns and the rejection ``reason``."""
    return records.withColumn("reason", rejection_reason(stream)).filter(
        col("reason").isNotNull()
    )


def outcome_counts(records: DataFrame, stream: str) -> DataFrame:
    reason = rejection_reason(stream)
    return records.agg(
        count_if(reason.isNull()).alias("accepted"), count(reason).alias("rejected")
    )


def _check_results(stream: str, field: FieldGetter, rules: Rules) -> Column:
    """Build an array with one entry per check of the stream, null unless the check fires."""
    checks = _CHECKS_BY_STREAM[stream](field, rules)
    if (limit_ms := lag_limit_ms(stream, rules)) is not None:
        event_ms = field("event_ms")
        checks.append(
            _Check("HIGH_LAG", lag_exceeds(limit_ms, event_ms), lag_ms(event_ms))
        )
    is_accepted = rejection_reason(stream, field).isNull()
    entries = (
        when(
            is_accepted & check.fires,
            struct(
                lit(check.finding).alias("finding"),
                lit(check.observed).cast("double").alias("observed"),
                lit(check.detail).cast("string").alias("detail"),
            ),
        )
        for check in checks
    )
    return array(*entries)


def _stock_checks(field: FieldGetter, rules: Rules) -> list[_Check]:
    spread = spread_percent(field("bid"), field("ask"), field("price"))
    is_wide = exceeds(spread, rules.wide_spread_percent)
    return [
        _Check("HIGH_VOLUME", field("volume") > rules.high_volume, field("volume")),
        _Check("WIDE_SPREAD", is_wide, spread, format_string("%.2f%%", spread)),
    ]


def _user_checks(field: FieldGetter, rules: Rules) -> list[_Check]:
    return [
        _Check(
            "PURCHASE", field("event_type") == "PURCHASE", detail=field("session_id")
        ),
        _Check("LOGIN", field("event_type") == "LOGIN", detail=field("page")),
    ]


def _sensor_checks(field: FieldGetter, rules: Rules) -> list[_Check]:
    reading = field("reading")
    battery = field("battery_level")
    is_temperature_sensor = field("sensor_type") == "temperature"
    is_anomalous = is_out_of_range(reading, rules.sensor_temperature_range)
    return [
        _Check("TEMPERATURE_ANOMALY", is_temperature_sensor & is_anomalous, reading),
        _Check("LOW_BATTERY", battery < rules.low_battery, battery),
    ]


def _weather_checks(field: FieldGetter, rules: Rules) -> list[_Check]:
    temperature = field("temperature")
    wind_speed = field("wind_speed")
    is_extreme = is_out_of_range(temperature, rules.weather_temperature_range)
    return [
        _Check("EXTREME_TEMPERATURE", is_extreme, temperature),
        _Check("HIGH_WIND", exceeds(wind_speed, rules.high_wind_speed), wind_speed),
    ]


_CHECKS_BY_STREAM = {
    STOCK_PRICES: _stock_checks,
    USER_EVENTS: _user_checks,
    SENSOR_READINGS: _sensor_checks,
    WEATHER_REPORTS: _weather_checks,
}
