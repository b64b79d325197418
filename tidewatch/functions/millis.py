"""Column expressions for epoch-millisecond timestamps.

Producers can send any 64-bit value as a timestamp, so windows use integer arithmetic, which
avoids timestamp overflow and is independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_subtract,
    when,
)

from tidewatch.functions.values import ColumnLike, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sort keys for ordering a topic's records by event time or by arrival time.
EVENT_ORDER = ("event_ms", "record_id")
ARRIVAL_ORDER = ("received_ms", "record_id")

_EPOCH = date(1970, 1, 1)
_MIN_DATE_MS = (date.min - _EPOCH).days * DAY_MS
_MAX_DATE_MS = (date.max - _EPOCH).days * DAY_MS


def floor_to(millis: ColumnLike, period_ms: int) -> Column:
    """Round ``millis`` down to the start of its epoch-aligned period."""
    return as_column(millis) - pmod(millis, lit(period_ms))


def period_index(millis: ColumnLike, period_ms: int) -> Column:
    """Return ``floor(millis / period_ms)`` using exact integer arithmetic."""
    return call_function("div", floor_to(millis, period_ms), lit(period_ms))


def whole_minutes(start_ms: ColumnLike, end_ms: ColumnLike) -> Column:
    return period_index(as_column(end_ms) - as_column(start_ms), MINUTE_MS)


def window_starts(millis: ColumnLike, size_ms: int, hop_ms: int) -> Column:
    """Return the start times of all half-open sliding windows that contain ``millis``."""
    latest_start = floor_to(millis, hop_ms)
    return sequence(latest_start - (size_ms - hop_ms), latest_start, lit(hop_ms))


def to_timestamp(millis: ColumnLike) -> Column:
    """Convert ``millis`` to a timestamp, clamped to the years 1 to 9999."""
    return timestamp_millis(_clamp_to_date_range(millis))


def utc_day(millis: ColumnLike) -> Column:
    """Format the UTC date as ``yyyy-mm-dd`` for partition paths, clamped to the years 1 to 9999."""
    epoch_day = period_index(_clamp_to_date_range(millis), DAY_MS).cast("int")
    return date_from_unix_date(epoch_day).cast("string")


def has_event_time() -> Column:
    """Check whether the record has an event time; producers write zero when it is missing."""
    return col("event_ms") > 0


def lag_ms(event_ms: ColumnLike = "event_ms") -> Column:
    """Return the delay between the record's event time and arrival time."""
    return try_subtract("received_ms", event_ms)


def lag_exceeds(threshold_ms: int, event_ms: ColumnLike = "event_ms") -> Column:
    return as_column(event_ms) < col("received_ms") - threshold_ms


def is_on_time(lateness_ms: int) -> Column:
    """Check whether the record has an event time and arrived at most ``lateness_ms`` after it."""
    return has_event_time() & ~lag_exceeds(lateness_ms)


def _clamp_to_date_range(millis: ColumnLike) -> Column:
    millis = as_column(millis)
    return (
        when(millis > _MAX_DATE_MS, _MAX_DATE_MS)
        .when(millis < _MIN_DATE_MS, _MIN_DATE_MS)
        .otherwise(millis)
    )
