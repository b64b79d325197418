"""Row-level scoring and classification expressions for records and profiles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, upper, when

from tidewatch.functions.values import ColumnLike, as_column
from tidewatch.rules import DEFAULT_RULES, Rules

_SCORE_DIVISOR = 10.0
_MAX_SCORE = 10.0


def is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def spread_percent(bid: ColumnLike, ask: ColumnLike, price: ColumnLike) -> Column:
    """Return the bid-ask spread as a percentage of the price."""
    return try_divide(as_column(ask) - as_column(bid), price) * 100


def extract_searched_symbol(page: ColumnLike, symbols: Sequence[str]) -> Column:
    """Return the first of ``symbols`` that is a substring of the upper-cased page, or null."""
    upper_page = upper(page)
    return coalesce(*(when(upper_page.contains(symbol), symbol) for symbol in symbols))


def segment(
    event_count: ColumnLike, purchased: ColumnLike, rules: Rules = DEFAULT_RULES
) -> Column:
    """Label users with a purchase as CUSTOMER and segment the rest by event count."""
    event_count = as_column(event_count)
    return (
        when(as_column(purchased), "CUSTOMER")
        .when(event_count > rules.high_engagement_events, "HIGH_ENGAGEMENT")
        .when(event_count > rules.medium_engagement_events, "MEDIUM_ENGAGEMENT")
        .otherwise("LOW_ENGAGEMENT")
    )


def activity_score(event_count: ColumnLike, type_count: ColumnLike) -> Column:
    """Score activity from 0 to 10 based on the event count and the number of event types."""
    score = as_column(event_count) * as_column(type_count) / _SCORE_DIVISOR
    return least(score, lit(_MAX_SCORE))


def engagement_level(score: ColumnLike, rules: Rules = DEFAULT_RULES) -> Column:
    score = as_column(score)
    return (
        when(score > rules.high_engagement_score, "HIGH")
        .when(score > rules.medium_engagement_score, "MEDIUM")
        .otherwise("LOW")
    )


def maintenance_type(
    last_seen_ms: ColumnLike, now_ms: ColumnLike, rules: Rules
) -> Column:
    """Classify a sensor as LOW_BATTERY, else OFFLINE if past the offline timeout, else null."""
    return when(col("battery_level") < rules.maintenance_battery, "LOW_BATTERY").when(
        as_column(last_seen_ms) < as_column(now_ms) - rules.offline_ms, "OFFLINE"
    )
