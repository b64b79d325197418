"""Approximate distinct user counts using bounded-size HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from tidewatch.functions.millis import DAY_MS, HOUR_MS, floor_to, has_event_time
from tidewatch.functions.scoring import is_event_type
from tidewatch.functions.values import ColumnLike, is_non_empty, coalesce_empty
from tidewatch.operators.windows import WINDOW, group_by_window

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def active_users(events: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Count events and estimate distinct users and session IDs per window.

    Accepts a batch DataFrame or a watermarked stream.
    """
    session_id = when(is_non_empty("session_id"), col("session_id"))
    return (
        group_by_window(_filter_attributable_events(events), [], window_ms)
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(_hll_sketch("user_id")).alias("active_users"),
            hll_sketch_estimate(_hll_sketch(session_id)).alias("active_sessions"),
        )
        .select(WINDOW, "event_count", "active_users", "active_sessions")
    )


def audience_summaries(events: DataFrame) -> DataFrame:
    """Aggregate event counts and HLL sketches of users and buyers by day, country and device."""
    return (
        _filter_attributable_events(events)
        .groupBy(
            floor_to("event_ms", DAY_MS).alias("day_start_ms"),
            coalesce_empty("country").alias("country"),
            coalesce_empty("device").alias("device"),
        )
        .agg(
            count("*").alias("event_count"),
            _hll_sketch("user_id").alias("users"),
            _hll_sketch(when(is_event_type("PURCHASE"), col("user_id"))).alias(
                "buyers"
            ),
        )
    )


def audience_rollup(summaries: DataFrame) -> DataFrame:
    """Aggregate ``audience_summaries`` into a cube over day, country and device.

    A rolled-up day appears as -1, and a rolled-up country or device as ``*``. ``rollup_level`` is
    a bitmask of the rolled-up dimensions: 4 for day, 2 for country and 1 for device.
    """
    return (
        summaries.cube("day_start_ms", "country", "device")
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_count"),
        )
        .fillna({"day_start_ms": -1, "country": "*", "device": "*"})
        .select(
            "rollup_level",
            "day_start_ms",
            "country",
            "device",
            "event_count",
            "user_count",
            "buyer_count",
        )
    )


def _filter_attributable_events(events: DataFrame) -> DataFrame:
    return events.filter(is_non_empty("user_id") & has_event_time())


def _hll_sketch(ids: ColumnLike) -> Column:
    return hll_sketch_agg(ids, _HLL_LG_CONFIG_K)
