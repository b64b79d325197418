"""Watermarks based on arrival time.

Spark normally advances a watermark from the maximum event time seen, so one producer whose clock
runs ahead makes all other records late. Arrival times are set by the receiver instead. The
watermark is therefore declared on the arrival time and its metadata copied to an event-time
column, which Spark's stateful operators then compare against the watermark.
"""

from pyspark.sql import DataFrame

from tidewatch.functions.millis import to_timestamp
from tidewatch.functions.values import ColumnLike

ARRIVED_AT = "arrived_at"
EVENT_TIME = "event_time"


def with_arrival_watermark(stream_df: DataFrame, delay_ms: int) -> DataFrame:
    """Add a watermark that expires times more than ``delay_ms`` before the latest arrival."""
    timestamped_df = stream_df.withColumn(ARRIVED_AT, to_timestamp("received_ms"))
    return timestamped_df.withWatermark(ARRIVED_AT, f"{delay_ms + 1} milliseconds")


def with_event_time(
    stream_df: DataFrame, millis: ColumnLike, name: str = EVENT_TIME
) -> DataFrame:
    """Add the event-time column ``name``; state is evicted once the watermark passes its value."""
    if ARRIVED_AT not in stream_df.columns:
        raise ValueError(
            "apply with_arrival_watermark to a stream before a stateful operator"
        )
    watermark_metadata = stream_df.schema[ARRIVED_AT].metadata
    return stream_df.select(
        "*", to_timestamp(millis).alias(name, metadata=watermark_metadata)
    ).drop(ARRIVED_AT)


def select_with_watermark(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select ``columns`` and ``aliases`` (given as ``new=old``), preserving any watermark column."""
    watermark_cols = [ARRIVED_AT] if ARRIVED_AT in df.columns else []
    return df.select(
        *columns, *(df[old].alias(new) for new, old in aliases.items()), *watermark_cols
    )
