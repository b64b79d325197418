"""Core abstractions for streaming jobs and their runtime environment."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, least, lit, when

from tidewatch.functions.millis import (
    HOUR_MS,
    floor_to,
    has_event_time,
    is_on_time,
    utc_day,
)
from tidewatch.operators.reach import overlapping
from tidewatch.operators.temporal import MIN_SALT_BUCKETS
from tidewatch.operators.watermarks import with_arrival_watermark
from tidewatch.operators.windows import WINDOW
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sinks.feeds import Feed, FeedSink, FolderFeedSink
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sinks.writes import DAY
from tidewatch.storage import Folder, cached
from tidewatch.streaming.carried import StateTable

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Flow:
    """A streaming query that calls ``handle`` with each micro-batch of ``stream`` and its id.

    The last batch is replayed after a failure, so ``handle`` must be idempotent.
    ``is_upstream`` marks a flow whose output other flows read.
    """

    name: str
    stream: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    is_upstream: bool = False


@dataclass(frozen=True)
class Deployment:
    """The sources, sinks, state location and settings for streaming jobs.

    ``source`` opens a table by name as a stream.
    ``feed_sink`` is the sink for published feeds; it defaults to folders under ``output``.
    ``trigger_seconds`` is the trigger interval; if unset, jobs stop once the input is exhausted.
    ``arrival_skew_ms`` is how far out of arrival order micro-batches may be, e.g. when reads from
    one broker partition lag behind another. State is retained that much longer, and
    order-dependent jobs buffer records for that long.
    ``check_order`` is called with each table that a job needs in arrival order, and may reject it.
    ``join_lanes`` is the number of salt buckets for join pairs with the same key and time.
    ``spark_settings`` overrides the session config for these jobs only.
    """

    spark: SparkSession
    source: Callable[[str], DataFrame]
    output: Folder
    state: Folder
    rules: Rules = DEFAULT_RULES
    feed_sink: FeedSink | None = None
    trigger_seconds: float | None = None
    arrival_skew_ms: int = 0
    check_order: Callable[[str], None] = lambda table: None
    join_lanes: int = MIN_SALT_BUCKETS
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def arrivals(
        self, table: str, watermark: bool = False, ordered: bool = True
    ) -> DataFrame:
        """Open a table as a stream, with observed metrics for the progress reports.

        ``watermark`` adds a watermark for Spark-managed state, which lags the arrival time by the
        allowed lateness plus the arrival skew.
        """
        if ordered:
            self.check_order(table)
        stream_df = self.source(table)
        lateness_ms = self.rules.lateness_ms
        if watermark:
            stream_df = with_arrival_watermark(
                stream_df, lateness_ms + self.arrival_skew_ms
            )
        # observe() blocks predicate pushdown, so the watermark sees every record.
        return stream_df.observe(
            table,
            count("*").alias("records"),
            count_if(has_event_time() & ~is_on_time(lateness_ms)).alias("late_records"),
            F.max("received_ms").alias("newest_arrival_ms"),
        )

    def timely(self, table: str) -> DataFrame:
        """Return the watermarked ``arrivals`` with an event time within the allowed lateness."""
        return self.arrivals(table, watermark=True).filter(
            is_on_time(self.rules.lateness_ms)
        )

    def horizon_ms(self, clock_ms: int | None) -> int:
        """Return the earliest event time ``timely`` can emit after an arrival at ``clock_ms``."""
        return (
            0
            if clock_ms is None
            else clock_ms - self.rules.lateness_ms - self.arrival_skew_ms
        )

    def in_arrival_order(
        self,
        name: str,
        handler: BatchHandler,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> BatchHandler:
        """Wrap ``handler`` to buffer rows until no row with an earlier arrival time can follow.

        ``compact`` optionally reduces the buffered rows.
        """
        if not self.arrival_skew_ms:
            return handler
        buffer_table = StateTable(self.state / "held-back" / name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            buffered_df = buffer_table.before(batch_id, like=batch_df).unionByName(
                batch_df
            )
            with cached(
                compact(buffered_df) if compact else buffered_df
            ) as buffered_df:
                clock_ms = newest_arrival_ms(buffered_df) or 0
                is_ready = col("received_ms") < clock_ms - self.arrival_skew_ms
                handler(buffered_df.filter(is_ready), batch_id)
                buffer_table.add(buffered_df.filter(~is_ready), batch_id)

        return process_batch

    def publish(self, feed: Feed, df: DataFrame, batch_id: int) -> bool:
        """Publish a batch. Return False if it was skipped because it was already published."""
        return (self.feed_sink or FolderFeedSink(self.output)).publish(
            feed, df, batch_id
        )

    def feed_flow(
        self, feed: Feed, stream_df: DataFrame, output_mode: str = "append"
    ) -> Flow:
        """Build a flow that publishes a stateful stream's rows to ``feed`` unchanged."""
        observed_df = stream_df.observe(feed.name, count("*").alias("records"))
        return Flow(
            feed.name,
            observed_df,
            make_stateful_handler(partial(self.publish, feed)),
            output_mode,
        )


Job = Callable[[Deployment], list[Flow]]


def make_stateful_handler(write: BatchHandler) -> BatchHandler:
    """Wrap ``write`` so that Spark-managed state is committed even when it skips a batch.

    Spark commits state as a side effect of computing the batch. If ``write`` returns a falsy value
    because a replayed batch's output already exists, a no-op write forces the computation.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return process_batch


def window_upsert_flow(
    name: str, windows_df: DataFrame, table: VersionedTable, *keys: str
) -> Flow:
    """Build a flow that upserts updated window aggregates into a table partitioned by day."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> bool:
        if (load_id := f"batch{batch_id}") in table.loads():
            return False
        table.upsert(
            updates_df.withColumn(DAY, utc_day(WINDOW)), [WINDOW, *keys], load_id
        )
        table.remove_superseded()
        return True

    return Flow(name, windows_df, make_stateful_handler(upsert_batch), "update")


def newest_arrival_ms(df: DataFrame, column: str = "received_ms") -> int | None:
    return df.agg(F.max(column)).first()[0]


@dataclass(frozen=True)
class Extent:
    """A micro-batch's arrival time range and the hourly buckets of its on-time events."""

    oldest_ms: int | None
    newest_ms: int | None
    hours: list[int]

    @classmethod
    def of(cls, df: DataFrame, is_timely: Column | bool = True) -> "Extent":
        # Clock skew can put an event arbitrarily far in the future, so cap it at its arrival time.
        hour = floor_to(least("event_ms", "received_ms"), HOUR_MS)
        hours = collect_set(when(lit(is_timely), hour))
        return cls(*df.agg(F.min("received_ms"), F.max("received_ms"), hours).first())

    def reaches(self, time_col: str, margin_ms: int) -> Column:
        """Build a coarse filter covering ``time_col`` within ``margin_ms`` of any on-time event."""
        hour_ranges = [
            (hour - margin_ms, hour + HOUR_MS + margin_ms) for hour in self.hours
        ]
        future_ranges = [(self.oldest_ms - margin_ms, math.inf)] if self.hours else []
        return overlapping(time_col, time_col, hour_ranges + future_ranges)
