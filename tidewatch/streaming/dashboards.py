"""Provisional window aggregates for dashboards, published on every trigger that updates them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidewatch.operators import profiles, sensors, stocks
from tidewatch.operators.windows import PANE, WINDOW, filter_overlapping_panes
from tidewatch.session import run_concurrently
from tidewatch.sinks import layouts
from tidewatch.sinks.feeds import FolderFeedSink
from tidewatch.sinks.writes import BATCH
from tidewatch.sources.schemas import SENSOR_READINGS, STOCK_PRICES, USER_EVENTS
from tidewatch.storage import Folder, cached
from tidewatch.streaming.carried import StateTable
from tidewatch.streaming.deployment import Deployment, Extent, Flow
from tidewatch.streaming.stocks import TICK_COLUMNS, market_overview

# Maps each feed to its (item count column, headline metric column).
_HEADLINE_METRICS = {
    layouts.LIVE_AVERAGES: ("tick_count", "current_average"),
    layouts.LIVE_SENSOR_STATISTICS: ("reading_count", "mean_value"),
    layouts.LIVE_SEGMENTS: ("event_count", "activity_score"),
    layouts.MARKET_OVERVIEW: ("active_symbols", "average_price"),
}


def moving_averages(deployment: Deployment) -> list[Flow]:
    """Publish moving averages for the windows updated by each batch."""
    rules = deployment.rules
    feed = layouts.LIVE_AVERAGES
    window_ms = rules.average_window_ms

    def evict_expired_panes(panes_df: DataFrame, horizon_ms: int) -> DataFrame:
        return panes_df.filter(col(PANE) > horizon_ms - window_ms)

    state_table = StateTable(
        deployment.state / "closing-panes", evict_expired_panes, PANE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            stocks.closing_panes(batch_df, rules)
        ) as panes_df:
            extent = Extent.of(batch_df)
            state_df = state_table.before(batch_id, like=panes_df).filter(
                extent.reaches(PANE, window_ms)
            )
            combined_df = panes_df.withColumn("is_new", lit(True)).unionByName(
                filter_overlapping_panes(state_df, batch_df, ["symbol"], window_ms),
                allowMissingColumns=True,
            )
            averages_df = stocks.compute_moving_averages(
                combined_df, rules, F.max("is_new").alias("is_changed")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: deployment.publish(
                    feed, averages_df.filter("is_changed"), batch_id
                ),
                lambda: state_table.add(
                    panes_df, batch_id, deployment.horizon_ms(extent.newest_ms)
                ),
            )

    ticks_df = stocks.filter_valid_ticks(deployment.timely(STOCK_PRICES)).select(
        *TICK_COLUMNS
    )
    return [Flow(feed.name, ticks_df, process_batch)]


def sensor_statistics(deployment: Deployment) -> list[Flow]:
    """Publish sensor statistics for the windows updated by each batch."""
    measurements_df = sensors.measurements(deployment.timely(SENSOR_READINGS))
    statistics_df = sensors.sliding_statistics(measurements_df, deployment.rules)
    return [
        deployment.feed_flow(layouts.LIVE_SENSOR_STATISTICS, statistics_df, "update")
    ]


def segments(deployment: Deployment) -> list[Flow]:
    """Republish a user's hourly profile whenever new events update it."""
    events_df = profiles.user_events(deployment.timely(USER_EVENTS))
    profiles_df = profiles.hourly_profiles(events_df, deployment.rules)
    return [deployment.feed_flow(layouts.LIVE_SEGMENTS, profiles_df, "update")]


JOBS = (moving_averages, sensor_statistics, segments, market_overview)


def read_published_updates(output: Folder) -> DataFrame:
    """Read every dashboard update and its headline metric. Later batches supersede earlier ones."""
    update_dfs = (
        FolderFeedSink(output)
        .read(feed)
        .select(
            lit(feed.name).alias("feed"),
            col(feed.key).cast("string").alias("entity_id"),
            WINDOW,
            col(BATCH).alias("batch_id"),
            col(count_col).alias("item_count"),
            col(value_col).alias("headline_value"),
        )
        for feed, (count_col, value_col) in _HEADLINE_METRICS.items()
    )
    return reduce(DataFrame.unionByName, update_dfs)
