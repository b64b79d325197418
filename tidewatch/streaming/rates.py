"""Streaming rate alerts on producer and consumer counter metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tidewatch.functions.millis import HOUR_MS, floor_to
from tidewatch.functions.values import holds
from tidewatch.operators import rates
from tidewatch.operators.lookups import look_up
from tidewatch.operators.rates import RANGE_MS, SERIES_KEYS, STEP_MS, RateRule
from tidewatch.operators.series import limit_per_partition
from tidewatch.session import run_concurrently
from tidewatch.sinks.feeds import FolderFeedSink
from tidewatch.sinks.layouts import RATE_ALERTS
from tidewatch.sinks.writes import batch_folder, write_batch
from tidewatch.sources.schemas import METRIC_SAMPLES
from tidewatch.storage import Folder, cached
from tidewatch.streaming.carried import StateTable
from tidewatch.streaming.deployment import Deployment, Flow

_ALERT_KEY = ("alert_type", "instance_id", "start_ms")
_WITHDRAWN = "WITHDRAWN"


def rate_alerts(
    deployment: Deployment, rules: Sequence[RateRule] = rates.ALL_RULES
) -> list[Flow]:
    """Publish an alert as soon as it fires, and again when it is extended or resolved.

    Late samples are never dropped: an out-of-order sample corrects or retracts alerts. The job
    therefore retains all samples, indexed by series and hour. Each batch recomputes only the
    series it contains, starting shortly before the earliest new sample of each.
    """
    history_folder = deployment.state / "counter-history"
    index_table = StateTable(deployment.state / "counter-hours", _merge_hourly_index)
    alert_table = StateTable(deployment.state / "rate-alerts", _get_current_alerts)
    hold_ms = max(rule.hold_ms for rule in rules)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_id_col = lit(batch_id).cast("bigint")
        write_batch(batch_df, history_folder, batch_id)

        def read_samples_since(first_batch_id: int) -> DataFrame:
            paths = (
                batch_folder(history_folder, n).path
                for n in range(first_batch_id, batch_id + 1)
            )
            return spark.read.schema(batch_df.schema).parquet(*paths)

        new_df = read_samples_since(batch_id)
        hours = new_df.select(
            *SERIES_KEYS, floor_to("scraped_ms", HOUR_MS).alias("hour_ms")
        ).distinct()
        hours = hours.withColumn("first_batch", batch_id_col)
        index_df = index_table.before(batch_id, like=hours)
        template_df = _compute_alerts(new_df, rules).withColumn(
            "written_by", batch_id_col
        )
        alerts_df = _get_current_alerts(
            alert_table.before(batch_id, like=template_df)
        ).drop("written_by")

        with cached(_scopes(hours, index_df, alerts_df, hold_ms)) as bounds_df:
            scan_hours_df = index_df.join(bounds_df, list(SERIES_KEYS)).filter(
                _is_not_before("read_ms", "hour_ms")
            )
            first_batch_id = scan_hours_df.agg(
                coalesce(F.min("first_batch"), batch_id_col)
            ).first()[0]
            recent_df = look_up(
                read_samples_since(first_batch_id), bounds_df, SERIES_KEYS
            )
            recomputed_df = _compute_alerts(
                recent_df.filter(_is_not_before("read_ms", "scraped_ms")), rules
            )
            changes_df = _diff_alerts(
                _filter_unsettled_alerts(alerts_df, bounds_df),
                _filter_unsettled_alerts(recomputed_df, bounds_df),
            )
            with cached(
                changes_df.withColumn("written_by", batch_id_col)
            ) as changes_df:
                deployment.publish(RATE_ALERTS, changes_df, batch_id)
                run_concurrently(
                    spark,
                    lambda: alert_table.add(changes_df, batch_id),
                    lambda: index_table.add(hours, batch_id),
                )

    return [
        Flow(
            RATE_ALERTS.name,
            rates.filter_monitored_samples(deployment.source(METRIC_SAMPLES), rules),
            process_batch,
        )
    ]


def read_published_rate_alerts(output: Folder) -> DataFrame:
    """Read the latest record for each alert, excluding retracted alerts."""
    alerts_df = FolderFeedSink(output).read_latest(RATE_ALERTS, *_ALERT_KEY)
    return alerts_df.filter(col("status") != _WITHDRAWN).select(
        *_ALERT_KEY, "fired_ms", "end_ms", "resolved_ms", "worst_rate"
    )


def _compute_alerts(samples_df: DataFrame, rules: Sequence[RateRule]) -> DataFrame:
    status = when(isnull("resolved_ms"), "FIRING").otherwise("RESOLVED").alias("status")
    return rates.find_alert_episodes(samples_df, rules).select(
        *_ALERT_KEY, "metric", "fired_ms", "end_ms", "resolved_ms", "worst_rate", status
    )


def _scopes(
    hours: DataFrame, index_df: DataFrame, alerts_df: DataFrame, hold_ms: int
) -> DataFrame:
    """Return the two recomputation bounds for each series with new samples.

    Rates up to ``settled_ms`` are unchanged because an existing sample lies between it and the new
    ones. Samples from ``read_ms`` onward are enough to fully recompute every episode that extends
    past ``settled_ms``. A null bound means the start of the series.
    """

    def find_last_hour_before(
        bounds_df: DataFrame, cutoff_col: str, output_col: str
    ) -> DataFrame:
        earlier_hour = when(col("hour_ms") + HOUR_MS <= col(cutoff_col), col("hour_ms"))
        joined_df = bounds_df.join(index_df, list(SERIES_KEYS), "left")
        return (
            joined_df.groupBy(*bounds_df.columns)
            .agg(F.max(earlier_hour).alias(output_col))
            .drop(cutoff_col)
        )

    affected_series_df = hours.groupBy(*SERIES_KEYS).agg(
        F.min("hour_ms").alias("changed_ms")
    )
    settled_df = find_last_hour_before(affected_series_df, "changed_ms", "settled_ms")
    # An episode older than the hold duration has already fired, so its start time is in state.
    earliest_fired_start = F.min(when(_is_unsettled(), col("start_ms")))
    earliest_start = least(
        earliest_fired_start, col("settled_ms") - hold_ms - 2 * STEP_MS
    )
    needed_ms = when(
        isnotnull("settled_ms"), earliest_start - RANGE_MS - STEP_MS
    ).alias("needed_ms")
    lookback_df = (
        settled_df.join(alerts_df, list(SERIES_KEYS), "left")
        .groupBy(*settled_df.columns)
        .agg(needed_ms)
    )
    return find_last_hour_before(lookback_df, "needed_ms", "read_ms")


def _filter_unsettled_alerts(alerts_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    joined_df = alerts_df.join(bounds_df, list(SERIES_KEYS))
    return joined_df.filter(_is_unsettled()).select(*alerts_df.columns)


def _is_unsettled() -> Column:
    return ~holds(col("end_ms") + STEP_MS < col("settled_ms"))


def _is_not_before(start_col: str, time_col: str) -> Column:
    return ~holds(col(time_col) < col(start_col))


def _diff_alerts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return new and updated alerts, plus removed alerts with the status ``WITHDRAWN``."""
    joined_df = before_df.select(*_ALERT_KEY, struct("*").alias("before")).join(
        after_df.select(*_ALERT_KEY, struct(*before_df.columns).alias("after")),
        list(_ALERT_KEY),
        "full",
    )
    record = coalesce("after", col("before").withField("status", lit(_WITHDRAWN)))
    changes_df = joined_df.filter(~col("before").eqNullSafe(col("after")))
    return changes_df.select(record.alias("record")).select("record.*")


def _get_current_alerts(records: DataFrame, horizon_ms: int = 0) -> DataFrame:
    latest_df = limit_per_partition(
        records, Window.partitionBy(*_ALERT_KEY).orderBy(desc("written_by")), 1
    )
    return latest_df.filter(col("status") != _WITHDRAWN)


def _merge_hourly_index(hours: DataFrame, horizon_ms: int) -> DataFrame:
    return hours.groupBy(*SERIES_KEYS, "hour_ms").agg(
        F.min("first_batch").alias("first_batch")
    )
