"""Metrics and alerts on the streams, their producers and their consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.functions.values import format_map_entries
from tidewatch.operators import delivery, quality, rates, uptime
from tidewatch.sources.schemas import (
    METRIC_SAMPLES,
    PUBLISH_LOG,
    SERVICE_ROSTER,
    STREAMS,
)
from tidewatch.sources.tables import read_streams, read_table
from tidewatch.streaming import checks as live
from tidewatch.streaming.dashboards import segments
from tidewatch.streaming.progress import TRACK_STATE_ROWS_CONF, read_progress
from tidewatch.streaming.rates import read_published_rate_alerts, rate_alerts
from tidewatch.streaming.replay import replay

_EPISODE_COLUMNS = ("start_ms", "fired_ms", "end_ms")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's per-minute record counts, error counts and lag for each stream."""
    run = replay(spark, data_dir, STREAMS, live.ingest_metrics)
    return live.metrics_table(run.output).read().drop("day")


def live_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-trigger progress for the ingest metrics and segment jobs.

    Covers duration, throughput, backlog, state size and tapped record counts. Backlog is limited to
    what a running query can observe: ``behind_ms``, the age of the latest record that a trigger
    read, and ``offsets_behind``, which only brokers report.
    """
    jobs = (live.ingest_metrics, segments)
    spark_conf = {TRACK_STATE_ROWS_CONF: "true"}
    run = replay(spark, data_dir, STREAMS, *jobs, spark_settings=spark_conf)
    return read_progress(run.output).select(
        "flow",
        "batch_id",
        "input_rows",
        "behind_ms",
        "offsets_behind",
        "processing_ms",
        "rows_per_second",
        "state_rows",
        "state_bytes",
        "late_records",
        "dropped_by_watermark",
        format_map_entries("tapped_records").alias("tapped_records"),
    )


def daily_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily findings per record check, to show the alert volume each threshold produces."""
    return quality.count_daily_findings(read_streams(spark, data_dir))


def late_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order each stream arrives and how much exceeds the allowed lateness."""
    return quality.late_records(read_streams(spark, data_dir))


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly median and tail delivery lag for each stream."""
    return quality.lag_percentiles(read_streams(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, default, non-finite and negative values per payload field and day."""
    return quality.profile_fields(read_streams(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with at least 1% of their stream's records, which would cause partition skew."""
    return quality.find_hot_keys(read_streams(spark, data_dir))


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate producer sends, failures, errors and send latency in five-minute windows."""
    return delivery.compute_publish_metrics(read_table(spark, data_dir, PUBLISH_LOG))


def failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least five minutes with a high consumer or producer failure rate."""
    samples = read_table(spark, data_dir, METRIC_SAMPLES)
    episodes = rates.find_alert_episodes(samples, rates.FAILURE_RULES)
    peak_rate = col("worst_rate").alias("peak_rate")
    return episodes.select("instance_id", "metric", *_EPISODE_COLUMNS, peak_rate)


def throughput_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least ten minutes when a producer sent under 100 messages per second."""
    samples = read_table(spark, data_dir, METRIC_SAMPLES)
    episodes = rates.find_alert_episodes(samples, rates.THROUGHPUT_RULES)
    return episodes.select(
        "instance_id", *_EPISODE_COLUMNS, col("worst_rate").alias("lowest_rate")
    )


def rate_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error-rate, failure-rate and throughput alerts the streaming job fires and resolves."""
    return read_published_rate_alerts(
        replay(spark, data_dir, [METRIC_SAMPLES], rate_alerts).output
    )


def service_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a producer or consumer could not be scraped for over a minute."""
    return uptime.find_outages(read_table(spark, data_dir, METRIC_SAMPLES))


def unplanned_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over a minute when an instance on the service roster was not seen running."""
    samples = read_table(spark, data_dir, METRIC_SAMPLES)
    return uptime.find_unplanned_downtime(
        samples, read_table(spark, data_dir, SERVICE_ROSTER)
    )
