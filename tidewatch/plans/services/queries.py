"""Run the services over historical data and build the combined alert table."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.loads.alerts import AlertTable, build_alert_history
from tidewatch.loads.publishing import Publisher
from tidewatch.sources.registry import load_registry
from tidewatch.sources.schemas import (
    SENSOR_READINGS,
    STOCK_PRICES,
    STREAMS,
    TOPIC_MESSAGES,
    USER_EVENTS,
    WEATHER_REPORTS,
)
from tidewatch.sources.tables import read_table
from tidewatch.storage import work_folder
from tidewatch.streaming import dashboards
from tidewatch.streaming.messages import (
    message_checks,
    with_record_landing,
    summarize_outcomes,
    make_publishing_job,
)
from tidewatch.streaming.replay import catch_up, replay


def producer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streaming producer's published, failed and unencodable sends by topic and hour."""
    registry = load_registry(spark, data_dir)
    run = replay(spark, data_dir, STREAMS, make_publishing_job(registry))
    return Publisher(run.output, registry).hourly_counts(*STREAMS)


def checks_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service that decodes and checks raw messages, and summarize outcomes by topic."""
    job = message_checks(load_registry(spark, data_dir))
    return summarize_outcomes(catch_up(spark, data_dir, [TOPIC_MESSAGES], job).output)


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all six alert types over the full history as JSON records and return the table."""
    table_names = (STOCK_PRICES, SENSOR_READINGS, WEATHER_REPORTS)
    alert_table = AlertTable(work_folder(spark, "alerts"))
    alert_table.replace_days(
        build_alert_history(
            *(read_table(spark, data_dir, name) for name in table_names)
        )
    )
    return alert_table.read()
