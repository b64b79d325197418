"""A single table for all alert types, backfilled from historical data."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidewatch.functions.millis import EVENT_ORDER, utc_day
from tidewatch.operators import fleet, sensors, stocks
from tidewatch.operators.series import Series
from tidewatch.operators.windows import WINDOW
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sinks import layouts
from tidewatch.sinks.feeds import Feed
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sinks.writes import DAY
from tidewatch.storage import Folder


class AlertTable:
    """A table of alerts, partitioned by day and alert type."""

    def __init__(self, folder: Folder):
        self._table = VersionedTable(folder, [DAY, "alert_type"])

    def replace_days(self, alerts: DataFrame, days: Sequence[str] = ()) -> None:
        """Overwrite the day partitions in ``alerts`` and clear any others listed in ``days``."""
        alerts_with_day = alerts.withColumn(DAY, utc_day("event_ms"))
        self._table.replace(alerts_with_day, f"run{uuid.uuid4().hex}", days)

    def read(self) -> DataFrame:
        return self._table.read().drop(DAY)


def build_alert_history(
    ticks: DataFrame,
    readings: DataFrame,
    reports: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute all six alert types in event-time order, each with its feed's JSON payload.

    ``detail_id`` distinguishes alerts for the same record: the window, the weather report id, or 0.
    """
    ticks = stocks.filter_valid_ticks(ticks)
    measurements = sensors.measurements(readings)
    symbol_series = stocks.symbol_series(ticks)
    sensor_series = Series.balanced(measurements, ["sensor_key"], EVENT_ORDER)
    deviations = sensors.weather_deviations(readings, reports, rules).withColumnRenamed(
        "reading_record_id", "record_id"
    )
    moving_average_alerts = stocks.detect_moving_average_alerts(
        ticks, symbol_series, rules
    )
    volatility_alerts = stocks.with_volatility(ticks, symbol_series, rules).filter(
        "is_high"
    )
    alert_specs = [
        (layouts.MOVING_AVERAGE_ALERTS, moving_average_alerts, WINDOW),
        (
            layouts.VOLUME_SURGE_ALERTS,
            stocks.detect_volume_surges(ticks, symbol_series, rules),
            WINDOW,
        ),
        (layouts.volatility_alerts(rules), volatility_alerts),
        (
            layouts.SENSOR_ANOMALY_ALERTS,
            sensors.anomalies(measurements, sensor_series, rules),
            WINDOW,
        ),
        (layouts.MAINTENANCE_ALERTS, fleet.maintenance_alerts(readings, rules)),
        (layouts.WEATHER_DEVIATION_ALERTS, deviations, "weather_record_id"),
    ]
    return reduce(
        DataFrame.unionByName, (_to_alert_records(*spec) for spec in alert_specs)
    )


def _to_alert_records(
    feed: Feed, alerts: DataFrame, detail_column: str | None = None
) -> DataFrame:
    return alerts.select(
        lit(feed.constants["alertType"]).alias("alert_type"),
        "record_id",
        (col(detail_column) if detail_column else lit(0).cast("bigint")).alias(
            "detail_id"
        ),
        col(feed.key).alias("alert_key"),
        "event_ms",
        feed.payload(col("event_ms")).alias("payload"),
    )
