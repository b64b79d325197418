"""Sensor analytics over stored readings, in batch or by replaying them through a streaming job."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.millis import EVENT_ORDER
from tidewatch.functions.values import format_map_entries
from tidewatch.loads.json_lines import export_json_lines, import_json_lines
from tidewatch.models import sensor_fits
from tidewatch.operators import baselines
from tidewatch.operators.series import Series
from tidewatch.sources.schemas import SENSOR_READINGS, TABLE_SCHEMAS, WEATHER_REPORTS
from tidewatch.sources.tables import read_table
from tidewatch.storage import work_folder
from tidewatch.streaming.checks import CheckResults, record_checks
from tidewatch.streaming.deployment import newest_arrival_ms
from tidewatch.streaming.replay import catch_up, replay

_log = logging.getLogger(__name__)


def sensor_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming checks for out-of-range temperatures, low batteries and delivery lag."""
    run = catch_up(spark, data_dir, [SENSOR_READINGS], record_checks(SENSOR_READINGS))
    findings = CheckResults(run.output, SENSOR_READINGS).findings()
    return findings.select("record_id", "finding", "sensor_id", "observed")


def sensor_weather_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each sensor's temperature on its site's weather to estimate bias and sheltering."""
    reports = read_table(spark, data_dir, WEATHER_REPORTS)
    return sensor_fits.fit_thermometer_calibration(
        _read_sensor_readings(spark, data_dir), reports
    )


def battery_depletion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's battery drain rate and the days until the maintenance threshold."""
    return sensor_fits.forecast_battery_life(_read_sensor_readings(spark, data_dir))


def sensor_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings as JSON Lines and read them back."""
    folder = work_folder(spark, "sensor-json")
    export_json_lines(_read_sensor_readings(spark, data_dir), folder / "lines")
    import_result = import_json_lines(folder / "lines", TABLE_SCHEMAS[SENSOR_READINGS])
    bad_records_path = (folder / "unreadable-lines").path
    import_result.unreadable.write.parquet(bad_records_path)
    if (
        count := spark.read.schema(import_result.unreadable.schema)
        .parquet(bad_records_path)
        .count()
    ):
        _log.warning(
            "%d lines could not be read; they are listed in %s", count, bad_records_path
        )
    return import_result.records.withColumn(
        "metadata_pairs", format_map_entries("metadata")
    ).drop("metadata")


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_READINGS)
