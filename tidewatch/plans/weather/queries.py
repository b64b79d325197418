"""Weather analytics over stored reports, in batch or by replaying them through streaming checks."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.models import weather_outliers
from tidewatch.operators import neighbours, weather
from tidewatch.sources.schemas import WEATHER_REPORTS
from tidewatch.sources.tables import read_table
from tidewatch.storage import work_folder
from tidewatch.streaming.checks import CheckResults, record_checks
from tidewatch.streaming.replay import catch_up


def weather_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming checks for extreme temperatures, high winds and delivery lag."""
    run = catch_up(spark, data_dir, [WEATHER_REPORTS], record_checks(WEATHER_REPORTS))
    findings = CheckResults(run.output, WEATHER_REPORTS).findings()
    return findings.select("record_id", "finding", "station_id", "observed")


def weather_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by station and hour, including counts of extreme reports."""
    return weather.aggregate_station_hourly(
        read_table(spark, data_dir, WEATHER_REPORTS)
    )


def weather_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with the median of the stations within 25 km."""
    return neighbours.compare_with_neighbours(
        read_table(spark, data_dir, WEATHER_REPORTS)
    )


def weather_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-station models, then use them to compute each report's outlier score."""
    reports = weather_outliers.filter_complete_reports(
        read_table(spark, data_dir, WEATHER_REPORTS)
    )
    models_path = work_folder(spark, "station-models").path
    weather_outliers.station_models(reports).write.parquet(models_path)
    return weather_outliers.score_reports(reports, spark.read.parquet(models_path))
