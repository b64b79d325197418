"""Hourly weather aggregates per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    when,
)

from tidewatch.functions.millis import HOUR_MS, has_event_time
from tidewatch.functions.values import finite, is_non_empty, is_out_of_range
from tidewatch.operators.windows import WINDOW, group_by_window
from tidewatch.rules import DEFAULT_RULES, Rules

_SECTORS = 8
_SECTOR_DEGREES = 360 // _SECTORS


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(is_non_empty("station_id") & has_event_time())


def aggregate_station_hourly(
    reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate reports by station and hour. Invalid values are ignored per column, not per row."""
    temperature, pressure, wind_speed = (
        when(finite(name), col(name))
        for name in ("temperature", "pressure", "wind_speed")
    )
    humidity = when(col("humidity").between(0, 100), col("humidity"))
    direction = col("wind_direction")
    sector = when(
        direction.between(0, 360),
        floor((direction + _SECTOR_DEGREES // 2) / _SECTOR_DEGREES) % _SECTORS,
    )
    sector_counts = array(*(count_if(sector == index) for index in range(_SECTORS)))
    prevailing_sector = when(
        count(sector) > 0, array_position(sector_counts, array_max(sector_counts)) - 1
    )
    hourly_df = group_by_window(
        filter_valid_reports(reports), ["station_id"], HOUR_MS
    ).agg(
        count("*").alias("reports"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        avg(temperature).alias("mean_temperature"),
        avg(humidity).alias("mean_humidity"),
        avg(pressure).alias("mean_pressure"),
        F.max(wind_speed).alias("max_wind_speed"),
        count_if(is_out_of_range(temperature, rules.weather_temperature_range)).alias(
            "extreme_reports"
        ),
        count_if(wind_speed > rules.high_wind_speed).alias("high_wind_reports"),
        prevailing_sector.cast("int").alias("wind_sector"),
    )
    return hourly_df.select("station_id", WINDOW, *hourly_df.columns[2:])
