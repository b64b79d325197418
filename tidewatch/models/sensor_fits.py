"""Per-sensor least-squares regressions, fitted by aggregation so a sensor's rows can span tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import DAY_MS, EVENT_ORDER, HOUR_MS, is_on_time
from tidewatch.functions.values import holds
from tidewatch.operators import fleet, sensors
from tidewatch.operators.series import (
    Series,
    limit_per_partition,
    with_running_totals,
    with_previous,
)
from tidewatch.operators.temporal import with_nearest
from tidewatch.rules import DEFAULT_RULES, Rules

_MIN_POINTS = 10
# A level increase above this threshold indicates a battery replacement.
_BATTERY_REPLACEMENT_RISE = 20
# Remaining life is not forecast at or below this drain rate (percentage points per day).
_NEGLIGIBLE_DRAIN = 0.001


def fit_thermometer_calibration(
    readings: DataFrame, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Regress each thermometer's in-range readings on its site's nearest-in-time weather report."""
    reading = col("reading")
    reference = col("temperature")
    pairs = with_nearest(
        sensors.thermometer_readings(readings)
        .filter(reading.between(*rules.sensor_temperature_range))
        .select("record_key", *EVENT_ORDER, "sensor_id", reading),
        sensors.site_temperatures(reports).filter(
            reference.between(*rules.weather_temperature_range)
        ),
        "record_key",
        "temperature",
        rules.pairing_ms,
    )
    # Regress the bias to limit cancellation error: it has the same residuals as the reading,
    # but far less variance.
    bias = reading - reference
    bias_slope = try_divide(covar_pop(bias, reference), var_pop(reference))
    unexplained_variance = var_pop(bias) - bias_slope * covar_pop(bias, reference)
    residual_variance = least(unexplained_variance, var_pop(reading))
    fits = pairs.groupBy("sensor_id").agg(
        count("*").alias("pair_count"),
        (avg(bias) - bias_slope * avg(reference)).alias("intercept"),
        (bias_slope + 1).alias("slope"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
        avg(bias).alias("mean_bias"),
        (F.min(reference) < F.max(reference)).alias("weather_varies"),
    )
    is_valid_fit = col("weather_varies") & (col("pair_count") >= _MIN_POINTS)
    return fits.filter(is_valid_fit).drop("weather_varies")


def forecast_battery_life(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the drain rate and days until maintenance for each sensor's current battery."""
    level = col("battery_level")
    event_ms = col("event_ms")
    reports = fleet.battery_reports(readings).filter(
        level.between(0, 100) & is_on_time(rules.lateness_ms)
    )
    series = Series.balanced(reports, ["sensor_id"], EVENT_ORDER)
    is_new_battery = ~holds(
        level - col("previous_battery_level") <= _BATTERY_REPLACEMENT_RISE
    )
    flagged = with_previous(
        series.sliced(reports), series, "battery_level"
    ).withColumns(
        {
            "battery_no": is_new_battery.cast("bigint"),
            "installed_ms": when(is_new_battery, event_ms),
        }
    )
    age_days = (event_ms - col("installed_ms")) / DAY_MS
    slope = try_divide(covar_pop(level, age_days), var_pop(age_days))
    batteries = (
        with_running_totals(
            flagged, series, MergeableAggregates(battery_no=F.sum, installed_ms=F.max)
        )
        .groupBy("sensor_id", "battery_no")
        .agg(
            count("*").alias("reading_count"),
            F.max(event_ms).alias("last_seen_ms"),
            (F.max(event_ms) - F.min(event_ms)).alias("span_ms"),
            (0 - slope).alias("drain_per_day"),
            (avg(level) + slope * (F.max(age_days) - avg(age_days))).alias(
                "fitted_level"
            ),
        )
    )
    drain_rate = col("drain_per_day")
    reserve = col("fitted_level") - rules.maintenance_battery
    days_left = when(
        drain_rate > _NEGLIGIBLE_DRAIN, greatest(reserve / drain_rate, lit(0.0))
    )
    return (
        limit_per_partition(
            batteries, Window.partitionBy("sensor_id").orderBy(desc("battery_no")), 1
        )
        .filter((col("reading_count") >= _MIN_POINTS) & (col("span_ms") >= HOUR_MS))
        .withColumn("days_left", days_left)
        .drop("battery_no", "span_ms")
    )
