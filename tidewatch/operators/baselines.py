"""Estimate each sensor's baseline level and noise using sigma clipping."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from tidewatch.functions.millis import HOUR_MS, floor_to
from tidewatch.functions.values import coalesce_zero
from tidewatch.operators.lookups import look_up
from tidewatch.operators.windows import WINDOW
from tidewatch.rules import DEFAULT_RULES
from tidewatch.storage import materialize

_GROUP_KEYS = ("sensor_id", "sensor_type", WINDOW)
_RESULT_COLUMNS = (
    *_GROUP_KEYS,
    "reading_count",
    "kept_count",
    "rounds",
    "mean_value",
    "std_dev",
)


def compute_sigma_clipped_baselines(
    measurements: DataFrame,
    sigmas: float = DEFAULT_RULES.anomaly_z_score,
    max_iter: int = 10,
    window_ms: int = HOUR_MS,
    max_array_size: int = 100_000,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation by sensor, type and time window.

    Each iteration removes readings more than ``sigmas`` standard deviations from the mean of the
    remaining readings, and ``rounds`` counts the iterations that removed any. Groups of up to
    ``max_array_size`` readings are clipped as a single array. Larger groups are never collected:
    each iteration runs as a distributed aggregation.
    """
    readings = measurements.withColumn(WINDOW, floor_to("event_ms", window_ms))
    readings = readings.select(*_GROUP_KEYS, "reading")
    group_sizes = readings.groupBy(*_GROUP_KEYS).agg(count("*").alias("reading_count"))
    large_keys = materialize(group_sizes.filter(col("reading_count") > max_array_size))
    if large_keys.isEmpty():
        return _clip_in_arrays(readings, sigmas, max_iter)
    small_groups = _clip_in_arrays(
        look_up(readings, large_keys, _GROUP_KEYS, "left_anti"), sigmas, max_iter
    )
    large_groups = _clip_by_aggregation(
        look_up(readings, large_keys, _GROUP_KEYS), sigmas, max_iter
    )
    return small_groups.unionByName(large_groups)


def _clip_in_arrays(readings: DataFrame, sigmas: float, max_iter: int) -> DataFrame:
    def compute_stats(values: Column, iteration: Column) -> Column:
        # Sum offsets from the first value so the mean is exact when all values are equal.
        offset_sum = aggregate(
            values, lit(0.0), lambda acc, value: acc + (value - values[0])
        )

        def build_stats_struct(mean: Column) -> Column:
            sum_of_squares = aggregate(
                values,
                lit(0.0),
                lambda acc, value: acc + (value - mean) * (value - mean),
            )
            return struct(
                values.alias("kept"),
                iteration.alias("rounds"),
                mean.alias("mean_value"),
                coalesce_zero(sqrt(try_divide(sum_of_squares, size(values) - 1))).alias(
                    "std_dev"
                ),
            )

        return _let(values[0] + offset_sum / size(values), build_stats_struct)

    def clip(state: Column, iteration: Column) -> Column:
        inliers = F.filter(
            state["kept"],
            lambda value: ~(
                F.abs(value - state["mean_value"]) > state["std_dev"] * sigmas
            ),
        )
        clipped = _let(
            inliers,
            lambda values: when(size(values) == size(state["kept"]), state).otherwise(
                compute_stats(values, iteration)
            ),
        )
        has_converged = state["rounds"] < iteration - 1
        return when(has_converged, state).otherwise(clipped)

    iterations = sequence(lit(1), lit(max_iter))
    clipped = aggregate(iterations, compute_stats(col("values"), lit(0)), clip)
    return (
        readings.groupBy(*_GROUP_KEYS)
        .agg(collect_list("reading").alias("values"), count("*").alias("reading_count"))
        .select(*_GROUP_KEYS, "reading_count", inline(array(clipped)))
        .withColumn("kept_count", size("kept").cast("bigint"))
        .select(*_RESULT_COLUMNS)
    )


def _clip_by_aggregation(
    readings: DataFrame, sigmas: float, max_iter: int
) -> DataFrame:
    min_value = F.min("reading")
    max_value = F.max("reading")
    mean = col("mean_value")
    threshold = col("std_dev") * sigmas
    has_outliers = greatest(mean - col("low"), col("high") - mean) > threshold
    results = []
    for iteration in range(max_iter + 1):
        readings = materialize(readings)
        group_stats = materialize(
            readings.groupBy(*_GROUP_KEYS, "reading_count").agg(
                count("*").alias("kept_count"),
                lit(iteration).alias("rounds"),
                when(min_value == max_value, min_value)
                .otherwise(avg("reading"))
                .alias("mean_value"),
                when(min_value == max_value, 0.0)
                .otherwise(stddev_samp("reading"))
                .alias("std_dev"),
                min_value.alias("low"),
                max_value.alias("high"),
            )
        )
        should_clip = has_outliers & lit(iteration < max_iter)
        results.append(group_stats.filter(~should_clip).select(*_RESULT_COLUMNS))
        unconverged = group_stats.filter(should_clip).select(
            *_GROUP_KEYS, "mean_value", "std_dev"
        )
        if unconverged.isEmpty():
            break
        readings = (
            look_up(readings, unconverged, _GROUP_KEYS)
            .filter(F.abs(col("reading") - mean) <= threshold)
            .select(*readings.columns)
        )
    return reduce(DataFrame.unionByName, results)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return transform(array(value), body)[0]
