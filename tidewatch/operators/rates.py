"""Alerts on services whose counters increase too fast or too slowly.

Rates are evaluated every 30 seconds over a trailing five-minute window. A rate only changes when an
increase enters or leaves the window, so it is computed only at those change points and a gap of
any length takes one row. Samples are pre-aggregated to one row per series and step, so a series'
row count is bounded by its time span rather than its scrape frequency.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    struct,
    when,
)

from tidewatch.functions.millis import HOUR_MS, MINUTE_MS, SECOND_MS, period_index

STEP_MS = 30 * SECOND_MS
RANGE_MS = 5 * MINUTE_MS

SERIES_KEYS = ("instance_id", "metric")


@dataclass(frozen=True)
class RateRule:
    """Fires when the rate of ``metric`` stays above, or below, a threshold for ``hold_ms``."""

    alert_type: str
    metric: str
    limit_per_second: float
    hold_ms: int
    is_floor: bool = False


# Alert thresholds for the producers and consumers.
FAILURE_RULES = (
    RateRule("CONSUMER_ERROR_RATE", "consumer_failed_total", 0.05, 5 * MINUTE_MS),
    RateRule("PRODUCER_FAILURE_RATE", "producer_failed_total", 0.02, 5 * MINUTE_MS),
)
THROUGHPUT_RULES = (
    RateRule(
        "PRODUCER_THROUGHPUT_DROP",
        "producer_sent_total",
        100,
        10 * MINUTE_MS,
        is_floor=True,
    ),
)
ALL_RULES = FAILURE_RULES + THROUGHPUT_RULES


def filter_monitored_samples(
    samples: DataFrame, rules: Sequence[RateRule]
) -> DataFrame:
    """Return the non-negative samples of the counters monitored by ``rules``."""
    metrics = [rule.metric for rule in rules]
    return samples.filter(col("metric").isin(metrics) & (col("counter_value") >= 0))


def find_alert_episodes(samples: DataFrame, rules: Sequence[RateRule]) -> DataFrame:
    """Find the periods when a rule was breached long enough to fire. Expects one rule per metric.

    ``resolved_ms`` is the first evaluation after an episode, or null if there has been none yet.
    """

    def get_rule_field(name: str) -> Column:
        metric = col("metric")
        return coalesce(
            *(when(metric == rule.metric, getattr(rule, name)) for rule in rules)
        )

    # A new series' rate is artificially low until its window fills, so floor rules need a warm-up.
    warm_up_ms = when(get_rule_field("is_floor"), RANGE_MS).otherwise(0)
    rate = col("rate")
    threshold = get_rule_field("limit_per_second")
    is_breached = when(get_rule_field("is_floor"), rate < threshold).otherwise(
        rate > threshold
    )
    worst_rate = when(get_rule_field("is_floor"), col("lowest_rate")).otherwise(
        col("peak_rate")
    )
    episode_id = count_if(~is_breached).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("step")
    )
    return (
        _compute_rate_intervals(
            _compute_step_increases(filter_monitored_samples(samples, rules)),
            warm_up_ms,
        )
        .withColumn("episode", episode_id)
        .filter(is_breached)
        .groupBy(*SERIES_KEYS, "episode")
        .agg(
            (F.min("from_step") * STEP_MS).alias("start_ms"),
            (F.max("to_step") * STEP_MS).alias("end_ms"),
            F.max(rate).alias("peak_rate"),
            F.min(rate).alias("lowest_rate"),
            (F.max("to_step") < F.max("last_step")).alias("is_over"),
        )
        .withColumn("fired_ms", col("start_ms") + get_rule_field("hold_ms"))
        .filter(col("fired_ms") <= col("end_ms"))
        .select(
            get_rule_field("alert_type").alias("alert_type"),
            *SERIES_KEYS,
            "start_ms",
            "fired_ms",
            "end_ms",
            when(col("is_over"), col("end_ms") + STEP_MS).alias("resolved_ms"),
            worst_rate.alias("worst_rate"),
        )
    )


def _compute_step_increases(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase per step, with the step's first and last scrape times."""
    scraped_ms = col("scraped_ms")
    value = col("counter_value")
    # Partition by hour to bound the number of distinct scrape times per window partition.
    hour_window = Window.partitionBy(*SERIES_KEYS, "hour").orderBy(scraped_ms)
    is_first = col("before").isNull()
    is_last = col("after").isNull()
    steps = (
        samples.select(*SERIES_KEYS, scraped_ms, value)
        .distinct()
        .withColumns(
            {"hour": _ceil_div(scraped_ms, HOUR_MS), "step": _ceil_div(scraped_ms)}
        )
        .withColumns(
            {
                "before": lag(value).over(hour_window),
                "after": lead(value).over(hour_window),
            }
        )
        .groupBy(*SERIES_KEYS, "hour", "step")
        .agg(
            F.sum(_counter_increase(col("before"), value)).alias("increase"),
            F.max(when(is_first, value)).alias("hour_opens"),
            F.max(when(is_last, value)).alias("hour_closes"),
            F.min(scraped_ms).alias("first_ms"),
            F.max(scraped_ms).alias("last_ms"),
        )
    )
    previous_hour_close = lag("hour_closes").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("step")
    )
    boundary_increase = _counter_increase(previous_hour_close, col("hour_opens"))
    return steps.withColumn("increase", col("increase") + boundary_increase)


def _compute_rate_intervals(steps: DataFrame, warm_up_ms: Column) -> DataFrame:
    """Return each series' intervals of constant ``rate``, from ``from_step`` to ``to_step``."""
    step, increase = col("step"), col("increase")
    entry_delta = struct(step, increase)
    exit_delta = struct(
        (step + RANGE_MS // STEP_MS).alias("step"), (-increase).alias("increase")
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy(step)
    first_step = _ceil_div(F.min("first_ms").over(series_window) + warm_up_ms)
    last_step = period_index(F.max("last_ms").over(series_window), STEP_MS)
    return (
        steps.select(
            *SERIES_KEYS, "first_ms", "last_ms", inline(array(entry_delta, exit_delta))
        )
        .withColumns(
            {
                "rate": F.sum(increase).over(ordered_window).cast("double")
                / (RANGE_MS / SECOND_MS),
                "from_step": greatest(step, first_step),
                "to_step": least(lead(step).over(ordered_window) - 1, last_step),
                "last_step": last_step,
            }
        )
        .filter(col("from_step") <= col("to_step"))
    )


def _counter_increase(previous: Column, current: Column) -> Column:
    """Return the increase, treating a drop as a counter reset. Decimal prevents sum overflow."""
    increase = (
        when(current >= previous, current - previous)
        .when(current < previous, current)
        .otherwise(0)
    )
    return increase.cast("decimal(19, 0)")


def _ceil_div(millis: Column, period_ms: int = STEP_MS) -> Column:
    """Return ``millis / period_ms`` rounded up."""
    return period_index(millis - 1, period_ms) + 1
