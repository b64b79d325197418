"""Producer and consumer downtime detection based on counter scrapes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tidewatch.functions.millis import MINUTE_MS, period_index
from tidewatch.functions.values import holds, is_non_empty


def find_outages(samples: DataFrame, max_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Find gaps longer than ``max_gap_ms`` without a successful scrape of an instance.

    Gaps are bounded by the instance's first and last scrape attempts. An outage before the first
    success has a null ``last_up_ms``, and an ongoing outage has a null ``back_ms``.
    """
    instance_window = Window.partitionBy("instance_id")
    ordered_window = instance_window.orderBy("period")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_gap(last_up_ms: Column, recovered_ms: Column) -> Column:
        return struct(
            last_up_ms.alias("last_up_ms"), recovered_ms.cast("bigint").alias("back_ms")
        )

    # Each period with a successful scrape closes a gap, and the last period leaves one open.
    closed_gap = build_gap(
        F.max("last_up_ms").over(preceding_window), col("first_up_ms")
    )
    open_gap = build_gap(F.max("last_up_ms").over(instance_window), lit(None))
    gaps = array(
        when(isnotnull("first_up_ms"), closed_gap),
        when(lead("period").over(ordered_window).isNull(), open_gap),
    )
    down_ms = coalesce("back_ms", "last_ms") - coalesce("last_up_ms", "first_ms")
    return (
        _aggregate_scrape_periods(samples, max_gap_ms)
        .select(
            "instance_id",
            F.min("first_ms").over(instance_window).alias("first_ms"),
            F.max("last_ms").over(instance_window).alias("last_ms"),
            array_compact(gaps).alias("stretches"),
        )
        .select("*", inline("stretches"))
        .select("instance_id", "last_up_ms", "back_ms", down_ms.alias("down_ms"))
        .filter(col("down_ms") > max_gap_ms)
    )


def find_unplanned_downtime(
    samples: DataFrame, schedule: DataFrame, max_gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Find gaps longer than ``max_gap_ms`` in which a scheduled instance was not seen running.

    An instance is expected to run during any of its ``schedule`` intervals, clipped to the first
    and last scrape across all instances. Intervals with a null start are ignored. Each successful
    scrape ends a gap.
    """
    first_ms, last_ms = samples.agg(F.min("scraped_ms"), F.max("scraped_ms")).first()
    start = greatest("from_ms", lit(first_ms))
    end = least("until_ms", lit(last_ms))
    is_monitored = lit(first_ms is not None) & isnotnull("from_ms") & (start < end)
    scheduled_intervals = schedule.filter(is_non_empty("instance_id") & is_monitored)
    up_intervals = _aggregate_scrape_periods(samples, max_gap_ms).filter(
        isnotnull("first_up_ms")
    )

    def to_boundary_events(
        df: DataFrame, start_ms: Column, end_ms: Column, scheduled: int, up: int
    ) -> DataFrame:
        events = (
            struct(
                at_ms.alias("at_ms"),
                lit(sign * scheduled).alias("due"),
                lit(up).alias("seen"),
            )
            for at_ms, sign in ((start_ms, 1), (end_ms, -1))
        )
        return df.select("instance_id", inline(array(*events)))

    ordered_window = Window.partitionBy("instance_id").orderBy("at_ms")
    is_scheduled = col("is_due")
    was_scheduled = holds(lag("is_due").over(ordered_window))
    return (
        to_boundary_events(scheduled_intervals, start, end, scheduled=1, up=0)
        .unionByName(
            to_boundary_events(
                up_intervals, col("first_up_ms"), col("last_up_ms"), scheduled=0, up=1
            )
        )
        .groupBy("instance_id", "at_ms")
        .agg(F.sum("due").alias("due"), F.max("seen").alias("seen"))
        .withColumn("is_due", F.sum("due").over(ordered_window) > 0)
        .withColumn("matters", (col("seen") == 1) | (is_scheduled != was_scheduled))
        .filter("matters")
        .withColumn("until_ms", lead("at_ms").over(ordered_window))
        .withColumn("down_ms", col("until_ms") - col("at_ms"))
        .filter(is_scheduled & (col("down_ms") > max_gap_ms))
        .select("instance_id", col("at_ms").alias("from_ms"), "until_ms", "down_ms")
    )


def _aggregate_scrape_periods(samples: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return the first and last attempted and successful scrape times per instance and period.

    Periods are ``max_gap_ms`` long, so no outage fits inside one and these endpoints suffice.
    """
    scraped_ms = col("scraped_ms")
    up_ms = when(isnotnull("counter_value"), scraped_ms)
    return samples.groupBy(
        "instance_id", period_index(scraped_ms, max_gap_ms).alias("period")
    ).agg(
        F.min(scraped_ms).alias("first_ms"),
        F.max(scraped_ms).alias("last_ms"),
        F.min(up_ms).alias("first_up_ms"),
        F.max(up_ms).alias("last_up_ms"),
    )
