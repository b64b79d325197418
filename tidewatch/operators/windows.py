"""Final and running aggregates over tumbling and sliding windows on ``event_ms``.

A sliding window consists of *panes* one hop long. Rows are shuffled once, either as they are or
pre-aggregated by pane, and only then exploded into their five or ten windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    try_add,
    when,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import floor_to, period_index, window_starts
from tidewatch.operators.series import SLICE, Series, compute_slice_prefix_totals
from tidewatch.operators.watermarks import EVENT_TIME, with_event_time
from tidewatch.session import parallelism

WINDOW = "window_start_ms"
PANE = "pane_start_ms"


def group_by_window(
    df: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    hop_ms: int | None = None,
    time: str = "event_ms",
) -> GroupedData:
    """Group a batch DataFrame or a watermarked stream by ``keys`` and ``window_start_ms``."""
    start_ms = (
        explode(window_starts(time, size_ms, hop_ms))
        if hop_ms
        else floor_to(time, size_ms)
    )
    windowed_df = df.withColumn(WINDOW, start_ms)
    if not df.isStreaming:
        return windowed_df.groupBy(WINDOW, *keys)
    end_ms = coalesce(try_add(WINDOW, lit(size_ms)), WINDOW)
    return with_event_time(windowed_df, end_ms).groupBy(WINDOW, *keys, EVENT_TIME)


def aggregate_panes(
    partials: DataFrame, keys: Sequence[str], aggs: MergeableAggregates, hop_ms: int
) -> DataFrame:
    """Merge partial aggregates by ``keys`` and ``pane_start_ms``."""
    return aggs.total(partials.groupBy(floor_to("event_ms", hop_ms).alias(PANE), *keys))


def aggregate_windows(
    partials: DataFrame,
    keys: Sequence[str],
    aggs: MergeableAggregates,
    size_ms: int,
    hop_ms: int,
) -> DataFrame:
    """Merge partial aggregates by key and sliding window, in batch or on a watermarked stream."""
    if partials.isStreaming:
        return aggs.total(group_by_window(partials, keys, size_ms, hop_ms)).drop(
            EVENT_TIME
        )
    # Even a hot key has only one pane per hop, so its panes fit in a single task.
    panes = aggregate_panes(partials, keys, aggs, hop_ms)
    exploded_df = repartition_and_explode_windows(
        panes, keys, [PANE], window_starts(PANE, size_ms, hop_ms)
    )
    return aggs.total(exploded_df.groupBy(*keys, WINDOW))


def with_running_window_totals(
    df: DataFrame,
    series: Series,
    aggs: MergeableAggregates,
    size_ms: int,
    hop_ms: int,
    *,
    earlier: DataFrame | None = None,
    include_own: bool = True,
) -> DataFrame:
    """Return one row per input row and containing window, with the window's running total.

    ``earlier`` is the ``aggregate_panes`` output for records that precede all of ``df``, which lets
    a streaming job continue its windows across micro-batches. If ``include_own`` is false, the
    total excludes the current row and is null for the first row of a window.
    """
    starts = window_starts(PANE, size_ms, hop_ms)
    window_series = series.per(WINDOW)
    partials = series.sliced(df).withColumn(PANE, floor_to("event_ms", hop_ms))

    if series.is_cut:
        panes = aggs.total(
            partials.filter(series.heavy).groupBy(PANE, *series.task_keys)
        )
        if earlier is not None:
            earlier_hot_key_panes = earlier.filter(series.heavy).withColumn(
                SLICE, lit(-1)
            )
            panes = panes.unionByName(earlier_hot_key_panes.select(*panes.columns))
            earlier = earlier.filter(~series.heavy).withColumn(SLICE, lit(0))
        prefix_totals = compute_slice_prefix_totals(
            panes.withColumn(WINDOW, explode(starts)), window_series, aggs
        )
        partials = partials.unionByName(prefix_totals, allowMissingColumns=True)
        # A prefix total already belongs to a single window.
        starts = when(col(WINDOW).isNull(), starts).otherwise(array(WINDOW))
    if earlier is not None:
        common_cols = [name for name in earlier.columns if name in partials.columns]
        partials = partials.unionByName(
            earlier.select(*common_cols), allowMissingColumns=True
        )

    sort_cols = series.order if size_ms > hop_ms else ()
    exploded_df = repartition_and_explode_windows(
        partials, series.task_keys, sort_cols, starts
    )
    frame_end = Window.currentRow if include_own else -1
    running_window = window_series.within_slice().rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    return (
        aggs.scan(exploded_df, running_window)
        .filter(series.is_record())
        .drop(SLICE, PANE)
    )


def filter_overlapping_panes(
    panes: DataFrame, df: DataFrame, keys: Sequence[str], size_ms: int
) -> DataFrame:
    """Filter ``panes`` to those that may share a window of ``size_ms`` with a row of ``df``."""
    bucket = period_index("event_ms", size_ms)
    candidate_buckets = df.select(
        *keys, explode(sequence(bucket - 1, bucket + 1)).alias("_block")
    )
    bucketed_panes = panes.withColumn("_block", period_index(PANE, size_ms))
    return bucketed_panes.join(
        candidate_buckets.distinct(), [*keys, "_block"], "left_semi"
    ).drop("_block")


def repartition_and_explode_windows(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], starts: Column
) -> DataFrame:
    """Repartition by ``keys``, then explode each row into one row per window in ``starts``.

    The partition count is explicit because Spark would otherwise size partitions before the
    explode. Sorting first leaves the exploded rows nearly ordered, so sorting by window is cheap.
    """
    partitioned_df = df.repartition(parallelism(df.sparkSession), *keys)
    if sort_cols:
        partitioned_df = partitioned_df.sortWithinPartitions(*keys, *sort_cols)
    return partitioned_df.withColumn(WINDOW, explode(starts))
