"""Temporal joins between records that share a key and are close in time.

Only ``interval_join`` returns pairs. The other operators need one result per record and compute it
from running aggregates over both inputs in time order, so cost does not grow with the pair count.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bitwise_not,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_add,
    when,
    xxhash64,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import period_index
from tidewatch.operators.lookups import look_up
from tidewatch.operators.series import Series, with_running_totals
from tidewatch.operators.watermarks import with_event_time
from tidewatch.session import parallelism

MIN_SALT_BUCKETS = 4

_TIMELINE_ORDER = ("_at_ms", "_turn", "record_id")


def default_salt_buckets(spark: SparkSession) -> int:
    """Scale the salt count sublinearly with parallelism, as each salt replicates the right side."""
    return max(MIN_SALT_BUCKETS, isqrt(parallelism(spark)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    tolerance_ms: int,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Join rows with equal ``key`` whose times are at most ``tolerance_ms`` apart.

    Takes two batch DataFrames or two watermarked streams that share no column but ``key``. To
    reduce skew, the join key includes a time bucket, salted with ``salt_buckets`` values. Each
    left row gets one salt, and each right row is replicated for every salt in use (for all salts
    when streaming), so pass the denser side as ``left``.
    """
    salt_buckets = salt_buckets or default_salt_buckets(left.sparkSession)
    bucket_ms = max(2 * tolerance_ms, 1)
    first_bucket = period_index(col(right_ms) - tolerance_ms, bucket_ms)
    salt = pmod(xxhash64(*left.columns), lit(salt_buckets))
    left = left.withColumn(
        "_cell", period_index(left_ms, bucket_ms) * salt_buckets + salt
    )
    within_tolerance = F.abs(col(left_ms) - col(right_ms)) <= tolerance_ms
    if left.isStreaming:
        candidate_buckets = sequence(
            first_bucket * salt_buckets, (first_bucket + 2) * salt_buckets - 1
        )
        right = right.withColumn("_cell", explode(candidate_buckets))
        left = with_event_time(left, left_ms, "_left_time")
        right = with_event_time(right, right_ms, "_right_time")
        # Repeat the bound on the event-time columns so that Spark can evict join state.
        tolerance = expr(f"INTERVAL {tolerance_ms} MILLISECONDS")
        right_time = col("_right_time")
        within_tolerance &= col("_left_time").between(
            right_time - tolerance, right_time + tolerance
        )
    else:
        left_buckets = left.select(
            period_index(left_ms, bucket_ms).alias("_bucket"), key, "_cell"
        ).distinct()
        right = right.withColumn(
            "_bucket", explode(array(first_bucket, first_bucket + 1))
        )
        right = look_up(right, left_buckets, ["_bucket", key]).drop("_bucket")
        # Fix the partition count, or AQE would coalesce by input size and ignore join fan-out.
        num_partitions = parallelism(left.sparkSession)
        left, right = (
            side.repartition(num_partitions, "_cell", key) for side in (left, right)
        )
    right = right.withColumnsRenamed({key: "_right_key", "_cell": "_right_cell"})
    keys_match = (col("_cell") == col("_right_cell")) & (col(key) == col("_right_key"))
    return left.join(right, keys_match & within_tolerance).drop(
        "_cell", "_right_cell", "_right_key", "_left_time", "_right_time"
    )


def with_nearby_extremes(
    left: DataFrame, right: DataFrame, key: str, value_col: str, tolerance_ms: int
) -> DataFrame:
    """Add ``lowest`` and ``highest``, bounds on ``value_col`` for the key's right rows within
    ``tolerance_ms``. Bounds are computed per time bucket. Unmatched left rows may be dropped.
    """
    bucket_ms = max(2 * tolerance_ms, 1)
    first_bucket = period_index(col("event_ms") - tolerance_ms, bucket_ms)
    extremes = (
        right.withColumn("_bucket", explode(array(first_bucket, first_bucket + 1)))
        .groupBy("_bucket", key)
        .agg(F.min(value_col).alias("lowest"), F.max(value_col).alias("highest"))
    )
    bucketed = left.withColumn("_bucket", period_index("event_ms", bucket_ms))
    return look_up(bucketed, extremes, ["_bucket", key]).drop("_bucket")


def with_latest(
    left: DataFrame, right: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add ``latest``: ``event_ms`` and ``value_col`` of the key's last right row as of each left row."""
    latest = struct("event_ms", "record_id", value_col).alias("latest")
    timeline = _union_timeline(right.select(key, "event_ms", "record_id", latest), left)
    series = Series.balanced(timeline, [key], _TIMELINE_ORDER)
    enriched = with_running_totals(
        timeline, series, MergeableAggregates(latest=F.max)
    ).filter(col("_turn") == 1)
    return enriched.select(*left.columns, "latest")


def with_nearest(
    left: DataFrame, right: DataFrame, key: str, value_col: str, tolerance_ms: int
) -> DataFrame:
    """Add ``value_col`` of the key's right row nearest in time; the lowest ``record_id`` breaks ties.

    Left rows with no match within ``tolerance_ms`` are dropped.
    """
    right_row = struct("event_ms", "record_id", value_col)
    # Invert the id so that max picks the lowest id among rows with the same timestamp.
    preceding = struct(
        "event_ms", bitwise_not("record_id").alias("rank"), right_row.alias("fact")
    )
    candidates = right.select(
        key,
        "event_ms",
        "record_id",
        preceding.alias("before"),
        right_row.alias("after"),
    )
    timeline = _union_timeline(candidates, left)
    series = Series.balanced(timeline, [key], _TIMELINE_ORDER)
    timeline = with_running_totals(
        timeline,
        series,
        MergeableAggregates(before=F.max),
        ahead=MergeableAggregates(after=F.min),
    )

    def build_candidate(neighbour: Column) -> Column:
        distance = F.abs(neighbour["event_ms"] - col("event_ms"))
        candidate = struct(
            distance.alias("distance"),
            neighbour["record_id"].alias("record_id"),
            neighbour[value_col].alias(value_col),
        )
        return when(distance <= tolerance_ms, candidate)

    nearest = least(build_candidate(col("before.fact")), build_candidate(col("after")))
    matched = timeline.filter((col("_turn") == 1) & nearest.isNotNull())
    return matched.select(*left.columns, nearest[value_col].alias(value_col))


def with_range_totals(
    left: DataFrame,
    partials: DataFrame,
    key: str,
    aggs: MergeableAggregates,
    from_ms: int,
    to_ms: int,
) -> DataFrame:
    """Add ``aggs`` over the key's ``partials`` from ``from_ms`` to ``to_ms`` after each left row.

    Both bounds are inclusive, and the aggregates are null for an empty range. Time is split into
    blocks as long as the range, so every range is a suffix of one block plus a prefix of the next,
    computed with one backward and one forward running total.
    """
    block_ms = to_ms - from_ms + 1
    agg_names = list(aggs.aggregates)
    prefix_aggs = MergeableAggregates(
        **{f"_head_{name}": aggs.aggregates[name] for name in agg_names}
    )

    def build_timeline_cols(millis: Column, tiebreaker: int) -> list[Column]:
        offset = pmod(millis, lit(block_ms))
        return [
            col(key),
            offset.alias("_at_ms"),
            lit(tiebreaker).alias("_turn"),
            col("record_id"),
        ]

    range_start = try_add("event_ms", lit(from_ms))
    first_block = period_index(range_start, block_ms)
    endpoints = left.select(
        *build_timeline_cols(range_start, 0),
        struct(*left.columns).alias("_probe"),
        posexplode(array(first_block, first_block + 1)).alias(
            "_in_next_block", "_block"
        ),
    )
    block_partials = partials.select(
        *build_timeline_cols(col("event_ms"), 1),
        period_index("event_ms", block_ms).alias("_block"),
        *agg_names,
        *(col(name).alias(f"_head_{name}") for name in agg_names),
    )
    timeline = endpoints.unionByName(block_partials, allowMissingColumns=True)
    series = Series.balanced(
        timeline.dropna(subset="_block"), ["_block", key], _TIMELINE_ORDER
    )
    timeline = with_running_totals(timeline, series, prefix_aggs, ahead=aggs)

    def select_subtotal(name: str) -> Column:
        return when(col("_in_next_block") == 1, col(f"_head_{name}")).otherwise(
            col(name)
        )

    subtotals = timeline.filter(col("_turn") == 0).withColumns(
        {name: select_subtotal(name) for name in agg_names}
    )
    totals = aggs.including(_probe=any_value).total(subtotals.groupBy("record_id"))
    return totals.select("_probe.*", *agg_names)


def _union_timeline(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union both inputs, adding ``_turn`` to sort ``first`` (0) before ``second`` (1) at equal times."""
    combined = first.withColumn("_turn", lit(0)).unionByName(
        second.withColumn("_turn", lit(1)), allowMissingColumns=True
    )
    return combined.withColumn("_at_ms", col("event_ms"))
