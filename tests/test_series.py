"""Verify that slicing distributes skewed keys without changing results."""

import statistics
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support.compare import assert_same_rows
from tests.support.rows import values
from tidewatch.functions.folds import MOMENTS, MergeableAggregates
from tidewatch.operators.cuts import with_slice_index
from tidewatch.operators.series import (
    SLICE,
    Series,
    apply_with_lookback,
    with_running_totals,
)
from tidewatch.operators.windows import (
    aggregate_panes,
    with_running_window_totals,
    aggregate_windows,
)

ORDER_COLUMNS = ("event_ms", "record_id")
SCHEMA = "key string, event_ms bigint, record_id bigint, amount double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Sorted rows for a hot key, a small key and a single-row key, with many timestamp ties."""
    rng = Random(3)
    keys = ["busy"] * 120 + ["small"] * 9 + ["alone"]
    return sorted(
        (key, rng.randrange(1, 60), record_id, float(rng.randrange(100)))
        for record_id, key in enumerate(keys)
    )


def amounts_for_key(rows: list[tuple], key: str) -> list[float]:
    return [row[3] for row in rows if row[0] == key]


def test_running_totals_in_both_directions(spark, any_slicing, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    series = Series.balanced(df, ["key"], ORDER_COLUMNS)
    forward_rows = values(
        with_running_totals(df, series, MergeableAggregates(amount=F.sum)), *df.columns
    )
    backward_rows = values(
        with_running_totals(df, series.reversed(), MergeableAggregates(amount=F.sum)),
        *df.columns,
    )
    for key in ("busy", "small", "alone"):
        amounts = amounts_for_key(rows, key)
        assert amounts_for_key(forward_rows, key) == list(accumulate(amounts))
        assert (
            amounts_for_key(backward_rows, key) == list(accumulate(amounts[::-1]))[::-1]
        )


@pytest.mark.parametrize("reach", [1, 19])
def test_lookback_spans_multiple_slices(spark, any_slicing, rows, reach):
    def with_rolling_sum(padded_df, window):
        return padded_df.withColumn(
            "amount", F.sum("amount").over(window.rowsBetween(-reach, 0))
        )

    df = spark.createDataFrame(rows, SCHEMA)
    sums_df = apply_with_lookback(
        df, Series.balanced(df, ["key"], ORDER_COLUMNS), reach, with_rolling_sum
    )
    amounts = amounts_for_key(rows, "busy")
    expected = [
        sum(amounts[max(0, end - reach) : end + 1]) for end in range(len(amounts))
    ]
    assert amounts_for_key(values(sums_df, *df.columns), "busy") == expected


def test_running_window_totals_include_earlier_panes(spark, any_slicing, rows):
    aggregates = MergeableAggregates(amount=F.sum)
    df = spark.createDataFrame(rows, SCHEMA)
    panes_df = aggregate_panes(
        df.filter("record_id < 50"), ["key"], aggregates, hop_ms=5
    )
    batch_df = df.filter("record_id >= 50")
    series = Series.balanced(batch_df, ["key"], ["record_id"])
    totals_df = with_running_window_totals(
        batch_df, series, aggregates, size_ms=15, hop_ms=5, earlier=panes_df
    )

    def expected_total(key: str, start: int, last_id: int) -> float:
        return sum(
            a
            for k, ms, i, a in rows
            if k == key and 0 <= ms - start < 15 and i <= last_id
        )

    assert values(totals_df, "record_id", "window_start_ms", "amount") == sorted(
        (record_id, start, expected_total(key, start, record_id))
        for key, ms, record_id, _ in rows
        for start in range(ms // 5 * 5 - 10, ms + 1, 5)
        if record_id >= 50
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000)
    df = spark.range(3_000_000).select(
        key.alias("key"), lit(7).alias("event_ms"), col("id").alias("record_id")
    )
    slice_sizes_df = (
        Series.balanced(df, ["key"], ORDER_COLUMNS)
        .sliced(df)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000
    assert slice_sizes_df.filter(f"key >= 0 AND {SLICE} > 0").isEmpty()


@pytest.mark.parametrize("cut_count", [0, 1, 2, 7, 8, 5_000])
def test_slice_index_counts_boundaries_at_or_before_row(spark, cut_count):
    boundaries = [divmod(3 * i, 10) for i in range(cut_count)]
    df = spark.range(-10, 16_000).selectExpr(
        "id", "floor(id / 10) AS a", "pmod(id, 10) AS b"
    )
    actual = values(
        with_slice_index(df, "passed", ["a", "b"], boundaries), "id", "passed"
    )
    assert actual == [
        (i, min(max(i // 3 + 1, 0), cut_count)) for i in range(-10, 16_000)
    ]


def test_moments_preserve_small_variance_with_large_mean(spark):
    rng = Random(5)
    readings = [(rng.randrange(100), 1e6 + rng.gauss(0, 1e-2)) for _ in range(500)]
    partials_df = spark.createDataFrame(
        readings, "event_ms bigint, x double"
    ).withColumns({"key": lit(1), **MOMENTS.of("x")})
    merged_df = aggregate_windows(partials_df, ["key"], MOMENTS, 100, 10).filter(
        "window_start_ms = 0"
    )
    expected = statistics.stdev(value for _, value in readings)
    assert merged_df.select(MOMENTS.std_dev()).first()[0] == pytest.approx(
        expected, rel=1e-7
    )


def test_constant_values_have_exactly_zero_variance(spark, any_slicing):
    df = spark.range(1, 200, numPartitions=7).selectExpr(
        "id AS event_ms", "id AS record_id"
    )
    partials_df = df.withColumns({"key": lit("stuck"), **MOMENTS.of(lit(1013.1))})
    series = Series.balanced(partials_df, ["key"], ORDER_COLUMNS)
    panes_df = aggregate_panes(partials_df, ["key"], MOMENTS, 10)
    totals_df = with_running_window_totals(
        partials_df, series, MOMENTS, 100, 10, earlier=panes_df
    )
    assert set(values(totals_df, "mean_value", "scatter")) == {(1013.1, 0.0)}


def test_global_running_total_across_period_slices(spark):
    df = spark.range(0, 100, 7).selectExpr("id AS at", "1L AS step")
    totals_df = with_running_totals(
        df, Series.by_period([], "at", 10), MergeableAggregates(step=F.sum)
    )
    assert_same_rows(
        totals_df, [{"at": 7 * index, "step": index + 1} for index in range(15)]
    )
