"""Validate the temporal join operators against brute-force pairwise comparison."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.inspection import count_operator_output_rows
from tests.support.rows import values
from tidewatch.functions.folds import MergeableAggregates
from tidewatch.operators.temporal import (
    interval_join,
    with_latest,
    with_nearest,
    with_range_totals,
)

_RNG = Random(11)
PROBES = [
    (record_id, _RNG.choice("aaabc"), _RNG.randrange(1, 90)) for record_id in range(80)
]
FACTS = [
    (record_id, _RNG.choice("aaabd"), _RNG.randrange(1, 90)) for record_id in range(60)
]


@pytest.fixture
def probes(spark):
    return spark.createDataFrame(
        PROBES, "record_id bigint, key string, event_ms bigint"
    )


@pytest.fixture
def facts(spark, probes):
    return spark.createDataFrame(FACTS, probes.schema).withColumn(
        "fact_id", col("record_id")
    )


def offsets(key: str, probe_ms: int) -> list[tuple[int, int]]:
    """Return the time offset from ``probe_ms`` and the ID of each fact with the given key."""
    return [
        (ms - probe_ms, fact_id) for fact_id, fact_key, ms in FACTS if fact_key == key
    ]


@pytest.mark.parametrize(("tolerance", "lanes"), [(0, 1), (7, 1), (7, 4)])
def test_interval_join_finds_each_pair_once(probes, facts, tolerance, lanes):
    right_df = facts.selectExpr("key", "fact_id", "event_ms AS fact_ms")
    joined_df = interval_join(
        probes, right_df, "key", "event_ms", "fact_ms", tolerance, lanes
    )
    assert values(joined_df, "record_id", "fact_id") == [
        (probe_id, fact_id)
        for probe_id, key, ms in PROBES
        for offset, fact_id in offsets(key, ms)
        if abs(offset) <= tolerance
    ]


def test_more_salts_do_not_increase_replication_of_sparse_rows(spark):
    left_df = spark.range(200).selectExpr("id AS key", "id AS left_ms")
    right_df = spark.range(200).selectExpr("id AS key", "id + 1 AS right_ms")

    def count_output_rows(num_salts: int, operator: str) -> int:
        joined_df = interval_join(
            left_df, right_df, "key", "left_ms", "right_ms", 5, num_salts
        )
        assert joined_df.count() == 200
        return count_operator_output_rows(joined_df, operator)

    for operator in ("Generate", "Join"):
        assert count_output_rows(64, operator) == count_output_rows(4, operator) <= 400


def test_as_of_join_matches_latest_fact(any_slicing, probes, facts):
    actual = values(
        with_latest(probes, facts, "key", "fact_id"), "record_id", "latest.fact_id"
    )
    assert actual == [
        (
            probe_id,
            max((pair for pair in offsets(key, ms) if pair[0] <= 0), default=(0, None))[
                1
            ],
        )
        for probe_id, key, ms in PROBES
    ]


def test_matches_nearest_fact_within_tolerance(any_slicing, probes, facts):
    nearest = {
        probe_id: min(
            ((abs(offset), fact_id) for offset, fact_id in offsets(key, ms)),
            default=(9,),
        )
        for probe_id, key, ms in PROBES
    }
    actual = values(
        with_nearest(probes, facts, "key", "fact_id", 3), "record_id", "fact_id"
    )
    assert actual == [
        (probe_id, best[1]) for probe_id, best in nearest.items() if best[0] <= 3
    ]


@pytest.mark.parametrize(("first", "last"), [(1, 10), (-6, 6), (0, 0)])
def test_range_totals(any_slicing, probes, facts, first, last):
    def expected_total(key: str, ms: int) -> int | None:
        ids = [
            fact_id for offset, fact_id in offsets(key, ms) if first <= offset <= last
        ]
        return sum(ids) if ids else None

    totals_df = with_range_totals(
        probes, facts, "key", MergeableAggregates(fact_id=F.sum), first, last
    )
    expected = [(probe_id, expected_total(key, ms)) for probe_id, key, ms in PROBES]
    assert values(totals_df, "record_id", "fact_id") == expected
