"""Tests comparing approximate counts and percentiles with exact results."""

import pytest

from tests.support.compare import records, run_reference_sql
from tests.support.rows import values
from tidewatch.operators import audience
from tidewatch.plans.catalog import queries

QUERIES = queries()


@pytest.fixture(params=["large_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact: list[dict], *approx_columns: str) -> None:
    """Assert that ``approx_columns`` are within max(2, 5%) and all other columns match exactly."""

    def index_by_group(rows):
        return {
            tuple(row[c] for c in sorted(row) if c not in approx_columns): row
            for row in rows
        }

    actual = index_by_group(records(estimated))
    expected = index_by_group(exact)
    assert actual.keys() == expected.keys()
    for group, row in expected.items():
        assert all(
            abs(actual[group][c] - row[c]) <= max(2, 0.05 * row[c])
            for c in approx_columns
        )


def test_lag_percentiles_are_within_rank_error_bound(spark, tables):
    lags_by_group = {
        (row["topic"], row["hour"]): row["lags"]
        for row in run_reference_sql("sorted_lags", tables)
    }
    for row in QUERIES["lag_percentiles"](spark, tables).collect():
        lags = lags_by_group.pop((row.topic, row.window_start_ms))
        assert (row.records, row.min_lag_ms, row.max_lag_ms) == (
            len(lags),
            lags[0],
            lags[-1],
        )
        for quantile, estimate in {
            0.5: row.p50_ms,
            0.95: row.p95_ms,
            0.99: row.p99_ms,
        }.items():
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == estimate]
            assert any(
                abs(rank - quantile * len(lags)) <= 0.001 * len(lags) + 1
                for rank in ranks
            )
    assert not lags_by_group


def test_audience_rollup_approximates_exact_counts(spark, tables):
    estimated = QUERIES["audience_rollup"](spark, tables)
    assert_estimates_close(
        estimated,
        run_reference_sql("exact_audience", tables),
        "user_count",
        "buyer_count",
    )


def test_sketch_size_is_bounded_for_one_million_users(spark):
    events = spark.range(1_000_000).selectExpr(
        "concat('user_', id) AS user_id",
        "1L AS event_ms",
        "'CLICK' AS event_type",
        "'XA' AS country",
        "'mobile' AS device",
    )
    summaries = audience.audience_summaries(events)
    assert len(summaries.first().users) < 17_000
    estimates = values(audience.audience_rollup(summaries), "user_count")
    assert estimates == pytest.approx([1_000_000] * 8, rel=0.03)
