import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_overlapping_documents,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries
from tidewatch.llm.blocks import Blocks
from tidewatch.llm.substring_dedup import difference_cover, remove_repeated_windows


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_covers_every_offset(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for offset in range(period):
        assert any((position + offset) % period in cover for position in cover)


@pytest.mark.parametrize("window", [1, 4, 35, 50])
def test_matches_brute_force_on_overlaps_duplicates_and_edge_cases(spark, window):
    rows = make_overlapping_documents(seed=4, count=90)
    rows += [(9001, random_text(5, 70))] * 2 + [
        (None, random_text(6, 70)),
        (9002, f"{random_text(7, 60)}\n" * 2),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_repeated_windows(docs, window, block_bytes=8000)
    assert_same_rows(result, brute_force.repeated_windows(rows, window))


def test_detects_exact_window_length_match_at_every_alignment(spark):
    rows = []
    for length in (34, 35):
        for left_offset in range(21):
            for right_offset in range(21):
                passage = random_text(len(rows), length, 10**9)
                for offset in (left_offset, right_offset):
                    rows.append(
                        (
                            length,
                            f"{random_text(10**6 + len(rows), offset, 10**9)} {passage}",
                        )
                    )
    removed = remove_repeated_windows(documents(spark, rows))[
        "doc_id", "n_removed"
    ].distinct()
    assert sorted(map(tuple, removed.collect())) == [(34, 0), (35, 35)]


def test_heavily_duplicated_rows_do_not_skew_block_sizes(spark):
    rows = (
        make_overlapping_documents(seed=5, count=40)
        + [(9001, random_text(50, 70))] * 600
        + [(None, None)] * 600
    )
    docs = with_conflicting_columns(documents(spark, rows))
    block_sizes = (
        Blocks.of(docs, block_bytes=8000).rows.groupBy("block").count().collect()
    )
    assert max(size for _, size in block_sizes) < 60
    result = remove_repeated_windows(docs, block_bytes=8000)
    assert_same_rows(result, brute_force.repeated_windows(rows, 35))


@pytest.mark.parametrize("case", ["no rows", "no words", "very long"])
def test_handles_empty_input_null_text_and_long_text(spark, case):
    long_text = random_text(8, 120_000)
    cases = {
        "no rows": [],
        "no words": [(1, None)],
        "very long": [(1, long_text), (2, long_text[-400:])],
    }
    rows = cases[case]
    result = remove_repeated_windows(documents(spark, rows))
    assert_same_rows(result, brute_force.repeated_windows(rows, 35))


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql("substring_dedup", data_dir)
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, data_dir), expected)
