from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    sha256_hex,
    documents,
    make_overlapping_documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries
from tidewatch.llm.suffix_array import build_plcp_array, build_suffix_array
from tidewatch.llm.suffix_dedup import ShardingConfig, remove_repeated_bytes

TINY_SHARDS = ShardingConfig(block_bytes=20_000, shard_bytes=20_000, copies_per_shard=2)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 4))
@example([1, 2, 1, 1, 2], 1200)
@example(list(range(255, 0, -1)), 2)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats):
    content = bytes(symbols * repeats + [0])
    text = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda offset: content[offset:])
    suffixes = build_suffix_array(text)
    assert suffixes.tolist() == expected
    lcp_lengths = [
        len(commonprefix([content[a:], content[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert build_plcp_array(text, suffixes)[suffixes].tolist() == [0, *lcp_lengths]


def assert_matches_brute_force(docs, rows, length, sharding):
    expected = [
        {
            "doc_id": doc_id,
            "removed_spans": [{"start": start, "end": end} for start, end in spans],
            "kept_bytes": kept_bytes,
        }
        for (doc_id, _), (spans, kept_bytes) in zip(
            rows, brute_force.repeated_bytes(rows, length)
        )
    ]
    result = remove_repeated_bytes(docs, length, sharding)
    assert_same_rows(result.select("doc_id", "removed_spans", "kept_bytes"), expected)


@pytest.mark.parametrize(
    ("length", "sharding"),
    [
        (50, ShardingConfig()),
        (50, TINY_SHARDS),
        (7, TINY_SHARDS),
        (1, ShardingConfig()),
    ],
)
def test_overlaps_duplicates_and_edge_cases_match_brute_force(spark, length, sharding):
    rows = make_overlapping_documents(seed=1, count=90)
    rows += [
        rows[5],
        (rows[6][0], rows[7][1]),
        (None, rows[8][1]),
        (2**63 - 2, rows[9][1]),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, length, sharding
    )


def test_heavily_duplicated_row_matches_brute_force(spark):
    passage = random_text(51, 70)
    rows = [(1, passage[:100]), *[(2, passage)] * 600, (3, passage[200:]), (4, None)]
    assert_matches_brute_force(documents(spark, rows), rows, 50, TINY_SHARDS)


def test_long_text_is_deduplicated_without_truncation(spark):
    long_text = random_text(2, 60_000)
    rows = [
        (1, long_text[-200:]),
        (2, long_text),
        (3, long_text[1000:250_000] + " own ending"),
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, 50, ShardingConfig(shard_bytes=100_000)
    )


def test_removes_only_full_length_matches_with_earlier_documents(spark):
    passage = random_text(3, 40)[:50]
    rows = [
        (1, f"{passage}|{passage}"),
        (2, passage[:49]),
        (3, passage[49:]),
        (4, f"<{passage}>"),
    ]
    rows += [(5, f"ä{passage[::-1]}é"), (6, f"xĤ{passage[::-1]}èy"), (7, None)]
    kept_text_by_id = dict(
        remove_repeated_bytes(documents(spark, rows))["doc_id", "kept_text"].collect()
    )
    assert kept_text_by_id == {**dict(rows), 4: "<>", 6: "xy"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_missing_text(spark, rows):
    assert_matches_brute_force(documents(spark, rows), rows, 50, ShardingConfig())


def test_query_matches_brute_force_on_stored_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_dir, "documents")
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": sha256_hex(kept_bytes),
        }
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force.repeated_bytes(rows, 50)
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, data_dir), expected)
