import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_overlapping_documents,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import decontamination, queries
from tidewatch.llm.decontamination import find_contamination
from tidewatch.llm.sieve import apply_bloom_filter


def assert_matches_brute_force(spark, rows, items, window=10, **options):
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(docs, benchmark, window, **options)
    assert_same_rows(
        result["doc_id", "n_words", "hit_words", "item_ids", "contaminated"],
        [
            {"doc_id": doc_id, **brute_force.contamination(text, items, window)}
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    ("window", "max_broadcast_bytes"), [(10, 1 << 20), (10, 0), (13, 1 << 20)]
)
def test_matches_brute_force_across_item_lengths_and_edge_cases(
    spark, window, max_broadcast_bytes
):
    rows = make_overlapping_documents(seed=9, count=60)
    sources = [text.split() for _, text in rows if text and len(text.split()) > 30]
    items = [
        (size, ", ".join(sources[size][3 : 3 + size]).upper()) for size in range(1, 25)
    ]
    items += [
        items[12],
        (90, items[14][1]),
        (None, " ".join(sources[30][:11])),
        (91, "la " * 12),
    ]
    items += enumerate(EDGE_CASE_TEXTS, 100)
    rows += [
        rows[3],
        (rows[4][0], rows[5][1]),
        (None, " ".join(sources[20])),
        (7000, "ünï ik"),
    ]
    assert_matches_brute_force(
        spark, rows, items, window, max_broadcast_bytes=max_broadcast_bytes
    )


def test_detects_ten_word_overlap_but_not_nine(spark):
    item = random_text(10, 60, 10**9).split()
    rows = [
        (
            100 * size + i,
            f"{random_text(i, i)} {' '.join(item[i : i + size])} {random_text(i, i % 3)}",
        )
        for size in (9, 10)
        for i in range(51)
    ]
    assert_matches_brute_force(spark, rows, [(1, " ".join(item))])


def test_large_benchmark_join_does_not_shuffle_clean_text(spark, monkeypatch):
    shuffled_counts = []
    original_look_up = decontamination.look_up

    def spy_look_up(fingerprints, *args):
        shuffled_counts.append(fingerprints.count())
        return original_look_up(fingerprints, *args)

    monkeypatch.setattr(decontamination, "look_up", spy_look_up)
    items = [(seed, random_text(seed, 40)) for seed in range(20)]
    rows = [(seed, random_text(seed, 1000)) for seed in range(100, 120)] + [
        (7, items[7][1])
    ]
    assert_matches_brute_force(spark, rows, items, max_broadcast_bytes=0)
    assert 0 < shuffled_counts[0] < 40


@pytest.mark.parametrize(("slots", "most_others"), [(1, 95_000), (1000, 1900)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, slots, most_others
):
    filtered = apply_bloom_filter(
        spark.range(100_000), spark.range(5000), ["id"], slots
    )
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives <= most_others


def test_matches_item_at_end_of_text_when_it_prefixes_a_longer_item(spark):
    assert_matches_brute_force(spark, [(1, "x a b c")], [(1, "a b c"), (2, "a b c d")])


def test_detects_overlap_at_end_of_long_text(spark):
    long_text = random_text(11, 150_000)
    assert_matches_brute_force(spark, [(1, long_text)], [(5, long_text[-100:])])


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql("benchmark_decontamination", data_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_decontamination(spark, data_dir), expected)
