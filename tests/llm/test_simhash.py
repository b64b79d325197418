import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries
from tidewatch.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tidewatch.operators.components import connected_components
from tidewatch.session import temporary_settings


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize(
    ("max_distance", "max_cell"), [(4, 2048), (4, 40), (2, 4), (0, 2048)]
)
def test_hamming_edge_components_match_brute_force(spark, max_distance, max_cell):
    rng = random.Random(12)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(rng, bits, max_distance + n % 2)
        for n, bits in enumerate(fingerprints)
    ]
    cluster_size = 5 * min(max_cell, 50)
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randrange(1, 8))
        for _ in range(cluster_size)
    ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], max_distance))
    fingerprints = sorted(set(map(signed, fingerprints)))

    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    labels = dict(
        connected_components(
            find_hamming_edges(fingerprints_df, max_distance, max_cell)
        ).collect()
    )
    first_indices = {}
    groups = [
        first_indices.setdefault(labels.get(bits, bits), n)
        for n, bits in enumerate(fingerprints)
    ]
    assert groups == brute_force.hamming_groups(fingerprints, max_distance)


def test_handles_edge_cases_and_long_text(spark):
    long_text = random_text(13, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
        "a b c d e",
        long_text,
        f"{long_text} more",
    ]
    fingerprints = [brute_force.simhash(text) for text in texts]
    groups = brute_force.hamming_groups(fingerprints, 4)
    assert groups[:3] == [0, 0, 0] and groups[-1] == groups[-2]
    id_index_pairs = [*enumerate(range(len(texts))), (3, 3), (None, 7)]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, texts[n]) for doc_id, n in id_index_pairs])
    )
    assert_same_rows(
        find_near_duplicate_groups(docs).drop("text_hash"),
        [
            {
                "doc_id": doc_id,
                "fingerprint": signed(fingerprints[n]),
                "component_id": groups[n],
            }
            for doc_id, n in id_index_pairs
        ],
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a, text_b, text_c = (random_text(seed, 3000) for seed in (14, 15, 16))
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (2, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (None, text_c),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        deduped["doc_id", "text"], documents(spark, [rows[1], *rows[4:], (8, None)])
    )


def test_shuffles_texts_only_once(spark, capsys):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(documents(spark, [(1, "text")])).explain()
    # One exchange for each side of the join, and none after it.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key") == 2


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_parquet_rows(sf_dir, "documents")
    )
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{bits:016x}",
            "component_id": rows[group][0],
        }
        for (doc_id, _), bits, group in zip(
            rows, fingerprints, brute_force.hamming_groups(fingerprints, 4)
        )
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, sf_dir), expected)
