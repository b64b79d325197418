from math import inf, nan

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import run_reference_sql, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries, vector_search
from tidewatch.llm.vector_search import TilingConfig, quantize, top_inner_products

SMALL_TILES = TilingConfig(tile_queries=12, tile_vectors=150)


def table(spark, rows):
    rows = [
        (vec_id, v and [x if x is None else float(x) for x in v]) for vec_id, v in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<double>")
    )


def make_clustered_vectors(seed: int, count: int) -> dict[int, list[int]]:
    rng = np.random.default_rng(seed)
    centroids = 200 * np.vstack([np.eye(4), -np.eye(4)])
    points = centroids[rng.integers(0, 8, count)] + rng.integers(-4, 5, (count, 4))
    return dict(enumerate(points.tolist()))


def test_clustered_search_is_exact_without_full_replication(spark, monkeypatch):
    shuffle_counts = {}
    original_tiled = vector_search._tiled

    def tiled_spy(df, split_axis, replicated_axis):
        shuffle_counts[split_axis] = df.count(), df.select("group").distinct().count()
        return original_tiled(df, split_axis, replicated_axis)

    monkeypatch.setattr(vector_search, "_tiled", tiled_spy)
    vectors = make_clustered_vectors(20, 2400)
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 2400, 25)}
    result = top_inner_products(
        table(spark, query_vectors.items()),
        table(spark, vectors.items()),
        5,
        SMALL_TILES,
    )
    assert_same_rows(result, brute_force.top_inner_products(query_vectors, vectors, 5))
    num_replicas, num_groups = shuffle_counts["slice"]
    assert num_groups > 4 and num_replicas < num_groups * len(vectors) / 2


def test_duplicate_vectors_and_varying_norms_match_brute_force(spark):
    rng = np.random.default_rng(21)
    points = rng.integers(-9, 10, (600, 3)) * rng.integers(1, 30, (600, 1))
    vectors = {
        vec_id: p.tolist() if vec_id % 3 else [90, -200, 150]
        for vec_id, p in enumerate(points)
    }
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 600, 10)}
    result = top_inner_products(
        table(spark, query_vectors.items()),
        table(spark, vectors.items()),
        3,
        SMALL_TILES,
    )
    assert_same_rows(result, brute_force.top_inner_products(query_vectors, vectors, 3))


@pytest.mark.parametrize("k", [2, 20])
def test_edge_case_vectors_match_brute_force(spark, k):
    valid_vectors = {
        1: [1, 2],
        2: [0, 0],
        3: [],
        4: [-5],
        5: [1, 2, 3],
        6: [2**31 + 1, 1],
        7: [2**100],
    }
    dirty_rows = [
        (8, None),
        (9, [1, None]),
        (10, [nan, 1]),
        (11, [-inf]),
        (None, [9, 9]),
        (1, [1, 2]),
    ]
    df = table(spark, [*valid_vectors.items(), *dirty_rows, (5, [7])])
    assert_same_rows(
        top_inner_products(df, df, k),
        brute_force.top_inner_products(valid_vectors, valid_vectors, k),
    )


@pytest.mark.parametrize(("asked", "given"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidate_pairs(spark, asked, given):
    rows = [(1, [0])]
    assert not top_inner_products(
        table(spark, rows * asked), table(spark, rows * given)
    ).collect()


def test_quantize_rounds_down(spark):
    df = table(spark, [(1, [0.5, -0.001, 0.0059, 1e30, None])])
    assert df.select(quantize("vector")).first()[0] == [128, -1, 1, 256e30, None]


def test_query_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        queries.exact_top_k(spark, large_dir),
        run_reference_sql("exact_top_k", large_dir),
    )
