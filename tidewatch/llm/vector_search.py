"""Exact top-k inner-product search as a Voronoi kNN join.

Vectors are projected onto a unit sphere, where a higher inner product means a shorter distance.
Queries and data are partitioned into Voronoi cells by nearest pivot. Per-cell statistics alone
bound the distance from any query in a cell to its k-th neighbour, which lets each cell prune the
data it cannot need. The remaining candidates are shuffled to it, and each tile of queries and data
is scored by matrix multiplication (Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest
Neighbor Joins using MapReduce", 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tidewatch.storage import materialize

# Far larger than the rounding error of unit-sphere distances, so pruning never drops a neighbour.
_TOLERANCE = 1e-6
_SCORE_BATCH_SIZE = 1 << 21
_MAX_LONG = 2**63 - 1
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the search. They do not affect the result.

    ``max_pivots`` also limits the data collected to the driver: ``k + 1`` distances per pivot.
    """

    max_pivots: int = 1024
    tile_queries: int = 8192
    tile_vectors: int = 8192


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, stored as a double."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``vector``, an integer-valued array; other columns are
    ignored. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the
    smaller ``vec_id``, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector. Scores are
    exact, but clamped to the range of a long. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    queries = materialize(_clean_vectors(queries))
    vectors = materialize(_clean_vectors(vectors))
    stats_exprs = F.count("*"), F.max(F.size("vector")), F.max("norm")
    vector_count, width, radius = vectors.agg(*stats_exprs).first()
    query_count, query_width, _ = queries.agg(*stats_exprs).first()
    if not vector_count or not query_count:
        return _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)

    width, radius = max(width, query_width), radius or 1.0
    pivot_sample = vectors.orderBy(xxhash64("vec_id")).limit(
        min(tiling.max_pivots, isqrt(vector_count) + 1)
    )
    pivots = _project_to_unit_sphere(
        _to_matrix(pivot_sample.select("vector").toArrow()["vector"], width), radius
    )
    queries = materialize(_assign_cells(queries, pivots, None))
    vectors = materialize(_assign_cells(vectors, pivots, radius))

    query_cells = queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    groups, lanes = _group_query_cells(query_cells, pivots, tiling.tile_queries)
    # Use k + 1 because a query may be one of its own nearest neighbours.
    data_cells = _collect_cell_stats(vectors, k + 1)
    pruning_bounds = _compute_pruning_bounds(
        query_cells, data_cells, groups, pivots, k + 1
    )
    data_routing, query_routing = map(
        spark.createDataFrame,
        _plan_tiles(pruning_bounds, data_cells, groups, lanes, tiling.tile_vectors),
    )

    tiled_queries = _tiled(
        queries.join(broadcast(query_routing), "cell"), "lane", "slice"
    )
    candidates = vectors.join(broadcast(data_routing), "cell").filter(
        col("distance") >= col("least")
    )
    tiles = tiled_queries.cogroup(_tiled(candidates, "slice", "lane"))
    return _rank_top_k(
        tiles.applyInArrow(lambda q, v: _search_tile(q, v, width, k), _MATCH_SCHEMA), k
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return (
        rows.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn(
            "norm", aggregate("vector", lit(0.0), lambda norm, x: hypot(norm, x))
        )
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _project_to_unit_sphere(matrix: np.ndarray, radius: float | None) -> np.ndarray:
    """Divide data vectors by the maximum norm ``radius`` and append a coordinate that gives them
    unit norm. Queries (``radius=None``) are L2-normalized and get zero in that coordinate.
    """
    if radius is None:
        norms = np.hypot.reduce(matrix, axis=1, initial=0, keepdims=True)
        return np.column_stack([matrix / np.maximum(norms, 1), np.zeros(len(matrix))])
    scaled = matrix / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    rows: DataFrame, pivots: np.ndarray, radius: float | None
) -> DataFrame:
    """Add each vector's ``cell`` (the index of its nearest pivot) and ``distance`` to the pivot."""
    chunk_size = max(1, _SCORE_BATCH_SIZE // len(pivots))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                points = _project_to_unit_sphere(
                    _to_matrix(chunk["vector"], pivots.shape[1] - 1), radius
                )
                distances = _pairwise_distances(points, pivots)
                chunk = chunk.append_column(
                    "cell", pa.array(distances.argmin(axis=1), pa.int32())
                )
                yield chunk.append_column("distance", pa.array(distances.min(axis=1)))

    schema = "vec_id long, vector array<double>, cell int, distance double"
    return rows.select("vec_id", "vector").mapInArrow(assign, schema)


def _collect_cell_stats(vectors: DataFrame, count: int) -> list:
    """Collect each cell's size, radius and ``count`` smallest distances to its pivot."""
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = vectors.select("cell", "distance", distance_rank.alias("place"))
    nearest = nearest.filter(col("place") <= count).groupBy("cell")
    cell_stats = vectors.groupBy("cell").agg(F.count("*"), F.max("distance"))
    return cell_stats.join(nearest.agg(collect_list("distance")), "cell").collect()


def _group_query_cells(
    query_cells: list, pivots: np.ndarray, tile_queries: int
) -> tuple[dict[int, int], list[int]]:
    """Return each query cell's group and each group's number of lanes (query hash buckets).

    Nearby cells are packed into a group up to the tile size; an oversized cell spans several lanes.
    """
    cell_sizes = {cell: size for cell, size, _ in query_cells}
    pivot_distances = _pairwise_distances(pivots, pivots)
    groups, lanes = {}, []
    while cell_sizes:
        group_size = 0
        for cell in sorted(
            cell_sizes, key=pivot_distances[min(cell_sizes)].__getitem__
        ):
            if group_size and group_size + cell_sizes[cell] > tile_queries:
                break
            group_size += cell_sizes.pop(cell)
            groups[cell] = len(lanes)
        lanes.append(-(-group_size // tile_queries))
    return groups, lanes


def _compute_pruning_bounds(
    query_cells: list,
    data_cells: list,
    groups: dict[int, int],
    pivots: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return the lower bound on a candidate's distance to its pivot, per group and data cell."""
    pivot_distances = _pairwise_distances(pivots, pivots)
    cells = np.concatenate(
        [[cell] * len(distances) for cell, _, _, distances in data_cells]
    )
    nearest_distances = np.concatenate([distances for _, _, _, distances in data_cells])
    lower_bounds = np.full((max(groups.values()) + 1, len(pivots)), np.inf)
    for cell, _, cell_radius in query_cells:
        upper_bounds = np.append(
            cell_radius + pivot_distances[cell, cells] + nearest_distances,
            np.full(count, np.inf),
        )
        search_radius = np.partition(upper_bounds, count - 1)[count - 1]
        cell_bounds = pivot_distances[cell] - cell_radius - search_radius - _TOLERANCE
        np.minimum(
            lower_bounds[groups[cell]], cell_bounds, out=lower_bounds[groups[cell]]
        )
    return lower_bounds


def _plan_tiles(
    pruning_bounds: np.ndarray,
    data_cells: list,
    groups: dict[int, int],
    lanes: list[int],
    tile_vectors: int,
) -> tuple[pa.Table, pa.Table]:
    """Build routing tables for data cells (at most one row per pivot pair) and query cells."""
    cells, sizes, radii = (np.array(column) for column in list(zip(*data_cells))[:3])
    is_candidate = pruning_bounds[:, cells] <= radii
    slice_counts = -(-(is_candidate @ sizes) // tile_vectors)

    def build_routing_columns(
        cell: np.ndarray, group: np.ndarray
    ) -> dict[str, np.ndarray]:
        grid_shape = {"lanes": np.array(lanes)[group], "slices": slice_counts[group]}
        return {"cell": cell.astype(np.int32), "group": group, **grid_shape}

    group, cell_indices = np.nonzero(is_candidate)
    data_routing = {
        **build_routing_columns(cells[cell_indices], group),
        "least": pruning_bounds[group, cells[cell_indices]],
    }
    return pa.table(data_routing), pa.table(
        build_routing_columns(*np.array(list(groups.items())).T)
    )


def _tiled(rows: DataFrame, dealt: str, copied: str) -> GroupedData:
    """Group rows by tile: hash-partition along the ``dealt`` axis, replicate along ``copied``."""
    rows = rows.withColumn(dealt, pmod(xxhash64("vec_id"), col(f"{dealt}s")))
    rows = rows.withColumn(copied, explode(sequence(lit(0), col(f"{copied}s") - 1)))
    tile_keys = ["group", "lane", "slice"]
    return rows.select(*tile_keys, "vec_id", "vector").groupBy(*tile_keys)


def _search_tile(queries: pa.Table, vectors: pa.Table, width: int, k: int) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].to_numpy()
    data = _to_matrix(vectors["vector"], width)
    matches = [np.zeros((3, 0), np.int64)]
    chunk_size = max(1, _SCORE_BATCH_SIZE // max(len(ids), 1))
    top_n = min(k + 1, len(ids))
    for start in range(0, queries.num_rows if top_n else 0, chunk_size):
        chunk = queries.slice(start, chunk_size)
        scores = _inner_products(_to_matrix(chunk["vector"], width), data)
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        above_cutoff = scores > cutoff
        at_cutoff = scores == cutoff
        remaining_slots = top_n - above_cutoff.sum(axis=1, keepdims=True)
        row, column = np.nonzero(
            above_cutoff
            | at_cutoff & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        matches.append(
            np.stack(
                [chunk["vec_id"].to_numpy()[row], ids[column], scores[row, column]]
            )
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute inner products with doubles while they are exact (below 2^53), else Python ints."""
    max_product = float(np.abs(queries).max(initial=0)) * float(
        np.abs(data).max(initial=0)
    )
    if max_product * data.shape[1] < 2**53:
        return (queries @ data.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = to_python_int(queries) @ to_python_int(data).T
    return np.clip(scores, -_MAX_LONG - 1, _MAX_LONG).astype(np.int64)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.filter(col("query_id") != col("vec_id"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
