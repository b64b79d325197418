"""Near-duplicate detection using SimHash and pivot distance tables.

A distance table stores each fingerprint's Hamming distances to a set of reference fingerprints
(pivots). By the triangle inequality, the difference between two fingerprints' distances to any
pivot is a lower bound on their Hamming distance. Pairs whose lower bound exceeds the threshold are
pruned, and exact distances are computed only for the remaining candidates.

Each table must fit in one task, so fingerprints are first bucketed into overlapping *cells* such
that every near-duplicate pair shares a cell: if the bits are split into ``distance + n`` bands, the
pair matches on at least ``n`` bands. Oversized cells are split recursively in the same way.
"""

from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tidewatch.llm.arrays import run_start_mask, each_value, mix64
from tidewatch.llm.columns import broadcast_if_small, document_key, utf8_bytes
from tidewatch.llm.groups import group_count, apply_per_group
from tidewatch.operators.components import connected_components
from tidewatch.operators.lookups import look_up
from tidewatch.storage import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_NUM_PIVOTS = 32
_PIVOT_BATCH_SIZE = 4
_MAX_MATCHING_BANDS = 4
_TABLE_ROWS = 100_000
_MAX_BROADCAST_CELLS = 1_000_000
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its shingle hashes.

    Lowercases A-Z and splits on ASCII whitespace. Each window of ``shingle`` words, including
    duplicates, is joined with spaces and hashed with XXH64. Shorter text forms a single shingle.
    Null text and text without words have a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        digests = b"".join(_simhash(text, shingle) for text in each_value(texts))
        return pa.array(np.frombuffer(digests, np.int64))

    return arrow_udf(fingerprint_batch, "long")(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, max_cell_size: int = 2048
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` (the group's smallest
    ``doc_id``) for every row of ``docs``. ``max_cell_size`` limits the number of fingerprints per
    cell and does not affect the result.

    Null and empty texts have a fingerprint of zero and are grouped normally. Duplicate rows get
    identical results. Rows with a null ``doc_id`` are also grouped; a group of only such rows has a
    null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            *document_key(docs), fingerprint("text", shingle).alias("fingerprint")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = connected_components(
        find_hamming_edges(nodes, max_distance, max_cell_size)
    )
    labelled = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = look_up(labelled, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return look_up(fingerprints, component_lookup, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Exact duplicate rows are also deduplicated.
    """
    groups = find_near_duplicate_groups(docs, shingle, max_distance)
    # Groups with a null component_id can only be distinguished by fingerprint.
    fallback_key = when(col("component_id").isNull(), col("fingerprint"))
    canonical_keys = (
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("doc_id", fallback_key)
        .agg(F.min("text_hash").alias("text_hash"))
        .select(concat_ws(":", "doc_id", "text_hash").alias("key"))
    )
    # An inner join on a plain key lets dropDuplicates reuse the join's shuffle of the texts.
    join_key = concat_ws(":", *document_key(docs)).alias("key")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_keys, "key").dropDuplicates(["key"]).select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = 2048
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct ``fingerprint`` values, with the same
    connectivity as all pairs within ``max_distance`` bits. A task emits at most one edge per node.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 4 - 1}")
    members, num_rows = _assign_cells(
        fingerprints.select("fingerprint"), max_distance, max_cell_size
    )
    num_tables = group_count(fingerprints.sparkSession, num_rows, _TABLE_ROWS)
    bucketed = members.withColumn("table", pmod("cell", lit(num_tables)))
    search = partial(_search_table, max_distance=max_distance)
    return apply_per_group(bucketed, "table", search, "node long, other long")


def _simhash(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> tuple[DataFrame, int]:
    """Return one row per (``fingerprint``, ``cell``) assignment, and the number of rows generated.

    Each cell contains at most ``max_cell_size`` fingerprints, all equal under the cell's bit mask.
    """
    num_rows = fingerprints.count()
    matching_bands = 1
    while matching_bands < _MAX_MATCHING_BANDS:
        if (
            num_rows
            >> (_FINGERPRINT_BITS * matching_bands // (max_distance + matching_bands))
            <= max_cell_size // 8
        ):
            break
        matching_bands += 1

    pending = fingerprints.withColumn("mask", lit(0).cast("long")).withColumn(
        "cell", col("mask")
    )
    assignments, total_rows = [], 0
    for depth in count():
        masks = _build_band_masks(
            max_distance, matching_bands if depth == 0 else 1, seed=depth
        )
        total_rows += num_rows * len(masks)
        child_masks = array(
            *(col("mask").bitwiseOR(lit(mask).cast("long")) for mask in masks)
        )
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        members = pending.withColumn("mask", explode(array_distinct(child_masks)))
        members = members.withColumn("cell", xxhash64("cell", "mask", masked_bits))
        oversized = materialize(
            members.groupBy("cell").count().filter(col("count") > max_cell_size)
        )
        num_oversized, num_rows = oversized.agg(F.count("*"), F.sum("count")).first()
        if not num_oversized:
            assignments.append(members)
            break
        oversized = broadcast_if_small(
            oversized.select("cell"), num_oversized, _MAX_BROADCAST_CELLS
        )
        assignments.append(members.join(oversized, "cell", "left_anti"))
        pending = materialize(members.join(oversized, "cell", "left_semi"))
    return reduce(DataFrame.unionByName, assignments).drop("mask"), total_rows


def _build_band_masks(max_distance: int, matching_bands: int, seed: int) -> list[int]:
    """Build bit masks, as longs, such that every near-duplicate pair matches under at least one."""
    bits = np.argsort(mix64(np.arange(_FINGERPRINT_BITS) + seed * _FINGERPRINT_BITS))
    bands = [
        np.sum(1 << band)
        for band in np.array_split(bits, max_distance + matching_bands)
    ]
    return [int(np.sum(selected)) for selected in combinations(bands, matching_bands)]


def _search_table(members: pa.Table, max_distance: int) -> pa.Table:
    """Find edges in many cells at once by comparing sorted rows at increasing offsets."""
    fingerprints, cells = (
        members["fingerprint"].to_numpy().view(np.uint64),
        members["cell"].to_numpy(),
    )
    pivots = mix64(np.arange(_NUM_PIVOTS))
    order = np.lexsort((np.bitwise_count(fingerprints ^ pivots[0]), cells))
    fingerprints = fingerprints[order]
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot).view(np.int8) for pivot in pivots]
    )

    # Each cell is sorted by distance to the first pivot, which bounds a row's candidate window.
    sort_keys = (
        np.cumsum(run_start_mask(cells[order])) * 2 * _FINGERPRINT_BITS + distances[0]
    )
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(fingerprints))
    for offset in range(1, window_sizes.max()):
        active = rows = active.compress(window_sizes[active] > offset)
        for start in range(1, _NUM_PIVOTS, _PIVOT_BATCH_SIZE):
            batch = distances[start : start + _PIVOT_BATCH_SIZE]
            lower_bounds = np.abs(
                batch.take(rows, axis=1) - batch.take(rows + offset, axis=1)
            ).max(axis=0)
            rows = rows.compress(lower_bounds <= max_distance)
        rows = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[rows], node_indices[rows + offset]
        )

    has_parent = roots != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.table({"node": nodes[has_parent], "other": nodes[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of each (``src``, ``dst``) pair and return every node's root."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
