"""Connected components of an undirected graph, computed by iterative contraction.

Each iteration maps every node to the lowest-ranked node reachable within one task's batch of
edges. Nodes with the same target are merged, and the edges between them are dropped. Ranks are
randomised on every iteration, so even a long chain shrinks by a constant factor and the number of
iterations is logarithmic (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tidewatch.operators.lookups import look_up
from tidewatch.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (``node``, ``other``) with its ``component``.

    A component is identified by one of its nodes. Nodes that have only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_build_contraction_map(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "node", mapping), "other", mapping)
            )
        )

    # Later mappings are smaller, so composing them in reverse order processes the least data.
    labels = mappings.pop() if mappings else edges.withColumnRenamed("other", "target")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "target", labels)
    return labels.withColumnRenamed("target", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``target`` reachable within one batch of edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["node"], batch["other"]]
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [batch["node_rank"], batch["other_rank"]]
            )
            by_rank = np.argsort(ranks)
            src, dst = np.split(np.argsort(by_rank)[endpoints.indices], 2)
            # Vectorised union-find: attach each root to a lower-ranked one, then compress paths.
            root = np.arange(len(ranks))
            while (root[src] != root[dst]).any():
                lower, higher = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(by_rank)
            columns = {
                "node": nodes,
                "rank": ranks[by_rank][root],
                "target": nodes.take(root),
            }
            yield pa.record_batch(columns)

    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return (
        ranked.mapInArrow(
            find_local_roots, f"node {node_type}, rank bigint, target {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("rank", "target"))["target"].alias("target"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("target").alias("_moved_to")
    )
    joined = look_up(df, targets, [column], "left")
    return joined.withColumn(column, coalesce("_moved_to", column)).select(*df.columns)
