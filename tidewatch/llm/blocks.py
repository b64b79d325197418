"""Corpus-wide fingerprint counting that shuffles only a few bytes per fingerprint.

Documents are hash-partitioned into blocks by document key. Each block sends its distinct
fingerprints as lookup requests, packed into one row per hash bucket, and receives their counts in
all other blocks. Positions are never shuffled: the block recomputes its fingerprints and aligns
the responses with them. This limits skew, since even a fingerprint that occurs in every document
adds only one entry per block to its bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tidewatch.llm.arrays import run_start_mask, pack_binary, mix64, unpack_binary
from tidewatch.llm.columns import document_key, utf8_bytes
from tidewatch.llm.groups import get_arrow_schema, group_count, apply_per_group

BLOCK_BYTES = 2 << 20
LOOKUP_REQUEST_SCHEMA = (
    "bucket long, block long, keys binary, counts binary, zones binary"
)
_LOOKUP_RESPONSE_SCHEMA = "bucket long, block long, elsewhere binary, homes binary"
_ENTRIES_PER_BUCKET = 500_000
# Added to each row's text size so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Blocks:
    """Documents (``doc_id``, ``text_hash``, binary ``text``) with their assigned ``block``.

    Duplicate rows hash to the same block. If they would exceed the block size, every row is capped
    at two copies before the shuffle (``is_thinned``), which is enough to detect the duplication.
    """

    rows: DataFrame
    text_bytes: int
    is_thinned: bool = False

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        keyed_df = docs.select(*document_key(docs), utf8_bytes("text").alias("text"))
        copies, size = col("count"), col("size")
        sizes_df = keyed_df.groupBy(
            "doc_id", "text_hash", _row_size().alias("size")
        ).count()
        total_bytes, max_duplicate_bytes = sizes_df.agg(
            F.sum(copies * size), F.max((copies - 1) * size)
        ).first()
        if (max_duplicate_bytes or 0) <= block_bytes:
            return cls._holding(keyed_df, total_bytes or 0, block_bytes)
        copy_number = explode(sequence(lit(1), least(copies, lit(2))))
        capped_df = (
            keyed_df.groupBy(*keyed_df.columns)
            .count()
            .withColumn("count", copy_number)
            .drop("count")
        )
        return replace(cls.dealt(capped_df, block_bytes), is_thinned=True)

    @classmethod
    def dealt(cls, df: DataFrame, block_bytes: int) -> "Blocks":
        return cls._holding(df, df.agg(F.sum(_row_size())).first()[0] or 0, block_bytes)

    @classmethod
    def _holding(cls, df: DataFrame, text_bytes: int, block_bytes: int) -> "Blocks":
        num_blocks = group_count(df.sparkSession, text_bytes, block_bytes)
        block_id = pmod(xxhash64("doc_id", "text_hash"), lit(num_blocks))
        return cls(df.withColumn("block", block_id), text_bytes)

    def buckets(self, bytes_per_fingerprint: float) -> int:
        """Return the number of buckets needed, given the average text bytes per fingerprint."""
        num_entries = int(self.text_bytes / bytes_per_fingerprint)
        return group_count(self.rows.sparkSession, num_entries, _ENTRIES_PER_BUCKET)

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block's documents and its rows from each of ``response_dfs``.

        Document order is deterministic, including across task retries.
        """
        if not response_dfs:
            return apply_per_group(
                self.rows, "block", lambda docs: func(_sort_documents(docs)), schema
            )
        tagged_dfs = (
            df.withColumn("number", lit(i)) for i, df in enumerate(response_dfs)
        )
        source_ids = range(len(response_dfs))
        arrow_schema = get_arrow_schema(self.rows.sparkSession, schema)

        def process_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            by_source = (
                responses.filter(pc.equal(responses["number"], i)) for i in source_ids
            )
            return func(
                _sort_documents(docs), *(table.sort_by("bucket") for table in by_source)
            ).cast(arrow_schema)

        by_block = reduce(DataFrame.unionByName, tagged_dfs).groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(process_block, schema)
        )


def count_fingerprints(questions: DataFrame) -> DataFrame:
    """Aggregate fingerprint counts per bucket and return a response for each lookup request."""
    return apply_per_group(
        questions, "bucket", _count_bucket_fingerprints, _LOOKUP_RESPONSE_SCHEMA
    )


class Fingerprints:
    """The fingerprints of one block, each identified by its (bucket, key) pair."""

    def __init__(self, docs: pa.Table, buckets: np.ndarray, keys: np.ndarray):
        self._block = docs["block"][0].as_py()
        buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(keys)
        self._order = order[np.argsort(buckets[order], kind="stable")]
        buckets = buckets[self._order]
        keys = keys[self._order]
        self._starts = np.flatnonzero(run_start_mask(buckets, keys))
        self._buckets, self._keys = buckets[self._starts], keys[self._starts]
        self.counts = np.diff(self._starts, append=len(keys))

    @classmethod
    def short(cls, docs: pa.Table, hashes: np.ndarray, buckets: int) -> "Fingerprints":
        """Build fingerprints with 32-bit keys. The collision rate is about 1 in 10,000."""
        mixed = mix64(hashes)
        return cls(
            docs, (mixed >> 32) * np.uint64(buckets) >> 32, mixed.astype(np.uint32)
        )

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-occurrence values to one value per distinct fingerprint."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter each distinct fingerprint's value to all of its occurrences."""
        return _scatter_to_rows(values, self._order, self.counts)

    def questions(
        self, weights: np.ndarray | None = None, zones: np.ndarray | None = None
    ) -> pa.Table:
        """Build one lookup request per bucket, using ``weights`` instead of counts if given.

        If ``zones`` gives a 16-bit zone id per fingerprint, the responses also identify the first
        (block, zone) location of each fingerprint shared with another block.
        """
        counts = self.counts if weights is None else weights
        starts = np.flatnonzero(run_start_mask(self._buckets))
        offsets = np.append(starts, len(self._keys))
        null_zones = pa.nulls(len(starts), pa.binary())
        return pa.table(
            {
                "bucket": self._buckets[starts].astype(np.int64),
                "block": np.full(len(starts), self._block),
                "keys": pack_binary(self._keys, offsets),
                "counts": pack_binary(counts.astype(np.uint32), offsets),
                "zones": (
                    null_zones
                    if zones is None
                    else pack_binary(zones.astype(np.uint16), offsets)
                ),
            }
        )

    def elsewhere(self, responses: pa.Table) -> np.ndarray:
        """Return each distinct fingerprint's total count in other blocks."""
        return unpack_binary(responses["elsewhere"], np.uint32)[0].astype(np.int64)

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the occurrences whose fingerprint is duplicated in the corpus."""
        return self.spread(self.counts + self.elsewhere(responses) > 1)

    def homes(self, responses: pa.Table, zones: np.ndarray) -> np.ndarray:
        """Return a hash of each distinct fingerprint's first (block, zone) in the corpus."""
        global_hashes, _ = unpack_binary(responses["homes"], np.uint32)
        local_hashes = _hash_locations(
            self._block << 16 | zones.astype(np.uint16).astype(np.int64)
        )
        return np.where(self.elsewhere(responses) > 0, global_hashes, local_hashes)


def _row_size() -> Column:
    return octet_length("text") + _ROW_OVERHEAD_BYTES


def _count_bucket_fingerprints(questions: pa.Table) -> pa.Table:
    counts, offsets = unpack_binary(questions["counts"], np.uint32)
    key_bytes, _ = unpack_binary(questions["keys"])
    keys = key_bytes.view(f"u{len(key_bytes) // len(counts)}")
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    run_lengths = np.diff(starts, append=len(keys))
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    other_counts = np.minimum(
        _scatter_to_rows(totals, order, run_lengths) - counts, 2**32 - 1
    ).astype(np.uint32)

    first_locations = questions["zones"]
    if not first_locations.null_count:
        block_ids = np.repeat(questions["block"].to_numpy(), np.diff(offsets))
        locations = block_ids << 16 | unpack_binary(questions["zones"], np.uint16)[0]
        hashes = _scatter_to_rows(
            _hash_locations(np.minimum.reduceat(locations[order], starts)),
            order,
            run_lengths,
        )
        first_locations = pack_binary(hashes * (other_counts > 0), offsets)
    return pa.table(
        {
            "bucket": questions["bucket"],
            "block": questions["block"],
            "elsewhere": pack_binary(other_counts, offsets),
            "homes": first_locations,
        }
    )


def _hash_locations(locations: np.ndarray) -> np.ndarray:
    return mix64(locations).astype(np.uint32)


def _scatter_to_rows(
    values: np.ndarray, order: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    result = np.empty(len(order), values.dtype)
    result[order] = np.repeat(values, run_lengths)
    return result


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
