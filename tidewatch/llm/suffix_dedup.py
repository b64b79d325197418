"""Byte-level deduplication against earlier documents using per-shard suffix arrays.

A *window* is any ``min_length`` consecutive bytes of a document. Equal windows must land in the
same shard, so each is routed by its *anchor* (minimizer), the minimum hash of its shorter
substrings:

1. Count anchors across the corpus. A window is unique if no other document contains its anchor.
2. Partition the remaining windows by their anchor's *home zone*, the first zone (fixed-size byte
   range) of the corpus containing that anchor. The home zone is stable along a copied passage, so
   the passage is shuffled as a few long segments.
3. Build a suffix array over each shard's segments. Adjacent suffixes with a common prefix of
   ``min_length`` are equal windows, and all but those with the smallest ``doc_id`` are duplicates.
4. Frequent anchors are salted across many shards, which leaves the first occurrence in each shard
   unresolved. These windows go through a second pass, each as its own anchor. Only windows with
   tens of thousands of copies can remain unresolved after that, and a plain group-by handles them.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tidewatch.llm.arrays import (
    WindowHasher,
    run_start_mask,
    coverage_mask,
    each_value,
    mix64,
    sliding_minimum,
    find_true_runs,
    unpack_binary,
)
from tidewatch.llm.blocks import (
    BLOCK_BYTES,
    LOOKUP_REQUEST_SCHEMA,
    Blocks,
    Fingerprints,
    count_fingerprints,
)
from tidewatch.llm.columns import utf8_bytes, join_document_results
from tidewatch.llm.groups import group_count, apply_per_group
from tidewatch.llm.suffix_array import build_plcp_array, build_suffix_array
from tidewatch.operators.lookups import look_up
from tidewatch.storage import eager_shuffle_cleanup, materialize, temporary_table

_ZONE_BYTES = 2048
_HASH_BATCH_BYTES = 16 * _ZONE_BYTES
_MAX_DOC_ID = 2**63 - 1
_SEPARATOR = 1
_SEGMENT_SCHEMA = (
    "doc_id long, text_hash long, start long, piece binary, route long, salted boolean"
)
_CLASSIFIED_SPAN_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, undecided binary"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affects the result."""

    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = 1 << 20
    copies_per_shard: int = 256


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns every row of ``docs`` with these columns added or replaced:

    - ``removed_spans``: the maximal removed spans, as byte offsets ``start`` and exclusive ``end``;
    - ``kept_bytes``: the remaining bytes, which may include partial characters;
    - ``kept_text``: the remaining complete characters.

    Duplicates are detected on the original input and never cross document boundaries; repeats
    within one document are kept. Null text is treated as empty and yields a null ``kept_text``.
    Rows that share a ``doc_id`` are not deduplicated against each other, and a null ``doc_id``
    sorts last. Empty input yields no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    with eager_shuffle_cleanup(docs.sparkSession), ExitStack() as exit_stack:
        # Long enough to rarely match by chance, and short enough for many windows to share an anchor.
        anchor_width = max(1, min_length * 3 // 5)
        blocks = Blocks.of(docs, sharding.block_bytes)
        duplicates, unresolved = _find_duplicate_spans(
            blocks, min_length, anchor_width, sharding, exit_stack
        )
        blocks = Blocks.dealt(unresolved, sharding.block_bytes // 8)
        second_pass_duplicates, unresolved = _find_duplicate_spans(
            blocks, min_length, min_length, sharding, exit_stack
        )
        all_duplicates = duplicates.union(second_pass_duplicates).union(
            _find_duplicate_windows(unresolved, min_length)
        )
        spans = materialize(_merged(all_duplicates))

    docs_with_spans = join_document_results(docs, spans)
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    span_offsets = flatten(
        transform("removed_spans", lambda span: array(span.start, span.end))
    )
    kept_bytes = arrow_udf(_kept_bytes, "binary")(utf8_bytes("text"), span_offsets)
    kept_text = arrow_udf(_kept_text, "string")(utf8_bytes("text"), span_offsets)
    return docs_with_spans.withColumns(
        {
            "kept_bytes": kept_bytes,
            "kept_text": when(col("text").isNotNull(), kept_text),
        }
    )


class _AnchorRuns:
    """A block's windows, grouped into consecutive runs with the same anchor, document and zone."""

    def __init__(self, docs: pa.Table, length: int, width: int, buckets: int):
        self.data, self.bounds = unpack_binary(docs["text"])
        byte_hashes = mix64(np.arange(256))
        hasher = WindowHasher(width, min(_HASH_BATCH_BYTES + length, len(self.data)))
        starts = [np.zeros(0, np.intp)]
        hashes = [np.zeros(0, np.uint64)]
        for offset in range(0, len(self.data) - length + 1, _HASH_BATCH_BYTES):
            chunk = self.data[offset : offset + _HASH_BATCH_BYTES + length - 1]
            anchors = sliding_minimum(
                hasher(byte_hashes.take(chunk)), length - width + 1
            )
            is_run_start = run_start_mask(anchors)
            is_run_start[::_ZONE_BYTES] = True
            first, last = np.searchsorted(
                self.bounds, [offset, offset + len(is_run_start)]
            )
            is_run_start[self.bounds[first:last] - offset] = True
            run_starts = np.flatnonzero(is_run_start)
            starts.append(offset + run_starts)
            hashes.append(anchors[run_starts])

        starts = np.concatenate(starts)
        rows = np.repeat(
            np.arange(docs.num_rows), np.diff(np.searchsorted(starts, self.bounds))
        )
        next_starts = np.append(starts, len(self.data))[1:]
        ends = np.minimum(next_starts, self.bounds[rows + 1] - length + 1)
        has_window = ends > starts
        self.starts = starts[has_window]
        self.ends = ends[has_window]
        self.rows = rows[has_window]
        self.zones = self.starts // _ZONE_BYTES
        self.anchors = Fingerprints.short(
            docs, np.concatenate(hashes)[has_window], buckets
        )
        self.first_zones = self.anchors.fold(np.minimum, self.zones)
        # An anchor's load on its shard depends on how many zones contain it, not on repeats in a zone.
        last_zones = self.anchors.fold(np.maximum, self.zones)
        self.weights = np.minimum(
            self.anchors.counts, last_zones - self.first_zones + 1
        )


def _find_duplicate_spans(
    blocks: Blocks,
    length: int,
    width: int,
    sharding: ShardingConfig,
    exit_stack: ExitStack,
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate and unresolved spans, backed by a temp table scoped to ``exit_stack``."""
    with temporary_table(
        _find_candidate_segments(blocks, length, width, sharding)
    ) as segments:
        total_bytes = segments.agg(F.sum(octet_length("piece"))).first()[0] or 0
        num_shards = group_count(
            segments.sparkSession, total_bytes, sharding.shard_bytes
        )
        shards = segments.withColumn("shard", pmod("route", lit(num_shards))).drop(
            "route"
        )
        spans = apply_per_group(
            shards,
            "shard",
            partial(_find_shard_duplicates, length=length),
            _CLASSIFIED_SPAN_SCHEMA,
        )
        spans = exit_stack.enter_context(temporary_table(spans))
    unresolved = spans.filter(isnotnull("undecided")).withColumnRenamed(
        "undecided", "text"
    )
    return spans.filter(isnull("undecided")).drop("undecided"), unresolved


def _find_candidate_segments(
    blocks: Blocks, length: int, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the text segments that may also occur in another row, each with its shard key.

    Each input row is either a whole document or a fragment beginning at offset ``start``.
    """
    buckets = blocks.buckets((length - width + 2) / 2)
    build_anchor_runs = partial(
        _AnchorRuns, length=length, width=width, buckets=buckets
    )
    copies_per_shard = sharding.copies_per_shard

    def build_anchor_requests(docs: pa.Table) -> pa.Table:
        runs = build_anchor_runs(docs)
        return runs.anchors.questions(runs.weights, runs.first_zones)

    def extract_segments(docs: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        runs = build_anchor_runs(docs)
        anchors = runs.anchors
        other_block_counts = anchors.elsewhere(anchor_counts)
        in_multiple_rows = anchors.fold(np.minimum, runs.rows) < anchors.fold(
            np.maximum, runs.rows
        )
        shared_runs = np.flatnonzero(
            anchors.spread((other_block_counts > 0) | in_multiple_rows)
        )
        starts = runs.starts[shared_runs]
        ends = runs.ends[shared_runs]
        rows = runs.rows[shared_runs]
        zones = runs.zones[shared_runs]

        # Round up to a power of two so that a passage's anchors mostly get the same number of salts.
        shards_needed = (
            anchors.spread(runs.weights + other_block_counts)[shared_runs]
            / copies_per_shard
        )
        num_salts = (2 ** np.ceil(np.log2(np.maximum(shards_needed, 1)))).astype(
            np.uint64
        )
        salt = mix64(docs["block"][0].as_py() << 32 | zones) % num_salts
        home_zones = anchors.spread(anchors.homes(anchor_counts, runs.first_zones))[
            shared_runs
        ]
        shard_keys = mix64(salt << 32 | home_zones)

        is_start = run_start_mask(rows, zones, shard_keys, num_salts > 1)
        is_start[1:] |= starts[1:] != ends[:-1]
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)] + length - 1
        rows = rows[is_start]
        offsets = docs["start"].to_numpy()[rows] if "start" in docs.column_names else 0
        return pa.table(
            {
                "doc_id": docs["doc_id"].take(rows),
                "text_hash": docs["text_hash"].take(rows),
                "start": starts - runs.bounds[rows] + offsets,
                "piece": _slice_bytes(runs.data, starts, ends),
                "route": shard_keys[is_start].view(np.int64),
                "salted": num_salts[is_start] > 1,
            }
        )

    return blocks.apply(
        extract_segments,
        _SEGMENT_SCHEMA,
        count_fingerprints(blocks.apply(build_anchor_requests, LOOKUP_REQUEST_SCHEMA)),
    )


def _find_shard_duplicates(pieces: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans, and those left unresolved (``undecided``) by salting."""
    data, bounds = unpack_binary(pieces["piece"])
    text = np.insert(data.astype(np.uint16) + _SEPARATOR + 1, bounds[1:], _SEPARATOR)
    text[-1] = 0
    offsets = bounds + np.arange(len(bounds))
    sizes = np.diff(offsets)
    is_window_start = coverage_mask(offsets[:-1], offsets[1:] - length, len(text))

    suffixes = build_suffix_array(text)
    group_starts = np.flatnonzero(build_plcp_array(text, suffixes)[suffixes] < length)
    doc_ids = np.repeat(pieces["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), sizes)
    doc_ids = np.where(is_window_start, doc_ids, _MAX_DOC_ID)[suffixes]
    is_duplicate = np.empty(len(text), bool)
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
    is_duplicate[suffixes] = doc_ids > np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(text))
    )

    def build_spans(window_mask: np.ndarray, is_unresolved: bool) -> pa.Table:
        starts, ends = find_true_runs(window_mask & is_window_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        starts = starts - rows
        ends = ends - rows + length - 1
        shift = pieces["start"].to_numpy()[rows] - bounds[rows]
        content = (
            _slice_bytes(data, starts, ends)
            if is_unresolved
            else pa.nulls(len(rows), pa.binary())
        )
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(rows),
                "text_hash": pieces["text_hash"].take(rows),
                "start": starts + shift,
                "end": ends + shift,
                "undecided": content,
            }
        )

    is_salted = np.repeat(pieces["salted"].to_numpy(), sizes)
    return pa.concat_tables(
        [build_spans(is_duplicate, False), build_spans(is_salted & ~is_duplicate, True)]
    )


def _find_duplicate_windows(spans: DataFrame, length: int) -> DataFrame:
    """Return the windows in ``spans`` that also occur there under a smaller ``doc_id``."""
    offsets = sequence(lit(1), octet_length("text") - length + 1)
    exploded_windows = posexplode(
        transform(offsets, lambda pos: substring("text", pos, length))
    )
    windows = spans.select("*", exploded_windows.alias("offset", "window")).drop("text")
    doc_order = coalesce("doc_id", lit(_MAX_DOC_ID))
    shared_windows = (
        windows.groupBy("window")
        .agg(F.min(doc_order).alias("first_id"), F.max(doc_order).alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    start = col("start") + col("offset")
    duplicates = look_up(windows, shared_windows, ["window"]).filter(
        doc_order > col("first_id")
    )
    return duplicates.select(
        "doc_id", "text_hash", start.alias("start"), (start + length).alias("end")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    doc_keys = ["doc_id", "text_hash"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = (col("start") > coalesce(previous_max_end, lit(-1))).cast("int")
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*doc_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*doc_keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed_spans"))
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _kept_parts(text: bytes, cuts: list[int]) -> list[bytes]:
    bounds = [0, *cuts, len(text)]
    return [text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]


def _kept_bytes(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    kept_parts = map(_kept_parts, each_value(texts), each_value(cuts))
    return pa.array(map(b"".join, kept_parts), pa.binary(), size=len(texts))


def _kept_text(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    kept_parts = map(_kept_parts, each_value(texts), each_value(cuts))
    valid_utf8 = (
        b"".join(part.decode(errors="ignore").encode() for part in parts)
        for parts in kept_parts
    )
    return pa.array(valid_utf8, pa.string(), size=len(texts))
