"""Deduplication of repeated word sequences using difference-cover anchors.

A *difference cover* of a period is a set of residues whose differences give every residue. For any
two positions, some common shift smaller than the period therefore moves both onto the cover. It is
thus enough to hash *anchors* of ``window - period + 1`` words at cover positions only: two equal
windows contain an equal anchor at the same offset (Burkhardt and Karkkainen, "Fast Lightweight
Suffix Array Construction and Checking", 2003).

Each repeated anchor is expanded to the full windows around it. These candidates are compared by
fingerprint across all occurrences at once, which avoids generating pairs of occurrences.
"""

from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tidewatch.llm.arrays import WindowHasher, coverage_mask, mix64
from tidewatch.llm.blocks import (
    BLOCK_BYTES,
    LOOKUP_REQUEST_SCHEMA,
    Blocks,
    Fingerprints,
    count_fingerprints,
)
from tidewatch.llm.columns import join_document_results

_TYPICAL_WORD_BYTES = 6
# Periods with a perfect cover, which is the sparsest possible.
_PERIODS = (1, 3, 7, 13, 21, 31)
_RESULT_SCHEMA = (
    "doc_id long, text_hash long, n_words long, n_removed long, kept_text string"
)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    prefix = (0, 1)[:period]
    for size in count():
        for rest in combinations(range(2, period), size):
            cover = prefix + rest
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and all occurrences are removed, including those within one document. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by spaces)
    for every row of ``docs``.

    Null text has no words, and text shorter than the window loses none. A duplicate row counts as
    another occurrence of its text. ``doc_id`` is passed through, even if null; other columns are
    ignored. Empty input yields no rows. The collision probability for two different windows is
    about 1 in 10^13.
    """
    if window < 1:
        raise ValueError("window must be positive")
    # Anchors span more than a third of the window, so few of them repeat by chance.
    period = max(p for p in _PERIODS if p == 1 or window - p + 1 > window / 3)
    cover = difference_cover(period)
    blocks = Blocks.of(docs, block_bytes)
    tokenize_block = partial(
        _BlockWords,
        window=window,
        period=period,
        cover=cover,
        anchor_buckets=blocks.buckets(_TYPICAL_WORD_BYTES * period / len(cover)),
        window_buckets=blocks.buckets(_TYPICAL_WORD_BYTES),
    )

    def build_anchor_requests(block: pa.Table) -> pa.Table:
        return tokenize_block(block).anchors().questions()

    def build_window_requests(block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        words = tokenize_block(block)
        return words.windows(words.extended(anchor_counts)).questions()

    def remove_duplicates(
        block: pa.Table, anchor_counts: pa.Table, window_counts: pa.Table
    ) -> pa.Table:
        words = tokenize_block(block)
        starts = words.extended(anchor_counts)
        return words.without(starts[words.windows(starts).repeated(window_counts)])

    anchor_counts = count_fingerprints(
        blocks.apply(build_anchor_requests, LOOKUP_REQUEST_SCHEMA)
    )
    window_counts = count_fingerprints(
        blocks.apply(build_window_requests, LOOKUP_REQUEST_SCHEMA, anchor_counts)
    )
    results = blocks.apply(
        remove_duplicates, _RESULT_SCHEMA, anchor_counts, window_counts
    )
    if not blocks.is_thinned:
        return results.drop("text_hash")
    all_docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return join_document_results(all_docs, results.distinct()).drop("text")


class _BlockWords:
    """A tokenized block, with words indexed consecutively across its documents."""

    def __init__(
        self,
        block: pa.Table,
        window: int,
        period: int,
        cover: tuple[int, ...],
        anchor_buckets: int,
        window_buckets: int,
    ):
        self._block = block
        self._window = window
        self._period = period
        self._anchor_buckets = anchor_buckets
        self._window_buckets = window_buckets
        texts = (
            block["text"]
            .combine_chunks()
            .cast(pa.large_binary())
            .view(pa.large_string())
        )
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(tokens.flatten(), "")
        self._words = tokens.flatten().filter(is_nonempty)
        self._rows = tokens.value_parent_indices().filter(is_nonempty).to_numpy()
        self._bounds = np.searchsorted(self._rows, np.arange(block.num_rows + 1))

        encoded = self._words.view(pa.large_binary()).dictionary_encode()
        digests = b"".join(
            map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        self._codes = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        self._spellings = encoded.indices.to_numpy()

        positions = np.arange(len(self._words))
        self._left = self._bounds[self._rows + 1] - positions
        on_cover = np.isin(np.arange(period), cover)[
            (positions - self._bounds[self._rows]) % period
        ]
        self._anchor_width = window - period + 1
        self._anchor_starts = np.flatnonzero(
            on_cover & (self._left >= self._anchor_width)
        )

    def anchors(self) -> Fingerprints:
        hashes = self._hashes(self._anchor_starts, self._anchor_width, half=0)
        return Fingerprints.short(self._block, hashes, self._anchor_buckets)

    def extended(self, anchor_counts: pa.Table) -> np.ndarray:
        """Return the start positions of windows that contain a repeated anchor."""
        repeated_starts = self._anchor_starts[self.anchors().repeated(anchor_counts)]
        earliest_starts = np.maximum(
            repeated_starts - self._period + 1,
            self._bounds[self._rows[repeated_starts]],
        )
        is_candidate = coverage_mask(
            earliest_starts, repeated_starts + 1, len(self._words)
        )
        return np.flatnonzero(is_candidate & (self._left >= self._window))

    def windows(self, starts: np.ndarray) -> Fingerprints:
        bucket_hashes, keys = (
            self._hashes(starts, self._window, half) for half in (0, 1)
        )
        return Fingerprints(
            self._block, mix64(bucket_hashes) % np.uint64(self._window_buckets), keys
        )

    def without(self, starts: np.ndarray) -> pa.Table:
        """Return the block's result rows with the windows at ``starts`` removed."""
        keep_mask = ~coverage_mask(starts, starts + self._window, len(self._words))
        kept_bounds = np.append(0, np.cumsum(keep_mask))[self._bounds]
        kept_words = pa.LargeListArray.from_arrays(
            kept_bounds, self._words.filter(keep_mask)
        )
        separator = pa.scalar(" ", pa.large_string())
        return pa.table(
            {
                "doc_id": self._block["doc_id"],
                "text_hash": self._block["text_hash"],
                "n_words": np.diff(self._bounds),
                "n_removed": np.diff(self._bounds - kept_bounds),
                "kept_text": pc.binary_join(kept_words, separator),
            }
        )

    def _hashes(self, starts: np.ndarray, width: int, half: int) -> np.ndarray:
        word_hashes = self._codes[half].take(self._spellings)
        return WindowHasher(width, len(word_hashes))(word_hashes)[starts]
