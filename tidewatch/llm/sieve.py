"""Pre-filter the large side of a join before the shuffle, using only built-in Spark functions.

Uses a blocked Bloom filter stored as a DataFrame: each build-side join key sets a few bits in
one 64-bit slot (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). The number of slots is fixed, so the filter can be broadcast regardless of key cardinality.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

DEFAULT_BLOOM_SLOTS = 1 << 20
_NUM_HASHES = 4
_BIT_INDEX_WIDTH = 6


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_slots: int = DEFAULT_BLOOM_SLOTS,
) -> DataFrame:
    """Return all ``probe_df`` rows whose ``keys`` occur in ``build_df``, plus some false positives.

    Join key types must match on both sides. At most ``num_slots`` pairs of longs are broadcast.
    With up to five build-side keys per slot, the false positive rate is about 1%.
    """
    bloom_df = build_df.groupBy(_slot_index(keys, num_slots).alias("slot")).agg(
        bit_or(_bloom_mask(keys)).alias("bits")
    )
    probe_keys = [probe_df[key] for key in keys]
    mask = _bloom_mask(probe_keys)
    join_condition = (bloom_df["slot"] == _slot_index(probe_keys, num_slots)) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return probe_df.join(broadcast(bloom_df), join_condition, "left_semi")


def _slot_index(keys: Sequence[Column | str], num_slots: int) -> Column:
    return pmod(
        shiftright(xxhash64(*keys), _NUM_HASHES * _BIT_INDEX_WIDTH), lit(num_slots)
    )


def _bloom_mask(keys: Sequence[Column | str]) -> Column:
    def build_bit_mask(hash_index: int) -> Column:
        bit_index = shiftright(
            xxhash64(*keys), hash_index * _BIT_INDEX_WIDTH
        ).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))

    return reduce(Column.bitwiseOR, map(build_bit_mask, range(_NUM_HASHES)))
