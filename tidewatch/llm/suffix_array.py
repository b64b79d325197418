"""Per-shard suffix array construction by induced sorting (SA-IS), and the permuted LCP array.

Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction", 2011;
Karkkainen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009.
"""

import numpy as np

from tidewatch.llm.arrays import run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 14


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``text`` must end with its only zero."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = _induced_sort(text, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks[lms_order[-1]] < len(lms_positions) - 1:
        lms_order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def build_plcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its sorted predecessor.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining (irreducible) pairs are compared.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.append(0, suffixes[:-1])
    previous_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(previous_symbols != previous_symbols[predecessors])
    predecessor_starts = predecessors[irreducible]
    limits = len(text) - 1 - np.maximum(irreducible, predecessor_starts)
    match_ends = np.zeros(len(text), np.intp)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessor_starts, limits
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the S-type suffix mask. A run of equal symbols gets its type from the next symbol."""
    run_starts = np.flatnonzero(run_start_mask(text))
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring; equal substrings share a rank."""
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_order]
    starts = lms_positions[lms_order]
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    differs = _match_lengths(text, starts[1:], starts[:-1], limits) < lengths[1:]
    ranks = np.zeros(len(lms_positions), np.min_scalar_type(np.count_nonzero(differs)))
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from the LMS order: L-type left to right, then S-type in reverse."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_starts = bucket_ends - bucket_sizes
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    # Empty slots hold position 0, which has no predecessor and so induces nothing.
    suffixes = np.zeros(len(text), np.intp)
    _enqueue(suffixes, bucket_starts[1::2].copy(), text, lms_positions)
    _induce_pass(suffixes, bucket_starts[0::2].copy(), ~is_s_slot, text, ~is_s_type)
    reversed_suffixes = suffixes[::-1].copy()
    pending = is_s_slot[::-1].copy()
    pending[-1] = False
    _induce_pass(
        reversed_suffixes, len(text) - bucket_ends[1::2], pending, text, is_s_type
    )
    return reversed_suffixes[::-1]


def _induce_pass(
    suffixes: np.ndarray,
    heads: np.ndarray,
    pending: np.ndarray,
    text: np.ndarray,
    type_mask: np.ndarray,
) -> None:
    """Scan the slots and enqueue the position before each suffix if ``type_mask`` selects it.

    All slots before the next ``pending`` one are final, so they are processed as one batch.
    """
    can_induce = np.append(False, type_mask[:-1])
    offset = 0
    while batch_size := int(pending[offset:].argmax()):
        batch = suffixes[offset : offset + batch_size]
        pending[
            _enqueue(suffixes, heads, text, batch.compress(can_induce[batch]) - 1)
        ] = False
        offset += batch_size


def _enqueue(
    suffixes: np.ndarray, heads: np.ndarray, text: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Insert ``positions`` in order at their symbols' bucket heads and return the slots used."""
    symbols = text[positions]
    order = symbols.argsort(kind="stable")
    symbols = symbols[order].astype(np.intp)
    slots = np.arange(len(symbols))
    slots[1:] -= np.maximum.accumulate(slots[1:] * (symbols[1:] != symbols[:-1]))
    slots += heads[symbols]
    suffixes[slots] = positions[order]
    heads[symbols] = slots + 1
    return slots


def _match_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at the pair's limit."""
    lengths = np.zeros(len(left_starts), np.intp)
    active_pairs = np.flatnonzero(limits)
    depth = 0
    while len(active_pairs):
        left = left_starts[active_pairs] + depth
        right = right_starts[active_pairs] + depth
        if len(active_pairs) > _COMPARISON_BATCH_SIZE // 8:
            active_pairs = active_pairs.compress(text[left] == text[right])
            depth += 1
            lengths[active_pairs] = depth
        else:
            # Only a few long matches remain, so compare many symbols per iteration.
            offsets = np.arange(
                min(_COMPARISON_BATCH_SIZE // len(active_pairs), len(text))
            )
            matches = text.take(left[:, None] + offsets, mode="clip") == text.take(
                right[:, None] + offsets, mode="clip"
            )
            all_match = matches.all(axis=1)
            lengths[active_pairs] += np.where(
                all_match, len(offsets), matches.argmin(axis=1)
            )
            active_pairs = active_pairs[all_match]
            depth += len(offsets)
        active_pairs = active_pairs.compress(limits[active_pairs] > depth)
    return np.minimum(lengths, limits)
