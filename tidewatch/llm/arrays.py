"""Whole-array building blocks for the work that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Where a run begins: at the first row, and wherever a column differs from the row before."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly over 64 bits, one to one (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


class WindowHasher:
    """Polynomial hashes of all windows of ``width`` in arrays of up to ``capacity`` codes."""

    def __init__(self, width: int, capacity: int):
        self._width = width
        self._powers = np.cumprod(np.full(capacity, _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(capacity, _BASE_INVERSE, np.uint64))

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=sums[1:])
        hashes = sums[self._width :] - sums[: -self._width]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary column without nulls: the inverse of ``pack``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def each_value(column: pa.Array) -> Iterator:
    """The column's values as Python objects, converted a few at a time."""
    for start in range(0, len(column), 64):
        yield from column.slice(start, 64).to_pylist()
