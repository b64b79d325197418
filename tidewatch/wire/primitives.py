"""Vectorized varint, double and string primitives shared by the Avro and Protobuf codecs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CONTINUATION_BIT = 0x80
_PAYLOAD_MASK = 0x7F
_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)


class Cursors:
    """Track a read offset for each message in a batch.

    Every read applies to the messages at the indexes in ``rows``. A malformed message has its
    ``intact`` flag cleared, and subsequent reads from it return zeros and empty strings.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        # Padding keeps a double read in bounds at any offset, before its message is validated.
        self._bytes = np.pad(np.frombuffer(data or b"", np.uint8), (0, 8))
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False)

    def remaining(self, rows: np.ndarray) -> np.ndarray:
        return self._end[rows] - self._at[rows]

    def reject(self, rows: np.ndarray) -> None:
        self.intact[rows] = False
        self._at[rows] = self._end[rows]

    def advance(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by ``sizes`` bytes and return the start offsets and consumed byte counts."""
        starts = self._at[rows]
        out_of_bounds = (sizes < 0) | (sizes > self._end[rows] - starts)
        sizes = np.where(out_of_bounds, 0, sizes)
        self._at[rows] = starts + sizes
        self.reject(rows[out_of_bounds])
        return starts, sizes

    def varints(self, rows: np.ndarray, max_bytes: int = 10) -> np.ndarray:
        values = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in _VARINT_SHIFTS[:max_bytes]:
            starts, bytes_read = self.advance(rows[pending], 1)
            byte = (self._bytes[starts] * bytes_read).astype(np.uint64)
            values[pending] |= (byte & _PAYLOAD_MASK) << shift
            pending = pending[byte >= _CONTINUATION_BIT]
            if not len(pending):
                break
        self.reject(rows[pending])
        return values

    def doubles_at(self, starts: np.ndarray) -> pa.Array:
        return pa.array(self._bytes[starts[:, None] + np.arange(8)].view("<f8").ravel())

    def bytes_at(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        # View the whole buffer as slices that alternate between a gap and a requested range.
        order = np.argsort(starts, kind="stable")
        offsets = np.append(0, np.column_stack([starts, starts + sizes])[order])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return slices.take(2 * np.argsort(order, kind="stable") + 1)

    def texts_at(
        self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """Decode the given byte ranges as strings, rejecting messages with invalid UTF-8."""
        raw_values = self.bytes_at(starts, sizes)
        try:
            return raw_values.cast(pa.string())
        except pa.ArrowInvalid:
            valid = _is_utf8(raw_values)
            self.reject(rows[~valid])
            return pc.if_else(valid, raw_values, b"").cast(pa.string())

    def records(
        self, columns: list[pa.Array], record_type: pa.StructType
    ) -> pa.StructArray:
        """Build one record per message, with nulls for null or malformed messages."""
        mask = pa.array(~self.intact)
        return pa.StructArray.from_arrays(columns, fields=list(record_type), mask=mask)


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode values as minimal-length varints, using 64-bit two's complement for negatives."""
    values = values.astype(np.int64).view(np.uint64)
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    shifted = values[:, None] >> _VARINT_SHIFTS[:max_bytes]
    encoded = (shifted & _PAYLOAD_MASK).astype(np.uint8)
    encoded[shifted > _PAYLOAD_MASK] |= _CONTINUATION_BIT
    write_mask = shifted > 0
    write_mask[:, 0] = True
    return _build_binary_array(encoded[write_mask], write_mask.sum(axis=1))


def encode_doubles(values: np.ndarray) -> pa.Array:
    """Encode values as 8-byte little-endian doubles, canonicalizing NaNs to one bit pattern."""
    canonical = np.where(np.isnan(values), np.nan, values).astype("<f8")
    return _build_binary_array(canonical.view(np.uint8), np.full(len(values), 8))


def concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate ``parts`` element-wise into one binary value per message."""
    return pc.binary_join_element_wise(*parts, b"")


def concat_map_entries(maps: pa.MapArray, entries: pa.Array) -> pa.Array:
    """Concatenate the encoded ``entries`` of each map."""
    return pc.binary_join(
        pa.ListArray.from_arrays(maps.offsets.to_numpy(), entries), b""
    )


def scatter_with_nulls(values: pa.Array, mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` in order to the positions where ``mask`` is true, with nulls elsewhere."""
    # Spark may need to cast the result, but Arrow cannot cast maps returned directly by ``take``.
    return pa.concat_arrays([values.take(pa.array(np.cumsum(mask) - 1, mask=~mask))])


def build_map_array(entries: pa.Table, num_maps: int) -> pa.MapArray:
    """Group ``key``/``value`` rows by ``map`` index, keeping the last value for duplicate keys."""
    indexed = entries.append_column("entry", pa.array(np.arange(len(entries))))
    last_per_key = indexed.group_by(["map", "key"], use_threads=False).aggregate(
        [("entry", "max")]
    )
    deduped = entries.take(
        last_per_key.sort_by("entry_max").sort_by("map")["entry_max"]
    )
    offsets = np.searchsorted(deduped["map"].to_numpy(), np.arange(num_maps + 1))
    return pa.MapArray.from_arrays(
        offsets, deduped["key"].combine_chunks(), deduped["value"].combine_chunks()
    )


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _is_utf8(values: pa.Array) -> np.ndarray:
    """Return a UTF-8 validity mask, using bisection because Arrow validates only whole arrays."""
    try:
        values.cast(pa.large_string())
        return np.ones(len(values), bool)
    except pa.ArrowInvalid:
        if len(values) == 1:
            return np.zeros(1, bool)
        mid = len(values) // 2
        return np.concatenate([_is_utf8(values[:mid]), _is_utf8(values[mid:])])
