"""Decode batches of messages with mixed schema versions."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.wire.avro import AvroCodec
from tidewatch.wire.primitives import scatter_with_nulls
from tidewatch.wire.protobuf import ProtobufCodec

Codec = AvroCodec | ProtobufCodec


def read_mixed(messages: pa.Array, codecs: Mapping[bytes, Codec]) -> pa.StructArray:
    """Decode messages into a struct with one field per header in ``codecs``, named by its hex form.
    Records keep their writer schema. A field is null for non-matching or malformed messages.
    """
    fields = []
    for header, codec in codecs.items():
        has_header = pc.starts_with(messages, header)
        payloads = pc.binary_replace_slice(
            messages.filter(has_header), 0, len(header), b""
        )
        records = (
            codec.decode(payloads) if len(payloads) else pa.nulls(0, codec.record_type)
        )
        fields.append(
            scatter_with_nulls(records, has_header.to_numpy(zero_copy_only=False))
        )
    return pa.StructArray.from_arrays(fields, [header.hex() for header in codecs])
