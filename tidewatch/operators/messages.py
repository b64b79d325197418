"""Conversion between raw topic messages and typed records, for batch and streaming DataFrames.

A payload consists of the magic byte 0, a four-byte schema tag, the format's preamble and the body.
Framing, schema evolution and error classification use native Spark expressions. Each payload is
passed to Python once, only for parsing.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    forall,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_values,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidewatch.functions.values import ColumnLike, holds
from tidewatch.sources.registry import SchemaRegistry, SchemaVersion
from tidewatch.sources.schemas import (
    MESSAGE_KEYS,
    PAYLOAD_SCHEMAS,
    POSITION_COLUMNS,
    STREAMS,
)
from tidewatch.wire.primitives import scatter_with_nulls
from tidewatch.wire.versions import Codec, read_mixed

# Decode failures that can be resolved by updating the registry or the codecs.
SCHEMA_ERROR_REASONS = ("UNKNOWN_SCHEMA", "UNSUPPORTED_SCHEMA")

_MAGIC_BYTE = b"\x00"
_TAG_BYTES = 4
_HEADER_BYTES = len(_MAGIC_BYTE) + _TAG_BYTES

# Columns that are named differently in the wire schema. Wire names may also be camelCase.
_WIRE_NAMES = {
    "event_ms": "timestamp",
    "exchange_code": "exchange",
    "reading": "value",
    "place": "location",
    "geo": "location",
}


def decode_messages(
    messages: DataFrame, registry: SchemaRegistry, streams: Sequence[str] = STREAMS
) -> DataFrame:
    """Add ``schema_tag``, a struct column per stream, and a ``reason`` if decoding fails.

    Each record is placed in its stream's column, regardless of the writer schema version. A version
    that the codecs do not support affects only its own messages. If ``streams`` is a subset of the
    four streams, the input must contain only messages from their topics.
    """
    payload = col("payload")
    tag = col("schema_tag")
    topic = col("topic")
    has_header = (length(payload) >= _HEADER_BYTES) & (
        substring(payload, 1, len(_MAGIC_BYTE)) == _MAGIC_BYTE
    )
    tag_hex = lower(F.hex(substring(payload, len(_MAGIC_BYTE) + 1, _TAG_BYTES)))
    versions = (
        version for stream in streams for version in registry.versions_of(stream)
    )
    supported = [version for version in versions if version.is_supported()]
    decoded = messages.withColumn("schema_tag", when(has_header, tag_hex))
    stream_versions = {
        stream: [
            version for version in supported if version.topic == registry.topics[stream]
        ]
        for stream in streams
    }
    decoded = decoded.withColumns(
        {stream: _parse_payload(stream_versions[stream]) for stream in streams}
    )
    decoded = decoded.withColumns(
        {
            stream: _to_stream_record(stream_versions[stream], stream)
            for stream in streams
        }
    )

    topic_cases = (
        when(tag == version.schema_tag, version.topic) for version in registry.versions
    )
    expected_topic = coalesce(lit(None), *topic_cases)
    reason = (
        when(payload.isNull(), "NULL_PAYLOAD")
        .when(tag.isNull(), "BAD_FRAME")
        .when(expected_topic.isNull(), "UNKNOWN_SCHEMA")
        .when(expected_topic != topic, "WRONG_TOPIC")
        .when(
            ~tag.isin([version.schema_tag for version in supported]),
            "UNSUPPORTED_SCHEMA",
        )
        .when(reduce(and_, map(isnull, streams)), "BAD_BODY")
    )
    return decoded.withColumn("reason", reason)


def decode_stream(
    messages: DataFrame, registry: SchemaRegistry, stream: str
) -> DataFrame:
    """Return one stream's decodable messages with their position columns and record fields."""
    topic_messages = messages.where(col("topic") == registry.topics[stream])
    return (
        decode_messages(topic_messages, registry, [stream])
        .where(isnotnull(stream))
        .select(*POSITION_COLUMNS, "record_key", "received_ms", f"{stream}.*")
    )


def select_undecodable(decoded: DataFrame) -> DataFrame:
    """Return messages with a failure ``reason`` and the columns needed to inspect and replay them."""
    return decoded.where(col("reason").isNotNull()).select(
        *POSITION_COLUMNS,
        "record_key",
        "received_ms",
        "reason",
        "schema_tag",
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )


def encode_records(
    records: DataFrame, registry: SchemaRegistry, stream: str
) -> DataFrame:
    """Add ``topic``, ``record_key`` and a ``payload`` encoded with the latest registered schema.

    The payload is null if the record has a null in one of that schema's non-nullable fields.
    """
    version = registry.latest(stream)
    codec = version.codec()
    record = to_wire_record(codec, stream)
    is_valid = holds(
        _satisfies_nullability(
            record, pa.field("record", codec.writable_type, nullable=False)
        )
    )
    return records.withColumns(
        {
            "topic": lit(version.topic),
            "record_key": col(MESSAGE_KEYS[stream]),
            "payload": concat(
                lit(_build_header(version)), encode_body(when(is_valid, record), codec)
            ),
        }
    )


def to_wire_record(codec: Codec, stream: str) -> Column:
    """Convert a stream's row to the codec's wire schema. Non-nullable maps default to empty."""
    columns = _columns_by_wire_name(codec, stream)
    values = []
    for field in _wire_type(codec):
        if columns[field.name] is None:
            raise ValueError(
                f"{stream} has no column for the schema's field {field.name}"
            )
        value = col(columns[field.name])
        if (
            isinstance(field.dataType, MapType)
            and not codec.writable_type[field.name].nullable
        ):
            value = coalesce(value, create_map().cast(field.dataType))
        values.append(value.cast(field.dataType).alias(field.name))
    return struct(*values)


def encode_body(record: ColumnLike, codec: Codec) -> Column:
    """Encode a ``to_wire_record`` struct as unframed bytes."""
    return _apply_arrow_udf(record, codec.encode, BinaryType())


def decode_body(body: ColumnLike, codec: Codec) -> Column:
    """Decode unframed bytes into a struct with wire field names, or null if they are malformed."""
    return _apply_arrow_udf(body, codec.decode, _wire_type(codec))


def _build_header(version: SchemaVersion) -> bytes:
    return _MAGIC_BYTE + bytes.fromhex(version.schema_tag) + version.codec().preamble


def _parse_payload(versions: Sequence[SchemaVersion]) -> Column:
    """Parse the payload into a struct with one wire record field per schema version of a topic."""
    if not versions:
        return lit(None)
    codecs = {_build_header(version): version.codec() for version in versions}
    schema = StructType()
    for header, codec in codecs.items():
        schema.add(header.hex(), _wire_type(codec))
    payload = when(col("topic") == versions[0].topic, col("payload"))
    return _apply_arrow_udf(payload, partial(read_mixed, codecs=codecs), schema)


def _to_stream_record(versions: Sequence[SchemaVersion], stream: str) -> Column:
    """Convert the ``_parse_payload`` output in the stream's column to a record, or null if absent."""
    tag = col("schema_tag")
    records = (
        when(tag == version.schema_tag, _conform_to_stream_schema(version, stream))
        for version in versions
    )
    return coalesce(*records, lit(None).cast(PAYLOAD_SCHEMAS[stream]))


def _conform_to_stream_schema(version: SchemaVersion, stream: str) -> Column:
    """Map one version's wire fields to the stream schema, filling missing fields with defaults."""
    body = col(stream)[_build_header(version).hex()]
    codec = version.codec()
    columns = _columns_by_wire_name(codec, stream)
    source_fields = {columns[field.name]: field for field in _wire_type(codec)}
    values = (
        (
            _cast_member(body, source_fields[field.name], field.dataType)
            if field.name in source_fields
            else _default_value(field.dataType)
        )
        for field in PAYLOAD_SCHEMAS[stream]
    )
    return when(body.isNotNull(), struct(*values).cast(PAYLOAD_SCHEMAS[stream]))


def _cast_member(
    record: Column, source_field: StructField, target_type: DataType
) -> Column:
    """Cast a field to ``target_type``, matching nested fields by name (a plain cast is positional)."""
    value = record[source_field.name]
    source_type = source_field.dataType
    if not (
        isinstance(target_type, StructType) and isinstance(source_type, StructType)
    ):
        return value.cast(target_type)
    nested_values = (
        (
            _cast_member(value, source_type[field.name], field.dataType)
            if field.name in source_type.names
            else lit(None)
        )
        for field in target_type
    )
    return when(value.isNotNull(), struct(*nested_values).cast(target_type))


def _default_value(data_type: DataType) -> Column:
    if isinstance(data_type, MapType):
        return create_map().cast(data_type)
    if isinstance(data_type, StructType):
        return lit(None).cast(data_type)
    return lit("" if isinstance(data_type, StringType) else 0).cast(data_type)


def _apply_arrow_udf(
    values: ColumnLike, convert: Callable[[pa.Array], pa.Array], return_type: DataType
) -> Column:
    """Apply ``convert`` to Arrow batches of the non-null ``values``, preserving nulls."""

    def convert_non_null(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid()
        return scatter_with_nulls(
            convert(batch.filter(is_valid)), is_valid.to_numpy(zero_copy_only=False)
        )

    # Marked non-deterministic only to stop Spark from re-evaluating it in a pushed-down filter.
    return arrow_udf(convert_non_null, return_type).asNondeterministic()(values)


def _wire_type(codec: Codec) -> StructType:
    return from_arrow_type(codec.record_type).toNullable()


def _columns_by_wire_name(codec: Codec, stream: str) -> dict[str, str | None]:
    """Map each of the codec's field names to the matching stream column, or None if unmatched."""
    columns = {
        _WIRE_NAMES.get(name, name): name for name in PAYLOAD_SCHEMAS[stream].names
    }
    return {
        name: columns.get(re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower())
        for name in _wire_type(codec).names
    }


def _satisfies_nullability(value: Column, field: pa.Field) -> Column:
    """Recursively check that ``value`` meets the nullability constraints of ``field``."""
    data_type = field.type
    is_valid = value.isNotNull()
    if pa.types.is_struct(data_type):
        is_valid = reduce(
            and_,
            (_satisfies_nullability(value[child.name], child) for child in data_type),
            is_valid,
        )
    elif pa.types.is_map(data_type):
        is_valid &= forall(
            map_values(value),
            lambda item: _satisfies_nullability(item, data_type.item_field),
        )
    return is_valid | value.isNull() if field.nullable else is_valid
