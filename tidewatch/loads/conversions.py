"""Schema and format conversions, verified as lossless by a round-trip check."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType

from tidewatch.loads.messages import Quarantine
from tidewatch.operators.messages import (
    decode_body,
    decode_messages,
    encode_body,
    select_undecodable,
    to_wire_record,
)
from tidewatch.sinks.writes import MessageTable, write_once
from tidewatch.sources.registry import SchemaRegistry
from tidewatch.sources.schemas import MESSAGE_KEYS, POSITION_COLUMNS, SENSOR_READINGS
from tidewatch.storage import Folder, cached
from tidewatch.wire.avro import AvroCodec
from tidewatch.wire.protobuf import ProtobufCodec

# Protobuf schema for a sensor reading.
SENSOR_PROTO = """syntax = "proto3";
message Reading {
    string sensor_id = 1;
    string sensor_type = 2;
    string location = 3;
    double value = 4;
    string unit = 5;
    int64 timestamp = 6;
    int32 battery_level = 7;
    map<string, string> metadata = 8;
}"""

_BODY_SCHEMA = "received_ms bigint, record_key string, body binary"


class SensorMigration:
    """Migrates the sensor topic to Protobuf, preserving message keys, partitions and offsets."""

    def __init__(self, output: Folder):
        schema = f"topic string, partition_no bigint, offset_no bigint, {_BODY_SCHEMA}"
        self._table = MessageTable(
            output / "protobuf-readings", schema, POSITION_COLUMNS
        )
        self._codec = ProtobufCodec(SENSOR_PROTO)
        self.quarantine = Quarantine(output)

    def migrate(self, messages: DataFrame, registry: SchemaRegistry) -> None:
        """Convert or quarantine each sensor message once. Raises if the round-trip check fails."""
        sensor_messages = messages.filter(
            col("topic") == registry.topics[SENSOR_READINGS]
        )
        with cached(
            decode_messages(sensor_messages, registry, [SENSOR_READINGS])
        ) as decoded:
            self.quarantine.entries.add(select_undecodable(decoded))
            readings = decoded.filter(isnull("reason")).select(
                "*", f"{SENSOR_READINGS}.*"
            )
            source_df = readings.withColumn(
                "record", to_wire_record(self._codec, SENSOR_READINGS)
            )
            self._table.add(
                source_df.withColumn("body", encode_body("record", self._codec))
            )
            _verify_round_trip(source_df, self.read(), POSITION_COLUMNS)

    def read(self) -> DataFrame:
        """Return the migrated messages, with each ``body`` decoded into a ``record`` column."""
        return self._table.read().withColumn("record", decode_body("body", self._codec))


class NullableAvroTopic:
    """Stores a stream's records as Avro, using a schema in which every value is nullable."""

    def __init__(self, output: Folder, stream: str):
        self._stream = stream
        self._schema_folder = output / stream / "schema"
        schema = f"topic string, record_id bigint, {_BODY_SCHEMA}"
        self._table = MessageTable(output / stream / "records", schema, ["record_id"])

    def write(self, records: DataFrame, registry: SchemaRegistry) -> None:
        """Append records idempotently. Raises if the round-trip check fails.

        The first write saves a nullable copy of the latest registered schema; later ones reuse it.
        """
        nullable_schema = json.dumps(
            make_nullable_schema(json.loads(registry.latest(self._stream).schema_text))
        )
        write_once(
            self._schema_folder,
            lambda folder: (folder / "schema.avsc").write_text(nullable_schema),
        )
        codec = self._stored_codec()
        source_df = records.select(
            lit(registry.topics[self._stream]).alias("topic"),
            "record_id",
            "received_ms",
            col(MESSAGE_KEYS[self._stream]).alias("record_key"),
            to_wire_record(codec, self._stream).alias("record"),
        )
        self._table.add(source_df.withColumn("body", encode_body("record", codec)))
        _verify_round_trip(source_df, self.read(), ["record_id"])

    def read(self) -> DataFrame:
        """Decode the rows with the stored schema, adding ``record`` and ``null_fields`` columns."""
        decoded = self._table.read().withColumn(
            "record", decode_body("body", self._stored_codec())
        )
        null_paths = _null_field_paths(col("record"), decoded.schema["record"].dataType)
        return decoded.withColumn("null_fields", array_compact(array(*null_paths)))

    def _stored_codec(self) -> AvroCodec:
        return AvroCodec((self._schema_folder / "schema.avsc").read_text())


def make_nullable_schema(schema: str | dict | list) -> str | dict:
    """Recursively wrap each field and map value of an Avro schema in a union with null first."""
    match schema:
        case {"type": "record", "fields": fields}:
            nullable_fields = (
                {**f, "type": ["null", make_nullable_schema(f["type"])]} for f in fields
            )
            return {
                **schema,
                "fields": [{**field, "default": None} for field in nullable_fields],
            }
        case {"type": "map", "values": values}:
            return {**schema, "values": ["null", make_nullable_schema(values)]}
        case ["null", avro_type] | [avro_type, "null"]:
            return make_nullable_schema(avro_type)
    return schema


def _null_field_paths(
    record: Column, schema: StructType, prefix: str = ""
) -> list[Column]:
    """Return one column per field, holding its path if null. Fields of null structs are skipped."""
    paths = []
    for field in schema:
        path = prefix + field.name
        value = record[field.name]
        paths.append(when(record.isNotNull() & value.isNull(), path))
        if isinstance(field.dataType, StructType):
            paths += _null_field_paths(value, field.dataType, f"{path}.")
    return paths


def _verify_round_trip(
    source_df: DataFrame, written_df: DataFrame, keys: list[str]
) -> None:
    def normalize(df: DataFrame) -> DataFrame:
        record = _map_to_sorted_entries(col("record"), df.schema["record"].dataType)
        return df.select(*keys, record.alias("record"))

    unmatched_df = normalize(source_df).join(
        normalize(written_df), [*keys, "record"], "left_anti"
    )
    if count := unmatched_df.count():
        raise ValueError(f"{count} records are missing or differ from what was written")


def _map_to_sorted_entries(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _map_to_sorted_entries(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return sort_array(map_entries(value)) if isinstance(data_type, MapType) else value
