"""Simple per-message Protobuf and Avro reference codecs, used to verify the production codecs."""

import io
import json
import math
import re
import struct

from tidewatch.sources.schemas import PAYLOAD_SCHEMAS


def encode_varint(number: int) -> bytes:
    number %= 1 << 64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number >> 7)
    )


def encode_zigzag(number: int) -> bytes:
    return encode_varint(2 * number if number >= 0 else -2 * number - 1)


def encode(version: dict, values: list) -> bytes:
    """Serialize field values into a framed payload using a ``schema_versions`` row."""
    header = b"\0" + bytes.fromhex(version["schema_tag"])
    if version["wire_format"] == "avro":
        return header + _write_avro(json.loads(version["schema_text"]), values)
    return header + b"\0" + _write_protobuf(version["schema_text"], values)


def decode(message: dict, versions: list[dict]) -> dict | str:
    """Deserialize a message into a record keyed by table column name, or return an error code."""
    payload = message["payload"]
    if payload is None:
        return "NULL_PAYLOAD"
    if len(payload) < 5 or payload[0] != 0:
        return "BAD_FRAME"
    version = next((v for v in versions if v["schema_tag"] == payload[1:5].hex()), None)
    if version is None:
        return "UNKNOWN_SCHEMA"
    if version["topic"] != message["topic"]:
        return "WRONG_TOPIC"
    if version["wire_format"] == "avro":
        values = read_avro(version["schema_text"], payload[5:])
    elif payload[5:6] == b"\0":
        values = read_protobuf(version["schema_text"], payload[6:])
    else:
        values = None
    if values is None:
        return "BAD_BODY"
    columns = PAYLOAD_SCHEMAS[message["topic"]].names
    new_field_defaults = {"market_cap": 0, "metadata": {}}
    return dict(
        zip(
            columns,
            [*values, *(new_field_defaults[name] for name in columns[len(values) :])],
        )
    )


def read_protobuf(schema_text: str, body: bytes) -> list | None:
    fields = _parse_protobuf_fields(schema_text)
    decoded = {
        field_no: {"string": "", "double": 0.0}.get(field_type, 0)
        for field_no, field_type in fields.items()
    }
    source, group_stack = io.BytesIO(body), []
    try:
        while source.tell() < len(body):
            field_no, wire_type = divmod(_read_varint(source, max_bytes=5), 8)
            if not 0 < field_no < 1 << 29 or wire_type > 5:
                return None
            field_type = None if group_stack else fields.get(field_no)
            if wire_type == 0:
                value = _read_varint(source)
                if field_type == "int64":
                    decoded[field_no] = value - (1 << 64) if value >> 63 else value
            elif wire_type == 3:
                group_stack.append(field_no)
            elif wire_type == 4:
                if not group_stack or group_stack.pop() != field_no:
                    return None
            else:
                size = (
                    _read_varint(source) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
                )
                data = _read_bytes(source, size)
                if (field_type, wire_type) == ("string", 2):
                    decoded[field_no] = data.decode()
                elif (field_type, wire_type) == ("double", 1):
                    (decoded[field_no],) = struct.unpack("<d", data)
    except ValueError:
        return None
    return None if group_stack else list(decoded.values())


def read_avro(schema_text: str, body: bytes) -> list | None:
    try:
        return list(_read_avro(json.loads(schema_text), io.BytesIO(body)).values())
    except ValueError:
        return None


def _parse_protobuf_fields(schema_text: str) -> dict[int, str]:
    return {
        int(field_no): field_type
        for field_type, field_no in re.findall(r"(\w+) \w+ = (\d+);", schema_text)
    }


def _encode_double(number: float) -> bytes:
    return (
        bytes.fromhex("000000000000f87f")
        if math.isnan(number)
        else struct.pack("<d", number)
    )


def _write_protobuf(schema_text: str, values: list) -> bytes:
    body = b""
    for (field_no, field_type), value in zip(
        _parse_protobuf_fields(schema_text).items(), values
    ):
        if field_type == "double":
            if value is not None and _encode_double(value) != bytes(8):
                body += encode_varint(field_no * 8 + 1) + _encode_double(value)
        elif value and field_type == "string":
            body += (
                encode_varint(field_no * 8 + 2)
                + encode_varint(len(value.encode()))
                + value.encode()
            )
        elif value:
            body += encode_varint(field_no * 8) + encode_varint(value)
    return body


def _write_avro(schema, value) -> bytes:
    if isinstance(schema, dict) and schema["type"] == "map":
        entries = dict(value or {})
        block = b"".join(
            _write_avro("string", item) for pair in entries.items() for item in pair
        )
        return (encode_zigzag(len(entries)) + block if entries else b"") + b"\0"
    if value is None:
        raise ValueError("a required field is null")
    if isinstance(schema, dict):
        field_values = value.values() if isinstance(value, dict) else value
        return b"".join(
            _write_avro(f["type"], item)
            for f, item in zip(schema["fields"], field_values)
        )
    if schema == "string":
        return encode_zigzag(len(value.encode())) + value.encode()
    return _encode_double(value) if schema == "double" else encode_zigzag(value)


def _read_avro(schema, source: io.BytesIO):
    if schema == "double":
        return struct.unpack("<d", _read_bytes(source, 8))[0]
    if schema == "string":
        return _read_bytes(source, _read_avro("long", source)).decode()
    if schema in ("long", "int"):
        value_bits, is_negative = divmod(_read_varint(source), 2)
        if schema == "int" and value_bits >> 31:
            raise ValueError("not an int")
        return -value_bits - 1 if is_negative else value_bits
    if schema["type"] == "record":
        return {
            field["name"]: _read_avro(field["type"], source)
            for field in schema["fields"]
        }
    entries = {}
    while count := _read_avro("long", source):
        if count < 0:
            _read_avro("long", source)
        for _ in range(abs(count)):
            key = _read_avro("string", source)
            entries[key] = _read_avro(schema["values"], source)
    return entries


def _read_bytes(source: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(source.getvalue()) - source.tell():
        raise ValueError("the message ends too early")
    return source.read(size)


def _read_varint(source: io.BytesIO, max_bytes: int = 10) -> int:
    number = 0
    for index in range(max_bytes):
        byte = _read_bytes(source, 1)[0]
        number |= (byte % 128) << (7 * index)
        if byte < 128:
            return number % (1 << 64)
    raise ValueError("the number is too long")
