"""Tests for raw message publishing, decoding and validation against a per-message reference."""

import json
import math
import shutil
import struct
from collections import Counter, defaultdict
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tests.support import plain_wire
from tests.support.compare import assert_same_rows
from tests.support.inspection import unreadable_rows
from tests.support.odd_tables import READING_V2, REPORT_V1, TICK_V2, VERSIONS
from tests.support.rows import (
    HOUR,
    START_MS,
    make_dataframe,
    reading,
    read_parquet_rows,
    make_tick,
    values,
    write_table,
)
from tidewatch.loads.conversions import SENSOR_PROTO, NullableAvroTopic
from tidewatch.loads.messages import (
    decoded_table,
    load_decoded,
    load_messages,
    load_quarantine,
)
from tidewatch.loads.publishing import Publisher
from tidewatch.operators.messages import decode_stream
from tidewatch.plans.messages import queries
from tidewatch.plans.services.queries import (
    checks_service,
    producer_service,
)
from tidewatch.session import temporary_settings
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sources.registry import SchemaRegistry, SchemaVersion
from tidewatch.sources.schemas import (
    MESSAGE_KEYS,
    PAYLOAD_SCHEMAS,
    POSITION_COLUMNS,
    STREAMS,
    ENTITY_KEYS,
    WIRE_FORMATS,
)
from tidewatch.sources.tables import read_table
from tidewatch.streaming.replay import replay

REGISTRY = SchemaRegistry(SchemaVersion(**version) for version in VERSIONS)
ENVELOPE_COLUMNS = ("partition_no", "offset_no", "record_key", "received_ms")


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def expected_decoded_messages(data_dir: str) -> list[tuple[dict, dict | str]]:
    """Return each distinct message paired with its decoded record or failure reason."""
    versions = read_parquet_rows(data_dir, "schema_versions")
    distinct = {
        tuple(row.values()): row
        for row in read_parquet_rows(data_dir, "topic_messages")
    }
    return [
        (message, plain_wire.decode(message, versions)) for message in distinct.values()
    ]


def expected_published_messages(data_dir: str, stream: str) -> list[dict]:
    versions = [
        v
        for v in read_parquet_rows(data_dir, "schema_versions")
        if v["topic"] == stream
    ]
    latest = max(versions, key=lambda version: version["version_no"])
    published = []
    for row in read_parquet_rows(data_dir, stream):
        try:
            payload = plain_wire.encode(
                latest, list(map(row.get, PAYLOAD_SCHEMAS[stream].names))
            ).hex()
        except ValueError:
            payload = None
        id_fields = {"topic": stream, "record_id": row["record_id"]}
        published.append(
            {
                **id_fields,
                "record_key": row[MESSAGE_KEYS[stream]],
                "payload_hex": payload,
            }
        )
    return published


def count_findings(topic: str, record: dict, lag: int) -> int:
    if topic == "stock_prices":
        spread = (record["ask"] - record["bid"]) / record["price"] * 100
        return (record["volume"] > 100_000) + (spread > 1)
    if topic == "user_events":
        return (record["event_type"] in ("PURCHASE", "LOGIN")) + (lag > 500)
    if topic == "sensor_readings":
        temperature = record["reading"] if record["sensor_type"] == "temperature" else 0
        return (
            (temperature > 50 or temperature < -5)
            + (record["battery_level"] < 10)
            + (lag > 2_000)
        )
    temperature = record["temperature"]
    return (
        (temperature > 50 or temperature < -20)
        + (record["wind_speed"] > 50)
        + (lag > 5_000)
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_decoding(spark, tables, stream):
    expected = []
    for message, record in expected_decoded_messages(tables):
        if message["topic"] == stream and isinstance(record, dict):
            record.update(
                record.pop("geo", {}),
                **{name: message[name] for name in ENVELOPE_COLUMNS},
            )
            if "metadata" in record:
                entries = sorted(record.pop("metadata").items())
                record["metadata_pairs"] = [f"{key}={value}" for key, value in entries]
            expected.append(record)
    assert expected
    assert_same_rows(getattr(queries, f"decode_{stream}")(spark, tables), expected)


def test_decoding_with_large_arrow_types(spark, odd_dir):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}
    ):
        readings = queries.decode_sensor_readings(spark, odd_dir)
    assert_same_rows(readings, queries.decode_sensor_readings(spark, odd_dir))


def test_decode_udf_returns_only_wire_fields_of_each_version(spark, odd_dir):
    messages = read_table(spark, odd_dir, "topic_messages")
    with patch.object(F, "arrow_udf", wraps=arrow_udf) as udf_spy:
        decode_stream(messages, REGISTRY, "stock_prices")
    udf_spy.assert_called_once()
    old_schema, new_schema = (field.dataType for field in udf_spy.call_args.args[1])
    assert old_schema.names == [
        "symbol",
        "price",
        "volume",
        "timestamp",
        "exchange",
        "bid",
        "ask",
    ]
    assert new_schema.names == [*old_schema.names, "market_cap"]


def test_decoding_normalizes_field_types_and_order(spark):
    def make_record_schema(name: str, **fields) -> dict:
        avro_fields = [
            {"name": field, "type": field_type} for field, field_type in fields.items()
        ]
        return {"type": "record", "name": name, "fields": avro_fields}

    location_schema = make_record_schema("Place", longitude="double", latitude="double")
    schema = json.dumps(
        make_record_schema("Report", location=location_schema, timestamp="int")
    )
    registry = SchemaRegistry([SchemaVersion(**{**REPORT_V1, "schema_text": schema})])
    body = struct.pack("<2d", 10.0, 50.0) + plain_wire.encode_zigzag(7)
    payload = b"\x00" + bytes.fromhex(REPORT_V1["schema_tag"]) + body
    messages = make_dataframe(
        spark, "topic_messages", [{"topic": "weather_reports", "payload": payload}]
    )
    reports = decode_stream(messages, registry, "weather_reports")
    [row] = reports.collect()
    assert (row.geo.latitude, row.geo.longitude, row.event_ms) == (50.0, 10.0, 7)
    assert (row.station_id, row.humidity) == ("", 0.0)
    assert (
        reports.select(PAYLOAD_SCHEMAS["weather_reports"].names).schema
        == PAYLOAD_SCHEMAS["weather_reports"]
    )


def test_quarantine(spark, tables):
    framing_errors = ("NULL_PAYLOAD", "BAD_FRAME")
    expected = [
        {
            **{name: message[name] for name in ("topic", *ENVELOPE_COLUMNS)},
            "reason": reason,
            "schema_tag": (
                None if reason in framing_errors else message["payload"][1:5].hex()
            ),
            "payload_bytes": (
                None if reason == "NULL_PAYLOAD" else len(message["payload"])
            ),
        }
        for message, reason in expected_decoded_messages(tables)
        if isinstance(reason, str)
    ]
    assert len({row["reason"] for row in expected}) == 5
    assert_same_rows(queries.message_quarantine(spark, tables), expected)


def test_checks_service(spark, tables, monkeypatch):
    monkeypatch.setattr("tidewatch.plans.services.queries.catch_up", replay)
    counts = defaultdict(
        lambda: Counter(undecodable=0, rejected=0, accepted=0, findings=0)
    )
    for message, record in expected_decoded_messages(tables):
        topic_counts = counts[message["topic"]]
        topic_counts["messages"] += 1
        if isinstance(record, str):
            topic_counts["undecodable"] += 1
        elif not 0 < record.get("price", 1) < math.inf:
            topic_counts["rejected"] += 1
        else:
            lag = message["received_ms"] - record["event_ms"]
            topic_counts.update(
                accepted=1, findings=count_findings(message["topic"], record, lag)
            )
    expected = [
        {"topic": topic, **topic_counts} for topic, topic_counts in counts.items()
    ]
    assert_same_rows(checks_service(spark, tables), expected)


def test_publishing_protobuf(spark, tables):
    expected = expected_published_messages(
        tables, "stock_prices"
    ) + expected_published_messages(tables, "user_events")
    assert_same_rows(queries.publish_protobuf_topics(spark, tables), expected)


def test_publishing_avro(spark, tables):
    streams = ("sensor_readings", "weather_reports")
    rows = (
        row for stream in streams for row in expected_published_messages(tables, stream)
    )
    expected = [
        {**row, "outcome": "PUBLISHED" if row["payload_hex"] else "ERROR"}
        for row in rows
    ]
    assert_same_rows(queries.publish_avro_topics(spark, tables), expected)


def test_incremental_publish_preserves_key_partitioning_and_order(
    spark, folder, any_slicing
):
    ticks = [make_tick(i, float(i), symbol=f"S{i % 17 % 11}") for i in range(120)]
    publisher = Publisher(folder, REGISTRY)
    for snapshot in (ticks[:70], ticks, ticks):
        publisher.publish(
            "stock_prices", make_dataframe(spark, "stock_prices", snapshot[::-1])
        )

    received = decode_stream(
        publisher.messages("stock_prices"), REGISTRY, "stock_prices"
    )
    assert values(received, "price", "symbol") == [
        (row["price"], row["symbol"]) for row in ticks
    ]
    assert len(set(values(received, "record_key", "partition_no"))) == 11
    offsets_by_partition = defaultdict(list)
    for partition, _, offset in values(
        received, "partition_no", "received_ms", "offset_no"
    ):
        offsets_by_partition[partition].append(offset)
    assert 1 < len(offsets_by_partition) and set(offsets_by_partition) <= set(range(6))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_incremental_publish_does_not_read_earlier_segments(spark, folder, tmp_path):
    publisher = Publisher(folder, REGISTRY)
    publisher.publish(
        "stock_prices",
        make_dataframe(spark, "stock_prices", [make_tick(0), make_tick(1)]),
    )
    with unreadable_rows(list(tmp_path.glob("topics/*/*/*/*.parquet"))):
        publisher.publish(
            "stock_prices", make_dataframe(spark, "stock_prices", [make_tick(2)])
        )
    assert values(publisher.messages("stock_prices"), "offset_no") == [0, 1, 2]


def test_publisher_counts_schema_violations_once(spark, folder):
    required_fields = {"place": "", "unit": ""}
    rows = [
        reading(**required_fields),
        reading(),
        reading(**required_fields, metadata={"firmware_version": None}),
    ]
    publisher = Publisher(folder, REGISTRY)
    for _ in range(2):
        publisher.publish(
            "sensor_readings", make_dataframe(spark, "sensor_readings", rows)
        )
    counts = publisher.counts("sensor_readings")
    assert values(counts, *counts.columns) == [("avro", "sensor_readings", 1, 0, 2)]


def test_loads_are_idempotent_and_preserve_payloads(spark, odd_dir, folder):
    messages = read_table(spark, odd_dir, "topic_messages")
    for batch_df in (messages.filter("offset_no % 2 = 0"), messages, messages):
        quarantine = load_quarantine(batch_df, REGISTRY, folder)
        readings = load_decoded(batch_df, REGISTRY, "sensor_readings", folder)

    reference = expected_decoded_messages(odd_dir)
    undecodable = [
        (m["offset_no"], m["payload"])
        for m, record in reference
        if isinstance(record, str)
    ]
    metadata = [
        (m["offset_no"], record["metadata"])
        for m, record in reference
        if "metadata" in record
    ]
    assert values(quarantine.read(), "offset_no", "payload") == sorted(undecodable)
    assert values(readings.read(), "offset_no", "metadata") == sorted(metadata)


def test_orphaned_files_from_killed_load_are_not_committed(
    spark, odd_dir, folder, tmp_path
):
    messages = read_table(spark, odd_dir, "topic_messages")
    baseline = load_quarantine(messages, REGISTRY, folder / "finished")
    # Simulate orphaned files where Hadoop stages a finished task's output until its job commits.
    staging_dir = (
        tmp_path / "killed" / "quarantine" / "_temporary" / "0" / "task_1_0000_m_000000"
    )
    shutil.copytree(baseline.entries.folder.path, staging_dir)
    assert_same_rows(
        load_quarantine(messages, REGISTRY, folder / "killed").read(), baseline.read()
    )


def test_archive_supports_arbitrary_topic_names(spark, tmp_path):
    topics = ["t" * 300, "", "a/b=c", "_hidden", "é", "123", "line\n"]
    envelope = {"partition_no": 0, "offset_no": 0, "received_ms": START_MS}
    write_table(
        tmp_path, "topic_messages", [{"topic": topic, **envelope} for topic in topics]
    )
    assert values(queries.topic_archive(spark, str(tmp_path)), "topic") == sorted(
        topics
    )


def test_unsupported_schema_version_quarantines_only_its_messages(
    spark, odd_dir, folder
):
    def with_unsupported_types(version: dict) -> SchemaVersion:
        text = version["schema_text"].replace("int64 market_cap", "uint64 market_cap")
        return SchemaVersion(
            **{**version, "schema_text": text.replace('"map"', '"array"')}
        )

    messages = read_table(spark, odd_dir, "topic_messages")
    quarantine = load_messages(
        messages, SchemaRegistry(map(with_unsupported_types, VERSIONS)), folder
    )
    unsupported = quarantine.read().filter("reason = 'UNSUPPORTED_SCHEMA'")
    tags = {TICK_V2["schema_tag"], READING_V2["schema_tag"]}
    assert set(values(unsupported, "schema_tag")) == tags
    assert all(not decoded_table(folder, stream).read().isEmpty() for stream in STREAMS)


def test_quarantine_replay(spark, tables):
    versions = read_parquet_rows(tables, "schema_versions")
    first_versions = [version for version in versions if version["version_no"] == 1]
    expected = []
    for message, record in expected_decoded_messages(tables):
        if isinstance(first_reason := plain_wire.decode(message, first_versions), str):
            recovered = isinstance(record, dict)
            expected.append(
                {
                    **{name: message[name] for name in POSITION_COLUMNS},
                    "first_reason": first_reason,
                    "final_reason": None if recovered else record,
                    "version_no": 2 if recovered else None,
                    "entity": (
                        record[ENTITY_KEYS[message["topic"]]] if recovered else None
                    ),
                    "event_ms": record["event_ms"] if recovered else None,
                }
            )
    assert_same_rows(queries.quarantine_replay(spark, tables), expected)


def test_quarantine_replay_is_crash_safe_and_idempotent(spark, odd_dir, folder):
    messages = read_table(spark, odd_dir, "topic_messages")
    quarantine = load_messages(messages, SchemaRegistry([]), folder)
    with patch.object(VersionedTable, "upsert", side_effect=OSError("made-up crash")):
        with pytest.raises(OSError):
            quarantine.replay(REGISTRY)
    for registry in (SchemaRegistry(REGISTRY.versions[:2]), REGISTRY, REGISTRY):
        quarantine.replay(registry)

    baseline = load_messages(messages, REGISTRY, folder / "at once")
    assert_same_rows(quarantine.read(), baseline.read())
    for stream in STREAMS:
        assert_same_rows(
            *(
                decoded_table(root, stream).read()
                for root in (folder, folder / "at once")
            )
        )


def test_sensor_topic_migration(spark, tables):
    def encode_delimited(field_number: int, content: bytes) -> bytes:
        return (
            plain_wire.encode_varint(field_number << 3 | 2)
            + plain_wire.encode_varint(len(content))
            + content
        )

    flat_schema = SENSOR_PROTO.replace("map<string, string> metadata = 8;", "")
    version = {**TICK_V2, "schema_text": flat_schema}
    expected = []
    for message, record in expected_decoded_messages(tables):
        if message["topic"] == "sensor_readings" and isinstance(record, dict):
            entries = sorted(record.pop("metadata").items())
            body = plain_wire.encode(version, list(record.values()))[6:] + b"".join(
                encode_delimited(
                    8,
                    encode_delimited(1, key.encode())
                    + encode_delimited(2, text.encode()),
                )
                for key, text in entries
            )
            expected.append(
                {
                    **{name: message[name] for name in ENVELOPE_COLUMNS[:3]},
                    **{
                        name: record[name]
                        for name in ("sensor_id", "event_ms", "battery_level")
                    },
                    "body_hex": body.hex(),
                    "metadata_pairs": [f"{key}={text}" for key, text in entries],
                }
            )
    assert_same_rows(queries.sensor_topic_migration(spark, tables), expected)


def test_incomplete_records_in_nullable_avro(spark, tables):
    def encode_nullable(value) -> bytes:
        match value:
            case None:
                return b"\x00"
            case str():
                return (
                    b"\x02"
                    + plain_wire.encode_zigzag(len(value.encode()))
                    + value.encode()
                )
            case int():
                return b"\x02" + plain_wire.encode_zigzag(value)
            case float():
                return b"\x02" + struct.pack(
                    "<d", math.nan if math.isnan(value) else value
                )
            case dict():
                return b"\x02" + b"".join(map(encode_nullable, value.values()))
        entries = b"".join(
            encode_nullable(key)[1:] + encode_nullable(text) for key, text in value
        )
        return (
            b"\x02"
            + (plain_wire.encode_zigzag(len(value)) + entries if value else b"")
            + b"\x00"
        )

    expected = []
    for version in (READING_V2, REPORT_V1):
        field_names = [
            field["name"] for field in json.loads(version["schema_text"])["fields"]
        ]
        for row in read_parquet_rows(tables, version["topic"]):
            fields = dict(
                zip(field_names, map(row.get, PAYLOAD_SCHEMAS[version["topic"]].names))
            )
            nested_fields = {
                f"location.{name}": value
                for name, value in (row.get("geo") or {}).items()
            }
            expected.append(
                {
                    "topic": version["topic"],
                    "record_id": row["record_id"],
                    "body_hex": encode_nullable(fields)[1:].hex(),
                    "event_ms": row["event_ms"],
                    "null_fields": [
                        name
                        for name, value in (fields | nested_fields).items()
                        if value is None
                    ],
                }
            )
    assert_same_rows(queries.avro_nullable_records(spark, tables), expected)


def test_conversion_is_idempotent_and_validated_against_source(spark, folder):
    row = reading()
    topic = NullableAvroTopic(folder, "sensor_readings")
    for _ in range(2):
        topic.write(make_dataframe(spark, "sensor_readings", [row]), REGISTRY)
    assert topic.read().count() == 1
    with pytest.raises(ValueError, match="1 records are missing or differ"):
        topic.write(
            make_dataframe(spark, "sensor_readings", [{**row, "metadata": {}}]),
            REGISTRY,
        )


def test_lag_is_attributed_to_sender_or_delivery(spark, tables):
    send_times = defaultdict(list)
    for log_entry in read_parquet_rows(tables, "publish_log"):
        if log_entry["outcome"] == "ACKED":
            send_times[tuple(map(log_entry.get, POSITION_COLUMNS))].append(
                log_entry["sent_ms"]
            )
    lag_thresholds = {
        "user_events": 500,
        "sensor_readings": 2_000,
        "weather_reports": 5_000,
    }
    expected = []
    for message, record in expected_decoded_messages(tables):
        if isinstance(record, str) or message["topic"] not in lag_thresholds:
            continue
        finding_thresholds = {"HIGH_LAG": lag_thresholds[message["topic"]]}
        if (
            record.get("sensor_id")
            and record["event_ms"] > 0
            and record["battery_level"] >= 20
        ):
            finding_thresholds["OFFLINE"] = 300_000
        lag = message["received_ms"] - record["event_ms"]
        sent_ms = min(
            send_times[tuple(map(message.get, POSITION_COLUMNS))], default=None
        )
        for finding, threshold in finding_thresholds.items():
            cause = sent_ms and (
                "SENDER" if sent_ms - record["event_ms"] > threshold else "DELIVERY"
            )
            if lag > threshold:
                expected.append(
                    {
                        **{name: message[name] for name in POSITION_COLUMNS},
                        "finding": finding,
                        "entity": record[ENTITY_KEYS[message["topic"]]],
                        "lag_ms": lag,
                        "sent_ms": sent_ms,
                        "delivery_ms": sent_ms and message["received_ms"] - sent_ms,
                        "cause": cause or "UNKNOWN",
                    }
                )
    assert_same_rows(queries.consumer_lag_attribution(spark, tables), expected)


def test_producer_service(spark, odd_dir):
    counts = defaultdict(
        lambda: Counter(published=0, failures=0, errors=0, payload_bytes=0)
    )
    for stream in STREAMS:
        for row, message in zip(
            read_parquet_rows(odd_dir, stream),
            expected_published_messages(odd_dir, stream),
        ):
            size = len(message["payload_hex"] or "") // 2
            hourly_counts = counts[stream, row["received_ms"] // HOUR * HOUR]
            hourly_counts.update(
                {
                    "sends": 1,
                    "published" if size else "errors": 1,
                    "payload_bytes": size,
                }
            )
    expected = [
        {
            "topic": topic,
            "window_start_ms": hour,
            "wire_format": WIRE_FORMATS[topic],
            **hourly_counts,
        }
        for (topic, hour), hourly_counts in counts.items()
    ]
    assert_same_rows(producer_service(spark, odd_dir), expected)


@pytest.mark.parametrize(("failing_writes", "published"), [(3, 1), (4, 0)])
def test_oversized_and_failed_sends_are_counted_once(
    spark, folder, failing_writes, published
):
    tick_at_limit = make_tick(symbol="é")
    max_bytes = len(plain_wire.encode(TICK_V2, ["é", 100.0, 10, START_MS])) + len(
        "é".encode()
    )
    publisher = Publisher(folder, REGISTRY, max_message_bytes=max_bytes)
    for _ in range(2):
        brokers = Mock()
        brokers.send.side_effect = [OSError("made-up outage")] * failing_writes + [None]
        ticks = make_dataframe(
            spark,
            "stock_prices",
            [tick_at_limit, make_tick(symbol="é", volume=128, record_id=0)],
        )
        publisher.send("stock_prices", ticks, brokers, batch_id=0)
        assert brokers.send.call_count == 4
    counts = publisher.hourly_counts("stock_prices")
    assert values(counts, "wire_format", "sends", "published", "failures") == [
        ("protobuf", 2, published, 2 - published)
    ]
    reasons = values(publisher.errors("stock_prices"), "record_key", "reason")
    assert reasons == [("é", "TOO_LARGE"), ("é", "WRITE_FAILED")][: 2 - published]
