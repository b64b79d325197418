"""Tests for the services and CLI, using file sources and a fake Kafka connector."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import plain_wire
from tests.support.fake_connector import FakeConnector
from tests.support.odd_tables import READING_V2, TICK_V1, TICK_V2, VERSIONS
from tests.support.rows import (
    START_MS,
    reading,
    make_tick,
    values,
    write_table,
)
from tidewatch.loads.publishing import Publisher
from tidewatch.service import Service, ServiceConfig
from tidewatch.sources.kafka import KafkaCluster
from tidewatch.sources.schemas import STREAMS
from tidewatch.streaming import messages

TOPICS = {"stock_prices": "ticks-v2"}


@pytest.fixture
def registry_url(monkeypatch) -> str:
    """Mock the schema registry in-process and return its URL."""
    responses = {}
    for version in VERSIONS:
        topic = TOPICS.get(version["topic"], version["topic"])
        url = f"http://registry.example/subjects/{topic}-value/versions"
        responses.setdefault(url, []).append(version["version_no"])
        entry = {"id": int(version["schema_tag"], 16), "schema": version["schema_text"]}
        schema_type = (
            {"schemaType": "PROTOBUF"} if version["wire_format"] == "protobuf" else {}
        )
        responses[f"{url}/{version['version_no']}"] = {**entry, **schema_type}
    monkeypatch.setattr("tidewatch.sources.registry._fetch_json", responses.__getitem__)
    return "http://registry.example/"


@pytest.fixture
def brokers(spark, tmp_path) -> KafkaCluster:
    """A fake Kafka cluster with two ticks of different schema versions and a corrupt message."""
    payloads = [
        plain_wire.encode(TICK_V1, ["AAPL", 10.0, 5, START_MS]),
        b"damaged on purpose",
        plain_wire.encode(
            TICK_V2, ["AAPL", 20.0, 200_000, START_MS + 1, "X", 0.0, 0.0, 7]
        ),
    ]
    arrival_time = datetime.fromtimestamp(START_MS / 1000 + 1, UTC)
    topic_partition = {"topic": "ticks-v2", "partition": 3}
    time_fields = {"timestamp": arrival_time, "timestampType": 1}
    rows = [
        {
            "key": b"AAPL",
            "value": payload,
            **topic_partition,
            "offset": offset,
            **time_fields,
        }
        for offset, payload in enumerate(payloads)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "records.parquet")
    spark.dataSource.register(FakeConnector)
    return KafkaCluster(str(tmp_path), connector=FakeConnector.name())


def read_connector_logs(brokers: KafkaCluster, prefix: str) -> list:
    return [
        json.loads(file.read_text())
        for file in Path(brokers.servers).glob(f"{prefix}-*.json")
    ]


def sent(brokers: KafkaCluster) -> list[tuple[str, str, bytes]]:
    rows = (
        row for task_rows in read_connector_logs(brokers, "sent") for row in task_rows
    )
    return [(topic, key, bytes.fromhex(value)) for topic, key, value in rows]


def make_service_config(root: Path, **settings) -> ServiceConfig:
    return ServiceConfig(
        str(root / "output"), str(root / "state"), str(root), **settings
    )


def test_jobs_read_from_and_write_to_kafka(spark, tmp_path, brokers, registry_url):
    config = make_service_config(
        tmp_path,
        brokers=brokers,
        registry_url=registry_url,
        topics=TOPICS,
        publish_to_brokers=True,
        feed_topics={"market-overview-feed": "overview"},
    )
    service = Service(spark, config)
    service.run("market-overview", "checks")

    ((topic, key, value),) = sent(brokers)
    assert (topic, key, json.loads(value)["totalVolume"]) == (
        "overview",
        str(START_MS),
        200_005,
    )
    outcomes_df = messages.summarize_outcomes(service.deployment.output)
    assert values(outcomes_df, *outcomes_df.columns) == [("ticks-v2", 3, 1, 0, 2, 1)]
    consumer_options = {
        (o["groupidprefix"], o["startingoffsets"])
        for o in read_connector_logs(brokers, "StreamReader")
    }
    assert consumer_options == {("tidewatch", "earliest")}
    counts_df = messages.landing_counts(service.deployment.output)
    assert values(counts_df, "topic", "messages", "undecodable") == [("ticks-v2", 3, 1)]
    (producer_options,) = read_connector_logs(brokers, "Writer")
    assert (
        producer_options["kafka.acks"],
        producer_options["kafka.enable.idempotence"],
    ) == ("all", "true")


def test_reads_topics_in_batch(spark, brokers):
    messages_df = brokers.read(spark, ["ticks-v2"])
    assert values(
        messages_df, "partition_no", "offset_no", "received_ms", "record_key"
    ) == [(3, offset, START_MS + 1_000, "AAPL") for offset in range(3)]


def test_publishes_records_to_kafka(spark, tmp_path, brokers, registry_url):
    records = {"stock_prices": [make_tick()], "sensor_readings": [reading(unit=None)]}
    for stream in STREAMS:
        write_table(tmp_path, stream, records.get(stream, []))
    settings = {
        "brokers": brokers,
        "registry_url": registry_url,
        "publish_to_brokers": True,
    }
    service = Service(spark, make_service_config(tmp_path, topics=TOPICS, **settings))
    service.run("publish")

    payload = plain_wire.encode(TICK_V2, ["AAPL", 100.0, 10, START_MS])
    assert sent(brokers) == [("ticks-v2", "AAPL", payload)]
    errors_df = Publisher(service.deployment.output, service.registry).errors(
        "sensor_readings"
    )
    assert values(errors_df, "record_key") == ["site_1"]


def test_record_consumed_long_after_producer_timestamp_has_high_lag(
    spark, tmp_path, brokers, registry_url
):
    payload = plain_wire.encode(
        READING_V2, ["s", "light", "", 1.0, "", START_MS, 80, []]
    )
    position = {"topic": "sensor_readings", "partition": 0, "offset": 0}
    time_fields = {
        "timestamp": datetime.fromtimestamp(START_MS / 1000, UTC),
        "timestampType": 0,
    }
    rows = [{"key": b"site", "value": payload, **position, **time_fields}]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "records.parquet")
    config = make_service_config(
        tmp_path, brokers=brokers, registry_url=registry_url, topics=TOPICS
    )
    service = Service(spark, config)
    service.run("checks")
    findings_df = messages.finding_table(service.deployment.output).read()
    assert values(findings_df, "finding") == ["HIGH_LAG"]


def test_loads_example_config():
    config = ServiceConfig.load(Path(__file__).parents[1] / "conf" / "service.toml")
    assert config.brokers.servers and config.rules.surge_factor == 3


def test_rejects_missing_input_and_unknown_jobs(spark):
    with pytest.raises(ValueError, match="input_dir"):
        ServiceConfig("output", "state")
    with pytest.raises(ValueError, match="unknown jobs"):
        Service(spark, ServiceConfig("output", "state", "input")).run("anlytics")
