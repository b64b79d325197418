"""Small synthetic input tables with deliberately dirty data.

Each table is skewed, with a third of its rows on one hot key. Timestamps tie, fall on window
boundaries, use the wrong unit or lie far in the future. Record IDs do not follow arrival order,
and any field may be null.
"""

import json
import math
from collections.abc import Iterator
from pathlib import Path
from random import Random

from tests.support import plain_wire
from tests.support.rows import DAY, HOUR, MINUTE, SECOND, START_MS, write_table
from tidewatch.sources.schemas import PAYLOAD_SCHEMAS, WIRE_FORMATS

_TICK_FIELDS = (
    "string symbol = 1; double price = 2; int64 volume = 3; int64 timestamp = 4; "
    "string exchange = 5; double bid = 6; double ask = 7;"
)
_EVENT_FIELDS = (
    "string event_id = 1; string user_id = 2; string event_type = 3; int64 timestamp = 4; "
    "string session_id = 5; string page = 6; string user_agent = 7; string ip_address = 8; "
    "string country = 9; string device = 10;"
)
_READING_FIELDS = {
    "sensorId": "string",
    "sensorType": "string",
    "location": "string",
    "value": "double",
    "unit": "string",
    "timestamp": "long",
    "batteryLevel": "int",
}
_NON_FINITE_VALUES = (math.nan, math.inf, -math.inf, None)


def _make_avro_schema(**fields) -> dict:
    avro_fields = [
        {"name": name, "type": field_type} for name, field_type in fields.items()
    ]
    return {"type": "record", "name": f"Of{len(fields)}", "fields": avro_fields}


def _make_schema_version(
    tag: str, topic: str, version_no: int, schema: str | dict
) -> dict:
    is_avro = isinstance(schema, dict)
    schema_text = (
        json.dumps(schema)
        if is_avro
        else f'syntax = "proto3"; message Body {{ {schema} }}'
    )
    return {
        "schema_tag": tag,
        "topic": topic,
        "version_no": version_no,
        "wire_format": WIRE_FORMATS[topic],
        "schema_text": schema_text,
    }


TICK_V1 = _make_schema_version("000000a1", "stock_prices", 1, _TICK_FIELDS)
TICK_V2 = _make_schema_version(
    "00000002", "stock_prices", 2, _TICK_FIELDS + " int64 market_cap = 8;"
)
EVENT_V1 = _make_schema_version("0000ff03", "user_events", 1, _EVENT_FIELDS)
READING_V1 = _make_schema_version(
    "00000004", "sensor_readings", 1, _make_avro_schema(**_READING_FIELDS)
)
READING_V2 = _make_schema_version(
    "80000005",
    "sensor_readings",
    2,
    _make_avro_schema(**_READING_FIELDS, metadata={"type": "map", "values": "string"}),
)
REPORT_V1 = _make_schema_version(
    "00000006",
    "weather_reports",
    1,
    _make_avro_schema(
        stationId="string",
        temperature="double",
        humidity="double",
        pressure="double",
        windSpeed="double",
        windDirection="int",
        timestamp="long",
        location=_make_avro_schema(latitude="double", longitude="double"),
    ),
)
VERSIONS = [TICK_V2, TICK_V1, EVENT_V1, READING_V1, READING_V2, REPORT_V1]


class _RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases, share: float = 0.06):
        return self.choice(edge_cases) if self.random() < share else default

    def key(self, *keys: str) -> str | None:
        """Return a skewed random key, choosing the first for about a third of the rows."""
        key = keys[0] if self.random() < 0.3 else self.choice(keys)
        return self.mostly(key, None, "", key.swapcase(), key + " ", "\U0001d4b3", "Ａ")

    def records(self, count: int, make_payload) -> list[dict]:
        """Generate records in several bursts over three days, including one spanning midnight."""
        rows = []
        for _ in range(count):
            burst_offset_ms, burst_minutes = self.choice(
                [
                    (0, 4),
                    (DAY - 5 * MINUTE, 10),
                    (DAY + HOUR, 200),
                    (2 * DAY, 90),
                    (3 * DAY, 30),
                ]
            )
            sent_ms = (
                START_MS
                + burst_offset_ms
                + self.randrange(0, burst_minutes * MINUTE, 10 * SECOND)
            )
            sent_ms += self.mostly(0, 1, -1, share=0.2)
            lag = self.mostly(
                self.choice([0, 500, 501, 2_000, 5_001]),
                *(-3 * MINUTE, 5 * MINUTE, 5 * MINUTE + 1, 9 * HOUR, DAY, DAY + 1),
                share=0.25 if burst_offset_ms < 3 * DAY else 0,
            )
            invalid_timestamps = (
                None,
                0,
                -5,
                sent_ms // 1000,
                sent_ms + 2 * DAY,
                sent_ms * 1_000_000,
            )
            row = {
                "event_ms": self.mostly(sent_ms, *invalid_timestamps, share=0.04),
                **make_payload(sent_ms),
            }
            rows.append(
                {"received_ms": sent_ms + lag, **self.mostly(row, {}, share=0.01)}
            )
            if self.random() < 0.05:
                rows.append(
                    {
                        **rows[-1],
                        "received_ms": sent_ms + lag + self.choice([0, MINUTE]),
                    }
                )
        ids = self.sample(range(-50, 10 * len(rows)), len(rows))
        return [{"record_id": record_id, **row} for record_id, row in zip(ids, rows)]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = _RandomDataGenerator(seed)
    streams = {
        "stock_prices": rng.records(900, lambda sent_ms: _random_tick(rng, sent_ms)),
        "user_events": rng.records(900, lambda sent_ms: _random_event(rng, sent_ms)),
        "sensor_readings": rng.records(
            900, lambda sent_ms: _random_reading(rng, sent_ms)
        ),
        "weather_reports": rng.records(500, lambda sent_ms: _random_report(rng)),
    }
    messages = list(_generate_messages(rng, streams))
    tables = {
        **streams,
        "schema_versions": VERSIONS,
        "topic_messages": messages,
        "publish_log": list(_generate_send_log(rng, messages)),
        "metric_samples": list(_generate_metric_samples(rng)),
        "service_roster": list(_generate_roster(rng)),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))


def _random_tick(rng: _RandomDataGenerator, sent_ms: int) -> dict:
    price = round(rng.uniform(99, 101), 2)
    symbol = rng.key("ZQIXV", "AAPL", "META", "NVDA", "BBB", "CCC")
    return {
        # Keep watched symbols' event times in range, since their SQL generates a row per minute.
        **({"event_ms": sent_ms} if symbol in ("AAPL", "META", "NVDA") else {}),
        "symbol": symbol,
        "price": rng.mostly(
            price, price * 10, 100.0, 0.0, -0.0, -1.0, *_NON_FINITE_VALUES, share=0.1
        ),
        "volume": rng.mostly(
            rng.randrange(4), 9, 100_000, 100_001, 2**40, -1, None, share=0.2
        ),
        "exchange_code": rng.mostly("X", "Y", "", None, share=0.3),
        "bid": rng.mostly(price - 0.5, 0.0, price + 1, *_NON_FINITE_VALUES, share=0.2),
        "ask": rng.mostly(price + 0.5, 0.0, *_NON_FINITE_VALUES, share=0.2),
        "market_cap": rng.mostly(2**62, 0, -(2**63), None, share=0.3),
    }


def _random_event(rng: _RandomDataGenerator, sent_ms: int) -> dict:
    common_types = (
        ["PAGE_VIEW"] * 4 + ["SEARCH", "ADD_TO_CART"] * 2 + ["CLICK", "PURCHASE"]
    )
    pages = [
        "/",
        "/a",
        "/b?x=1",
        "/search?q=Nvda+vs+aapl",
        "/search?q=metal",
        "/search?q=nvda",
    ]
    rare_types = ("LOGIN", "SIGNUP", "purchase", "", None)
    event_type = rng.mostly(rng.choice(common_types), *rare_types, share=0.15)
    user_index = rng.randrange(25)
    return {
        **({"event_ms": sent_ms} if event_type == "SEARCH" else {}),
        "event_id": rng.mostly(f"event_{rng.randrange(30)}", "", None),
        "user_id": rng.key("crawler", f"user_{user_index}", f"user_{user_index + 1}"),
        "event_type": event_type,
        "session_id": rng.key(
            "session_busy", *(f"session_{user_index % n}" for n in (3, 25))
        ),
        "page": rng.mostly(rng.choice(pages), None, "", "?q=tſla", "/" + "é" * 3000),
        "user_agent": rng.mostly("browser", None, ""),
        "ip_address": "192.0.2.1",
        "country": rng.mostly("XA", "XB", "*", "", None, share=0.4),
        "device": rng.mostly("mobile", "desktop", "", None, share=0.4),
    }


def _random_reading(rng: _RandomDataGenerator, sent_ms: int) -> dict:
    sensor_type = rng.mostly(
        "temperature", "pressure", "b_c", "c", "", None, share=0.35
    )
    typical_value = 1013.1 if sensor_type == "pressure" else round(rng.gauss(20, 1), 2)
    edge_case_dates = (
        "2025-03-04",
        "2024-02-30",
        "2024-2-3",
        "2024-01-01\n",
        "soon",
        None,
    )
    metadata = {
        "firmware_version": rng.mostly("1.0", "2.0", "", None, share=0.4),
        "calibration_date": rng.mostly("2024-02-29", *edge_case_dates, share=0.4),
    }
    return {
        "record_key": rng.key("site_1", "site_2"),
        "sensor_id": rng.key("sensor_0", "a", "a_b"),
        "sensor_type": sensor_type,
        "place": rng.mostly(
            "roof", 'the "cold"\r\nroom \\ \N{LINE SEPARATOR}\0', "", None
        ),
        "reading": rng.mostly(
            typical_value, -999.0, 50.0, -5.0, 30.0, -0.0, *_NON_FINITE_VALUES
        ),
        "unit": rng.mostly("°C", None),
        "battery_level": rng.mostly(
            90 - (sent_ms - START_MS) // HOUR, 9, 10, 19, 20, -1, 255, None, share=0.1
        ),
        "metadata": rng.mostly(
            metadata, None, {}, {"a=": "1", "a": "z", "": ""}, share=0.2
        ),
    }


def _random_report(rng: _RandomDataGenerator) -> dict:
    coordinates = [(10.0, 179.9), (10.1, -179.95), (10.0, 180.0), (10.2, 179.8)]
    coordinates += [(89.95, 0.0), (90.0, 7.0), (89.9, 170.0), (0.0, 0.0), (0.0, -0.0)]
    invalid_coordinates = [(999.0, 0.0), (None, 1.0), (0.0, math.nan)]
    latitude, longitude = rng.mostly(rng.choice(coordinates), *invalid_coordinates)
    return {
        "record_key": rng.key("site_1", "site_2", "site_3"),
        "station_id": rng.key(*(f"station_{index}" for index in range(14))),
        "temperature": rng.mostly(
            round(rng.gauss(15, 6)), 50.0, 51.0, -20.5, *_NON_FINITE_VALUES
        ),
        "humidity": rng.mostly(
            rng.uniform(0, 100), 100.0, 101.0, -1.0, *_NON_FINITE_VALUES
        ),
        "pressure": rng.mostly(rng.gauss(1013, 0.01), *_NON_FINITE_VALUES),
        "wind_speed": rng.mostly(rng.uniform(0, 20), 50.0, 50.5, *_NON_FINITE_VALUES),
        "wind_direction": rng.choice(
            [0, 22, 23, 180, 337, 338, 360, -1, 2**31 - 1, None]
        ),
        "geo": rng.mostly({"latitude": latitude, "longitude": longitude}, None),
    }


def _generate_messages(
    rng: _RandomDataGenerator, streams: dict[str, list[dict]]
) -> Iterator[dict]:
    offset = 2**32 - 300
    for topic, rows in streams.items():
        for row in rows[:150]:
            version = rng.choice([v for v in VERSIONS if v["topic"] == topic])
            try:
                payload = plain_wire.encode(
                    version, list(map(row.get, PAYLOAD_SCHEMAS[topic].names))
                )
            except ValueError:
                continue
            byte_index = rng.randrange(len(payload))
            corrupted_payloads = (
                *(
                    None,
                    b"",
                    payload[:5],
                    payload[:byte_index],
                    payload[1:],
                    payload + b"\x78\x01",
                ),
                payload[:byte_index] + b"\xff" + payload[byte_index + 1 :],
                payload[:6] + rng.randbytes(12),
                b"\0\1\2\3\4" + payload[5:],
            )
            offset += rng.mostly(1, 2, 70_000)
            message = {
                "topic": rng.mostly(topic, "user_events", "", "a/b=c", share=0.03),
                "partition_no": rng.mostly(0, 1),
                "offset_no": offset,
                "received_ms": row["received_ms"],
                "record_key": rng.mostly("key", "", None),
                "payload": rng.mostly(payload, *corrupted_payloads, share=0.3),
            }
            yield from [message] * rng.mostly(1, 2, 3)


def _generate_send_log(
    rng: _RandomDataGenerator, messages: list[dict]
) -> Iterator[dict]:
    for send_id, message in enumerate(rng.sample(messages, len(messages) * 9 // 10)):
        log_entry = {
            "send_id": send_id,
            "sent_ms": message["received_ms"] - rng.randrange(3),
            "topic": message["topic"],
            "wire_format": WIRE_FORMATS.get(message["topic"], "json"),
            "outcome": rng.mostly("ACKED", "FAILED", "ERROR", "acked", None, share=0.2),
            "partition_no": rng.mostly(message["partition_no"], None, 7),
            "offset_no": rng.mostly(message["offset_no"], None),
            "duration_ms": rng.mostly(rng.randrange(50), -1, None),
        }
        yield from [log_entry] * rng.mostly(1, 2)


def _generate_metric_samples(rng: _RandomDataGenerator) -> Iterator[dict]:
    rates = {
        "producer_sent_total": 2000,
        "producer_failed_total": 0.4,
        "consumer_failed_total": 1,
    }
    for instance_id in ("a", "A", ""):
        for metric, rate in rates.items():
            scraped_ms = START_MS + 40 * MINUTE
            value = 0.0
            load_factor = 0.5
            for _ in range(400):
                scraped_ms += rng.mostly(
                    10 * SECOND, 1, 9_999, 4 * MINUTE, HOUR, share=0.02
                )
                load_factor = rng.mostly(load_factor, 0, 0.5, 1, share=0.03)
                value = rng.mostly(value + rate * load_factor, 3, share=0.01)
                sample = {
                    "instance_id": instance_id,
                    "metric": metric,
                    "scraped_ms": scraped_ms,
                    "counter_value": rng.mostly(int(value), None, -1, share=0.03),
                }
                yield from [sample] * rng.mostly(1, 2)


def _generate_roster(rng: _RandomDataGenerator) -> Iterator[dict]:
    for period_id in range(30):
        from_ms = START_MS + rng.randrange(30) * 10 * MINUTE
        yield {
            "period_id": period_id,
            "instance_id": rng.choice(["a", "A", "a ", "", None]),
            "from_ms": rng.mostly(from_ms, None, -(2**63), share=0.1),
            "until_ms": rng.mostly(
                from_ms + rng.randrange(-1, 5) * 10 * MINUTE, None, share=0.1
            ),
        }
