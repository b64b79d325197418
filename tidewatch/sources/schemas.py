"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STOCK_PRICES = "stock_prices"
USER_EVENTS = "user_events"
SENSOR_READINGS = "sensor_readings"
WEATHER_REPORTS = "weather_reports"
TOPIC_MESSAGES = "topic_messages"
SCHEMA_VERSIONS = "schema_versions"
PUBLISH_LOG = "publish_log"
METRIC_SAMPLES = "metric_samples"
SERVICE_ROSTER = "service_roster"

STREAMS = (STOCK_PRICES, USER_EVENTS, SENSOR_READINGS, WEATHER_REPORTS)

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Message payload schema for each stream, as sent by the producer.
PAYLOAD_SCHEMAS = {
    STOCK_PRICES: _struct_type(
        symbol=_TEXT,
        price=_DOUBLE,
        volume=_LONG,
        event_ms=_LONG,
        exchange_code=_TEXT,
        bid=_DOUBLE,
        ask=_DOUBLE,
        market_cap=_LONG,
    ),
    USER_EVENTS: _struct_type(
        event_id=_TEXT,
        user_id=_TEXT,
        event_type=_TEXT,
        event_ms=_LONG,
        session_id=_TEXT,
        page=_TEXT,
        user_agent=_TEXT,
        ip_address=_TEXT,
        country=_TEXT,
        device=_TEXT,
    ),
    SENSOR_READINGS: _struct_type(
        sensor_id=_TEXT,
        sensor_type=_TEXT,
        place=_TEXT,
        reading=_DOUBLE,
        unit=_TEXT,
        event_ms=_LONG,
        battery_level=_INT,
        metadata=MapType(_TEXT, _TEXT),
    ),
    WEATHER_REPORTS: _struct_type(
        station_id=_TEXT,
        temperature=_DOUBLE,
        humidity=_DOUBLE,
        pressure=_DOUBLE,
        wind_speed=_DOUBLE,
        wind_direction=_INT,
        event_ms=_LONG,
        geo=_struct_type(latitude=_DOUBLE, longitude=_DOUBLE),
    ),
}

# The column that identifies the entity a record belongs to.
ENTITY_KEYS = {
    STOCK_PRICES: "symbol",
    USER_EVENTS: "user_id",
    SENSOR_READINGS: "sensor_id",
    WEATHER_REPORTS: "station_id",
}

# The column used as the message key. Sensors and stations are keyed by site.
MESSAGE_KEYS = {
    STOCK_PRICES: "symbol",
    USER_EVENTS: "user_id",
    SENSOR_READINGS: "record_key",
    WEATHER_REPORTS: "record_key",
}

WIRE_FORMATS = {
    STOCK_PRICES: "protobuf",
    USER_EVENTS: "protobuf",
    SENSOR_READINGS: "avro",
    WEATHER_REPORTS: "avro",
}


def _decoded_schema(stream: str) -> StructType:
    key_field = {"record_key": _TEXT} if MESSAGE_KEYS[stream] == "record_key" else {}
    return StructType(
        [
            *_struct_type(record_id=_LONG, received_ms=_LONG, **key_field),
            *PAYLOAD_SCHEMAS[stream],
        ]
    )


TABLE_SCHEMAS = {
    **{stream: _decoded_schema(stream) for stream in STREAMS},
    TOPIC_MESSAGES: _struct_type(
        offset_no=_LONG,
        topic=_TEXT,
        partition_no=_LONG,
        received_ms=_LONG,
        record_key=_TEXT,
        payload=BinaryType(),
    ),
    SCHEMA_VERSIONS: _struct_type(
        schema_tag=_TEXT,
        topic=_TEXT,
        version_no=_INT,
        wire_format=_TEXT,
        schema_text=_TEXT,
    ),
    PUBLISH_LOG: _struct_type(
        send_id=_LONG,
        sent_ms=_LONG,
        topic=_TEXT,
        wire_format=_TEXT,
        record_key=_TEXT,
        outcome=_TEXT,
        partition_no=_LONG,
        offset_no=_LONG,
        duration_ms=_LONG,
        error_text=_TEXT,
    ),
    METRIC_SAMPLES: _struct_type(
        instance_id=_TEXT, metric=_TEXT, scraped_ms=_LONG, counter_value=_LONG
    ),
    SERVICE_ROSTER: _struct_type(
        period_id=_LONG, instance_id=_TEXT, from_ms=_LONG, until_ms=_LONG
    ),
}

# The columns that uniquely identify a raw message.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")


def arrival_column(table: str) -> str:
    """Return the name of the arrival time column for a table that is read as a stream."""
    return "scraped_ms" if table == METRIC_SAMPLES else "received_ms"
