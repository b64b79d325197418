"""Publish records as messages, and decode, archive and audit the stored messages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, when

from tidewatch.functions.values import format_map_entries
from tidewatch.loads.conversions import NullableAvroTopic, SensorMigration
from tidewatch.loads.messages import (
    decoded_table,
    load_decoded,
    load_messages,
    load_quarantine,
)
from tidewatch.loads.publishing import Publisher
from tidewatch.operators import delivery
from tidewatch.operators.messages import decode_stream
from tidewatch.session import run_concurrently
from tidewatch.sources.registry import SchemaRegistry, load_registry
from tidewatch.sources.schemas import (
    POSITION_COLUMNS,
    PUBLISH_LOG,
    SENSOR_READINGS,
    STOCK_PRICES,
    STREAMS,
    ENTITY_KEYS,
    TOPIC_MESSAGES,
    USER_EVENTS,
    WEATHER_REPORTS,
)
from tidewatch.sources.tables import read_table
from tidewatch.storage import work_folder
from tidewatch.streaming import messages as live
from tidewatch.streaming.replay import catch_up


def publish_protobuf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ticks and user events as keyed, schema-tagged Protobuf messages."""
    return _publish_streams(spark, data_dir, STOCK_PRICES, USER_EVENTS).drop("outcome")


def publish_avro_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sensor readings and weather reports that match their schema as Avro messages."""
    return _publish_streams(spark, data_dir, SENSOR_READINGS, WEATHER_REPORTS)


def decode_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw stock messages of every schema version into a typed table."""
    return _load_decoded_stream(spark, data_dir, STOCK_PRICES)


def decode_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw user-event messages into a typed table."""
    return _load_decoded_stream(spark, data_dir, USER_EVENTS)


def decode_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw sensor messages of every schema version into a typed table."""
    readings = _load_decoded_stream(spark, data_dir, SENSOR_READINGS)
    return readings.withColumn("metadata_pairs", format_map_entries("metadata")).drop(
        "metadata"
    )


def decode_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw weather messages into a typed table."""
    return (
        _load_decoded_stream(spark, data_dir, WEATHER_REPORTS)
        .select("*", "geo.*")
        .drop("geo")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that cannot be decoded and return them with the failure reason."""
    messages = read_table(spark, data_dir, TOPIC_MESSAGES)
    output = work_folder(spark, "quarantine")
    quarantine = load_quarantine(messages, load_registry(spark, data_dir), output)
    return quarantine.read().drop("payload")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages quarantined under v1 schemas with the full registry and return outcomes."""
    registry = load_registry(spark, data_dir)
    output = work_folder(spark, "replayed")
    v1_registry = SchemaRegistry(
        version for version in registry.versions if version.version_no == 1
    )
    quarantine = load_messages(
        read_table(spark, data_dir, TOPIC_MESSAGES), v1_registry, output
    )
    quarantine.replay(registry)

    def read_decoded_records(stream: str) -> DataFrame:
        entity = col(ENTITY_KEYS[stream]).alias("entity")
        return (
            decoded_table(output, stream)
            .read()
            .select(*POSITION_COLUMNS, entity, "event_ms")
        )

    tag = when(isnull("final_reason"), col("schema_tag"))
    version_exprs = (
        when(tag == version.schema_tag, version.version_no)
        for version in registry.versions
    )
    decoded_df = reduce(DataFrame.unionByName, map(read_decoded_records, STREAMS))
    return (
        quarantine.history()
        .join(decoded_df, list(POSITION_COLUMNS), "left")
        .select(
            *POSITION_COLUMNS,
            col("reason").alias("first_reason"),
            "final_reason",
            coalesce(*version_exprs, lit(None).cast("int")).alias("version_no"),
            "entity",
            "event_ms",
        )
    )


def sensor_topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw sensor messages from Avro to Protobuf and read them back."""
    migration = SensorMigration(work_folder(spark, "migrated"))
    migration.migrate(
        read_table(spark, data_dir, TOPIC_MESSAGES), load_registry(spark, data_dir)
    )
    return migration.read().select(
        "partition_no",
        "offset_no",
        "record_key",
        lower(F.hex("body")).alias("body_hex"),
        "record.sensor_id",
        col("record.timestamp").alias("event_ms"),
        "record.battery_level",
        format_map_entries("record.metadata").alias("metadata_pairs"),
    )


def avro_nullable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all readings and weather reports, even incomplete ones, as nullable-field Avro."""
    registry = load_registry(spark, data_dir)
    output = work_folder(spark, "nullable")
    topics = {
        name: NullableAvroTopic(output, name)
        for name in (SENSOR_READINGS, WEATHER_REPORTS)
    }

    def write_topic(stream: str) -> None:
        topics[stream].write(read_table(spark, data_dir, stream), registry)

    def read_topic(topic: NullableAvroTopic) -> DataFrame:
        return topic.read().select(
            "topic",
            "record_id",
            lower(F.hex("body")).alias("body_hex"),
            col("record.timestamp").alias("event_ms"),
            "null_fields",
        )

    run_concurrently(spark, *(partial(write_topic, stream) for stream in topics))
    return reduce(DataFrame.unionByName, map(read_topic, topics.values()))


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming archive job and summarize its output by topic, partition and day."""
    run = catch_up(spark, data_dir, [TOPIC_MESSAGES], live.topic_archive)
    return live.summarize_archive(run.output)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redeliveries and the safe replay offset for each partition."""
    return delivery.audit_offsets(read_table(spark, data_dir, TOPIC_MESSAGES))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets where acknowledged sends and deliveries don't match one to one."""
    return delivery.find_delivery_mismatches(
        read_table(spark, data_dir, PUBLISH_LOG),
        read_table(spark, data_dir, TOPIC_MESSAGES),
    )


def consumer_lag_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each delayed message and offline sensor to producer lag or delivery lag."""
    registry = load_registry(spark, data_dir)
    messages = read_table(spark, data_dir, TOPIC_MESSAGES)
    decoded_by_stream = {
        stream: decode_stream(messages, registry, stream)
        for stream in (USER_EVENTS, SENSOR_READINGS, WEATHER_REPORTS)
    }
    return delivery.classify_lag_causes(
        decoded_by_stream, read_table(spark, data_dir, PUBLISH_LOG)
    )


def _publish_streams(spark: SparkSession, data_dir: str, *streams: str) -> DataFrame:
    output = work_folder(spark, "published")
    publisher = Publisher(output, load_registry(spark, data_dir))
    tables = {stream: read_table(spark, data_dir, stream) for stream in streams}
    run_concurrently(
        spark, *(partial(publisher.publish, *item) for item in tables.items())
    )
    publisher.counts(*streams).write.parquet((output / "publish-counts").path)
    payload_hex = lower(F.hex("payload")).alias("payload_hex")
    outcomes = publisher.outcomes(*streams)
    return outcomes.select("topic", "record_id", "record_key", "outcome", payload_hex)


def _load_decoded_stream(spark: SparkSession, data_dir: str, stream: str) -> DataFrame:
    messages = read_table(spark, data_dir, TOPIC_MESSAGES)
    output = work_folder(spark, "decoded")
    table = load_decoded(messages, load_registry(spark, data_dir), stream, output)
    return table.read().drop("topic")
