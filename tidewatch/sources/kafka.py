"""Read and write raw Kafka messages. Requires ``spark-sql-kafka-0-10`` on the classpath."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_millis, when

# Idempotent producer with compression and acknowledgement from all in-sync replicas.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "5",
}
# Kafka's LogAppendTime timestamp type: set by the broker on arrival, not by the producer.
_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka cluster. ``options`` are passed to the Spark connector, e.g. for authentication."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def subscribe(
        self, spark: SparkSession, topics: Iterable[str], group_id_prefix: str
    ) -> DataFrame:
        """Stream messages from the earliest offsets, or resume from checkpointed offsets.

        Arrival time is the broker timestamp if available, otherwise the micro-batch processing time.
        Producer timestamps would hide delivery latency, and a wrong one would advance the watermark.
        """
        options = {**self._read_options(topics), "groupIdPrefix": group_id_prefix}
        kafka_df = spark.readStream.format(self.connector).options(**options).load()
        log_append_time = when(
            col("timestampType") == _LOG_APPEND_TIME, col("timestamp")
        )
        return _to_topic_messages(
            kafka_df, log_append_time.otherwise(current_timestamp())
        )

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """Batch-read all retained messages, using the broker or producer timestamp as arrival time."""
        kafka_df = (
            spark.read.format(self.connector)
            .options(**self._read_options(topics))
            .load()
        )
        return _to_topic_messages(kafka_df, col("timestamp"))

    def send(self, messages_df: DataFrame) -> None:
        """Publish ``topic``, ``record_key`` and ``payload``. Task retries can send duplicates."""
        kafka_df = messages_df.select(
            "topic",
            col("record_key").cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            **_PRODUCER_OPTIONS,
            **self.options,
        }
        kafka_df.write.format(self.connector).options(**options).mode("append").save()

    def _read_options(self, topics: Iterable[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self.options,
        }


def _to_topic_messages(kafka_df: DataFrame, arrival_time: Column) -> DataFrame:
    """Map the Kafka connector's columns to the ``topic_messages`` schema."""
    return kafka_df.select(
        col("offset").alias("offset_no"),
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        unix_millis(arrival_time).alias("received_ms"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("payload"),
    )
