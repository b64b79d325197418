"""Publish typed records as keyed, schema-tagged messages.

Topic folders contain the ``topic_messages`` columns, so they can be decoded directly.
"""

import json
import logging
from collections.abc import Callable
from functools import partial, reduce
from itertools import takewhile

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import ARRIVAL_ORDER, HOUR_MS, floor_to
from tidewatch.functions.values import coalesce_zero
from tidewatch.operators.messages import encode_records
from tidewatch.operators.series import Series, with_running_totals
from tidewatch.operators.windows import WINDOW
from tidewatch.sinks.writes import MessageTable, read_batches, write_batch, write_once
from tidewatch.sources.kafka import KafkaCluster
from tidewatch.sources.registry import SchemaRegistry
from tidewatch.sources.schemas import TABLE_SCHEMAS, TOPIC_MESSAGES
from tidewatch.storage import Folder, cached, empty_dataframe

# Default broker limit on the combined size of a message's payload and key.
DEFAULT_MAX_MESSAGE_BYTES = 1 << 20

_log = logging.getLogger(__name__)

_RETRIES = 3
_SEGMENT_PREFIX = "segment="
_SUMMARY_FILE = "_summary.json"
_MESSAGE_SCHEMA = StructType(
    [*TABLE_SCHEMAS[TOPIC_MESSAGES], StructField("record_id", LongType())]
)
_UNSENT_SCHEMA = """topic string, record_id bigint, received_ms bigint, record_key string,
    outcome string, reason string"""


class Publisher:
    """Publishes records to ``<root>/topics/<topic>`` or Kafka. Assumes a single writer per topic.

    A send is marked ERROR if its record violates the schema. It is marked FAILED if payload and key
    exceed ``max_message_bytes``, or if the write still fails after three retries. Both are recorded
    with a reason in ``<root>/publish-errors``. Sends with a ``batch_id`` are counted exactly once
    in ``<root>/send-counts``.
    """

    def __init__(
        self,
        root: Folder,
        registry: SchemaRegistry,
        partitions: int = 6,
        max_message_bytes: int | None = None,
    ):
        self._root = root
        self._registry = registry
        self._partitions = partitions
        self._max_message_bytes = max_message_bytes

    def publish(
        self, stream: str, records: DataFrame, batch_id: int | None = None
    ) -> None:
        """Append records to their topic folder, skipping any published by an earlier run.

        Records with the same key go to the same partition, with offsets in arrival order. Each
        run's messages are committed atomically as a new topic segment.
        """
        self._deliver(stream, records, partial(self._add_segment, stream), batch_id)

    def send(
        self,
        stream: str,
        records: DataFrame,
        brokers: KafkaCluster,
        batch_id: int | None = None,
    ) -> None:
        """Send records to Kafka with at-least-once delivery and no ordering guarantee."""
        self._deliver(stream, records, brokers.send, batch_id)

    def messages(self, stream: str) -> DataFrame:
        """Read the messages in a stream's topic folder, each with its source ``record_id``."""
        return self._read(stream, self._segments(stream))

    def errors(self, stream: str) -> DataFrame:
        """Return the unsuccessful sends with their ``outcome`` and ``reason``."""
        return self._error_table(stream).read()

    def outcomes(self, *streams: str) -> DataFrame:
        """Return each record's ``publish`` outcome: PUBLISHED (with payload), FAILED or ERROR."""

        def get_stream_outcomes(stream: str) -> DataFrame:
            published = self.messages(stream).withColumn("outcome", lit("PUBLISHED"))
            unsent = self.errors(stream).join(published, "record_id", "left_anti")
            combined = published.unionByName(unsent, allowMissingColumns=True)
            return combined.withColumn(
                "wire_format", lit(self._registry.latest(stream).wire_format)
            )

        return reduce(DataFrame.unionByName, map(get_stream_outcomes, streams))

    def counts(self, *streams: str) -> DataFrame:
        """Count the ``outcomes`` by wire format and topic."""
        return (
            self.outcomes(*streams)
            .groupBy("wire_format", "topic")
            .agg(*_outcome_counts())
        )

    def hourly_counts(self, *streams: str) -> DataFrame:
        """Sum the send counts of all batches by topic and arrival hour."""
        batches = (
            read_batches(self._root / "send-counts" / stream) for stream in streams
        )
        batch_counts = reduce(DataFrame.unionByName, batches)
        keys = ["topic", WINDOW, "wire_format"]
        totals = (
            F.sum(name).alias(name) for name in batch_counts.columns if name not in keys
        )
        return batch_counts.groupBy(*keys).agg(*totals)

    def _deliver(
        self,
        stream: str,
        records: DataFrame,
        write: Callable[[DataFrame], None],
        batch_id: int | None,
    ) -> None:
        encoded = encode_records(records, self._registry, stream)
        message_bytes = length("payload") + coalesce_zero(octet_length("record_key"))
        reject_reason = when(isnull("payload"), "BREAKS_SCHEMA").when(
            message_bytes > lit(self._max_message_bytes), "TOO_LARGE"
        )
        with cached(
            encoded.select("topic", *ARRIVAL_ORDER, "record_key", "payload")
        ) as messages:
            succeeded = _write_with_retries(
                partial(write, messages.filter(reject_reason.isNull()))
            )
            reason = (
                reject_reason if succeeded else reject_reason.otherwise("WRITE_FAILED")
            )
            outcome = when(reason.isNull(), "PUBLISHED").when(
                isnull("payload"), "ERROR"
            )
            results = messages.withColumns(
                {"reason": reason, "outcome": outcome.otherwise("FAILED")}
            )
            self._error_table(stream).add(results.filter(col("reason").isNotNull()))
            if batch_id is not None:
                wire_format = lit(self._registry.latest(stream).wire_format).alias(
                    "wire_format"
                )
                sent_bytes = when(isnull("reason"), length("payload")).otherwise(0)
                counts = results.groupBy(
                    "topic", floor_to("received_ms", HOUR_MS).alias(WINDOW), wire_format
                ).agg(
                    count("*").alias("sends"),
                    *_outcome_counts(),
                    F.sum(sent_bytes).alias("payload_bytes"),
                )
                write_batch(counts, self._root / "send-counts" / stream, batch_id)

    def _add_segment(self, stream: str, messages: DataFrame) -> None:
        """Append a segment, with a summary of the topic's next offsets and latest arrival time."""
        segments = self._segments(stream)
        prev_summary = {"next_offsets": [0] * self._partitions, "newest_ms": -(2**63)}
        if segments:
            prev_summary, first_ms = (
                _summary(segments[-1]),
                messages.agg(F.min("received_ms")).first()[0],
            )
            if first_ms is None:
                return
            recent = takewhile(
                lambda seg: _summary(seg)["newest_ms"] >= first_ms, segments[::-1]
            )
            messages = messages.join(
                self._read(stream, list(recent)), "record_id", "left_anti"
            )
        with_offsets = self._with_positions(messages, prev_summary["next_offsets"])
        ordered = with_offsets[_MESSAGE_SCHEMA.names].sortWithinPartitions(
            "partition_no", "offset_no"
        )

        def write_segment(folder: Folder) -> None:
            ordered.write.partitionBy("partition_no").parquet(folder.path)
            written = folder.spark.read.schema(_MESSAGE_SCHEMA).parquet(folder.path)
            stats = written.groupBy("partition_no").agg(
                F.max("offset_no"), F.max("received_ms")
            )
            offsets = list(prev_summary["next_offsets"])
            latest_ms = prev_summary["newest_ms"]
            for partition, last_offset, last_ms in stats.collect():
                offsets[partition], latest_ms = last_offset + 1, max(latest_ms, last_ms)
            summary = {"next_offsets": offsets, "newest_ms": latest_ms}
            (folder / _SUMMARY_FILE).write_text(json.dumps(summary))

        write_once(
            self._folder(stream) / f"{_SEGMENT_PREFIX}{len(segments)}", write_segment
        )

    def _folder(self, stream: str) -> Folder:
        return self._root / "topics" / self._registry.topics[stream]

    def _segments(self, stream: str) -> list[Folder]:
        topic = self._folder(stream)
        return [
            topic / f"{_SEGMENT_PREFIX}{index}"
            for index in range(len(topic.names(_SEGMENT_PREFIX)))
        ]

    def _read(self, stream: str, segments: list[Folder]) -> DataFrame:
        if not segments:
            return empty_dataframe(self._root.spark, _MESSAGE_SCHEMA)
        reader = self._root.spark.read.schema(_MESSAGE_SCHEMA)
        reader = reader.option("basePath", self._folder(stream).path)
        return reader.parquet(*(seg.path for seg in segments)).select(
            *_MESSAGE_SCHEMA.names
        )

    def _error_table(self, stream: str) -> MessageTable:
        return MessageTable(
            self._root / "publish-errors" / stream, _UNSENT_SCHEMA, ["record_id"]
        )

    def _with_positions(
        self, messages: DataFrame, next_offsets: list[int]
    ) -> DataFrame:
        key = col("record_key")
        # Records with a null key need no ordering, so distribute them across all partitions.
        partition_hash = when(key.isNull(), F.hash("record_id")).otherwise(F.hash(key))
        partitioned = messages.withColumns(
            {
                "partition_no": pmod(partition_hash, lit(self._partitions)),
                "sent": lit(1).cast("bigint"),
            }
        )
        series = Series.balanced(partitioned, ["partition_no"], ARRIVAL_ORDER)
        offset = lit(next_offsets)[col("partition_no")] + col("sent") - 1
        return with_running_totals(
            partitioned, series, MergeableAggregates(sent=F.sum)
        ).withColumn("offset_no", offset)


def _summary(segment: Folder) -> dict:
    return json.loads((segment / _SUMMARY_FILE).read_text())


def _outcome_counts() -> list[Column]:
    aliases = {"PUBLISHED": "published", "FAILED": "failures", "ERROR": "errors"}
    return [
        count_if(col("outcome") == outcome).alias(name)
        for outcome, name in aliases.items()
    ]


def _write_with_retries(write: Callable[[], None]) -> bool:
    """Call ``write``, retrying on failure, and return whether it succeeded."""
    for attempt in range(1 + _RETRIES):
        try:
            write()
            return True
        except (PySparkException, Py4JError, OSError) as error:
            _log.warning("attempt %d to write messages failed: %s", attempt + 1, error)
    return False
