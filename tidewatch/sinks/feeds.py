"""JSON feed definitions for analytics results, and the sinks that publish them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lit,
    struct,
    to_json,
    unix_millis,
)

from tidewatch.operators.series import limit_per_partition
from tidewatch.sinks.writes import BATCH, batch_folder, write_once
from tidewatch.sources.kafka import KafkaCluster
from tidewatch.storage import Folder

_JSON_OPTIONS = {"ignoreNullFields": "false"}


class Field(NamedTuple):
    """A JSON field's name, source column and data type."""

    member: str
    column: str
    data_type: str


@dataclass(frozen=True, eq=False)
class Feed:
    """The record schema of a feed.

    ``fields`` and ``constants`` make up the payload. ``context`` identifies the tick, reading or
    window, so consumers can distinguish duplicates and updates from new records. ``timestamp``
    is the publish time, unless ``stamped_with`` names a column to use instead.
    """

    name: str
    key: str
    fields: Sequence[Field]
    context: Sequence[Field] = ()
    constants: Mapping[str, object] = field(default_factory=dict)
    stamped_with: str | None = None

    def payload(self, timestamp_ms: Column) -> Column:
        """Serialize the payload to JSON, excluding the context fields."""
        return to_json(struct(*self._members(self.fields, timestamp_ms)), _JSON_OPTIONS)

    def record(self) -> list[Column]:
        """Return the column expressions for all fields of a published record."""
        now_ms = unix_millis(current_timestamp())
        timestamp_ms = col(self.stamped_with) if self.stamped_with else now_ms
        return self._members([*self.fields, *self.context], timestamp_ms)

    def _members(self, fields: Sequence[Field], timestamp_ms: Column) -> list[Column]:
        return [
            *(lit(value).alias(name) for name, value in self.constants.items()),
            *(col(spec.column).alias(spec.member) for spec in fields),
            timestamp_ms.alias("timestamp"),
        ]


class FeedSink(Protocol):
    def publish(self, feed: Feed, df: DataFrame, batch_id: int) -> bool:
        """Publish one micro-batch. Return False if it was skipped as a known duplicate."""


@dataclass(frozen=True)
class FolderFeedSink:
    """Writes each feed to a JSON Lines directory, exactly once per micro-batch."""

    root: Folder

    def publish(self, feed: Feed, df: DataFrame, batch_id: int) -> bool:
        writer = df.select(
            col(feed.key).cast("string").alias("key"), *feed.record()
        ).write
        committed_dir = write_once(
            batch_folder(self.root / feed.name, batch_id),
            lambda folder: writer.options(**_JSON_OPTIONS).json(folder.path),
        )
        return committed_dir is not None

    def read(self, feed: Feed) -> DataFrame:
        """Read all published records with their source column names and a ``batch`` column."""
        fields = [*feed.fields, *feed.context, Field(BATCH, BATCH, "bigint")]
        schema = ", ".join(f"`{spec.member}` {spec.data_type}" for spec in fields)
        reader = self.root.spark.read.schema(schema).option("mode", "FAILFAST")
        df = reader.json((self.root / feed.name).path)
        return df.select(*(col(spec.member).alias(spec.column) for spec in fields))

    def read_latest(self, feed: Feed, *keys: str) -> DataFrame:
        """Read the latest record for each combination of ``keys`` from a feed of updates."""
        return limit_per_partition(
            self.read(feed), Window.partitionBy(*keys).orderBy(desc(BATCH)), 1
        )


@dataclass(frozen=True)
class TopicFeedSink:
    """At-least-once sink for keyed Kafka records. The topic is the feed name unless in ``topics``."""

    brokers: KafkaCluster
    topics: Mapping[str, str] = field(default_factory=dict)

    def publish(self, feed: Feed, df: DataFrame, batch_id: int) -> bool:
        self.brokers.send(
            df.select(
                lit(self.topics.get(feed.name, feed.name)).alias("topic"),
                col(feed.key).cast("string").alias("record_key"),
                to_json(struct(*feed.record()), _JSON_OPTIONS).alias("payload"),
            )
        )
        return True
