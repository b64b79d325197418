"""Load and look up the registered schema versions of each topic."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.schemas import SCHEMA_VERSIONS, STREAMS
from tidewatch.sources.tables import read_table
from tidewatch.wire.versions import Codec

_CODECS = {}
# Every version is embedded in the query plan, so a larger table is treated as an error.
_MAX_VERSIONS = 1_000
_REQUEST_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class SchemaVersion:
    """One version of a topic's schema. ``schema_tag`` is its ID as eight lowercase hex digits."""

    schema_tag: str
    topic: str
    version_no: int
    wire_format: str
    schema_text: str

    def codec(self) -> Codec:
        if self.wire_format not in _CODECS:
            raise ValueError(f"unsupported wire format: {self.wire_format}")
        return _CODECS[self.wire_format](self.schema_text)

    def is_supported(self) -> bool:
        """Return whether a codec supports every field in this schema version."""
        try:
            self.codec()
        except ValueError:
            return False
        return True


class SchemaRegistry:
    """Registered schema versions. ``topics`` maps stream names to topic name overrides."""

    def __init__(
        self, versions: Iterable[SchemaVersion], topics: Mapping[str, str] | None = None
    ):
        self.versions = sorted(
            versions, key=lambda version: (version.topic, version.version_no)
        )
        self.topics = topic_names(topics)

    @classmethod
    def from_table(
        cls, df: DataFrame, topics: Mapping[str, str] | None = None
    ) -> "SchemaRegistry":
        rows = df.take(_MAX_VERSIONS + 1)
        if len(rows) > _MAX_VERSIONS:
            raise ValueError(f"more than {_MAX_VERSIONS} schema versions")
        return cls((SchemaVersion(**row.asDict()) for row in rows), topics)

    @classmethod
    def from_service(
        cls, url: str, topics: Mapping[str, str] | None = None
    ) -> "SchemaRegistry":
        """Fetch all versions of each ``<topic>-value`` subject from the schema registry REST API."""
        versions = []
        for topic in topic_names(topics).values():
            subject_url = (
                f"{url.rstrip('/')}/subjects/{quote(topic, safe='')}-value/versions"
            )
            for version_no in _fetch_json(subject_url):
                entry = _fetch_json(f"{subject_url}/{version_no}")
                wire_format = entry.get("schemaType", "AVRO").lower()
                tag = f"{entry['id']:08x}"
                versions.append(
                    SchemaVersion(tag, topic, version_no, wire_format, entry["schema"])
                )
        return cls(versions, topics)

    def versions_of(self, stream: str) -> list[SchemaVersion]:
        """Return the stream's schema versions, oldest first."""
        return [
            version for version in self.versions if version.topic == self.topics[stream]
        ]

    def latest(self, stream: str) -> SchemaVersion:
        if not (versions := self.versions_of(stream)):
            raise LookupError(
                f"no schema is registered for topic {self.topics[stream]}"
            )
        return versions[-1]


def load_registry(
    spark: SparkSession, data_dir: str, topics: Mapping[str, str] | None = None
) -> SchemaRegistry:
    """Load the registry from the ``schema_versions`` table in ``data_dir``."""
    return SchemaRegistry.from_table(
        read_table(spark, data_dir, SCHEMA_VERSIONS), topics
    )


def topic_names(overrides: Mapping[str, str] | None) -> dict[str, str]:
    """Map each stream to its topic name, which defaults to the stream name."""
    if unknown := set(overrides or ()) - set(STREAMS):
        raise ValueError(f"unknown streams: {sorted(unknown)}")
    return {stream: (overrides or {}).get(stream, stream) for stream in STREAMS}


def _fetch_json(url: str):
    with urlopen(url, timeout=_REQUEST_TIMEOUT_SECONDS) as response:
        return json.load(response)
