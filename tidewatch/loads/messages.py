"""Decode stored raw messages into typed tables and quarantine those that fail."""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidewatch.functions.millis import utc_day
from tidewatch.operators.messages import (
    SCHEMA_ERROR_REASONS,
    decode_messages,
    decode_stream,
    select_undecodable,
)
from tidewatch.session import run_concurrently
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sinks.writes import DAY, MessageTable
from tidewatch.sources.registry import SchemaRegistry
from tidewatch.sources.schemas import (
    PAYLOAD_SCHEMAS,
    POSITION_COLUMNS,
    STREAMS,
    TABLE_SCHEMAS,
    TOPIC_MESSAGES,
)
from tidewatch.storage import Folder, cached

_ENVELOPE_FIELDS = [
    TABLE_SCHEMAS[TOPIC_MESSAGES][name]
    for name in (*POSITION_COLUMNS, "record_key", "received_ms")
]


class Quarantine:
    """Dead-letter storage for undecodable messages, their raw payloads and replay results.

    ``entries`` is append-only. Replay results are stored in a separate table.
    """

    def __init__(self, output: Folder, name: str = "quarantine"):
        details_ddl = (
            "reason string, schema_tag string, payload_bytes bigint, payload binary"
        )
        schema = StructType([*_ENVELOPE_FIELDS, *StructType.fromDDL(details_ddl)])
        self.entries = MessageTable(output / name, schema, POSITION_COLUMNS)
        self._verdicts = VersionedTable(output / f"{name}-replays", [DAY])
        self._output = output

    def read(self) -> DataFrame:
        """Return the messages still in quarantine, with their latest failure ``reason``."""
        unresolved = self.history().filter(col("final_reason").isNotNull())
        return unresolved.withColumn("reason", col("final_reason")).drop("final_reason")

    def history(self) -> DataFrame:
        """Return all entries with the first ``reason`` and ``final_reason`` (null if recovered)."""
        entries = self.entries.read()
        if not self._verdicts.loads():
            return entries.withColumn("final_reason", col("reason"))
        replay_results = self._verdicts.read().select(
            *POSITION_COLUMNS, struct("reason").alias("verdict")
        )
        final_reason = when(isnull("verdict"), col("reason")).otherwise(
            col("verdict.reason")
        )
        joined = entries.join(replay_results, list(POSITION_COLUMNS), "left")
        return joined.select(*entries.columns, final_reason.alias("final_reason"))

    def replay(self, registry: SchemaRegistry) -> None:
        """Load messages ``registry`` can now decode into the typed tables; update other reasons.

        Messages are released from quarantine atomically as the last step, so an interrupted or
        repeated replay causes no data loss or duplicates.
        """
        retryable = self.read().filter(col("reason").isin(*SCHEMA_ERROR_REASONS))
        fingerprint = retryable.agg(
            count("*"), bit_xor(xxhash64(*POSITION_COLUMNS))
        ).first()
        retryable = retryable.select(
            *TABLE_SCHEMAS[TOPIC_MESSAGES].names, col("reason").alias("earlier")
        )
        with cached(decode_messages(retryable, registry)) as decoded:
            changed = decoded.filter(~col("reason").eqNullSafe(col("earlier")))
            if changed.isEmpty():
                return
            _append_decoded_records(changed, self._output)
            load_id = sha256(
                repr((registry.versions, *fingerprint)).encode()
            ).hexdigest()[:32]
            replay_results = changed.select(
                *POSITION_COLUMNS, "reason", utc_day("received_ms").alias(DAY)
            )
            self._verdicts.upsert(replay_results, POSITION_COLUMNS, load_id)


def decoded_table(output: Folder, stream: str) -> MessageTable:
    schema = StructType([*_ENVELOPE_FIELDS, *PAYLOAD_SCHEMAS[stream]])
    return MessageTable(output / "decoded" / stream, schema, POSITION_COLUMNS)


def load_decoded(
    messages: DataFrame, registry: SchemaRegistry, stream: str, output: Folder
) -> MessageTable:
    """Idempotently append the stream's decodable messages to its ``decoded_table``."""
    table = decoded_table(output, stream)
    table.add(decode_stream(messages, registry, stream))
    return table


def load_quarantine(
    messages: DataFrame, registry: SchemaRegistry, output: Folder
) -> Quarantine:
    """Idempotently append undecodable messages and their raw payloads to the quarantine."""
    quarantine = Quarantine(output)
    quarantine.entries.add(select_undecodable(decode_messages(messages, registry)))
    return quarantine


def load_messages(
    messages: DataFrame, registry: SchemaRegistry, output: Folder
) -> Quarantine:
    """Decode all topics in one pass and load the four typed tables and the quarantine."""
    quarantine = Quarantine(output)
    with cached(decode_messages(messages, registry)) as decoded:
        quarantine.entries.add(select_undecodable(decoded))
        _append_decoded_records(decoded, output)
    return quarantine


def _append_decoded_records(decoded: DataFrame, output: Folder) -> None:
    def append_stream(stream: str) -> None:
        envelope_columns = (field.name for field in _ENVELOPE_FIELDS)
        records = decoded.filter(isnotnull(stream)).select(
            *envelope_columns, f"{stream}.*"
        )
        decoded_table(output, stream).add(records)

    run_concurrently(
        output.spark, *(partial(append_stream, stream) for stream in STREAMS)
    )
