"""Streaming jobs that process raw messages.

A message can be redelivered at any time, so watermarked state cannot catch every duplicate. These
jobs deduplicate against their own output instead, reading only the day partitions in each batch.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import DAY_MS, floor_to
from tidewatch.functions.values import coalesce_zero
from tidewatch.loads.messages import Quarantine
from tidewatch.loads.publishing import DEFAULT_MAX_MESSAGE_BYTES, Publisher
from tidewatch.operators import checks
from tidewatch.operators.messages import decode_messages, select_undecodable
from tidewatch.operators.series import Series, with_running_totals
from tidewatch.rules import Rules
from tidewatch.session import run_concurrently
from tidewatch.sinks.writes import MessageTable, read_batches, write_batch
from tidewatch.sources.kafka import KafkaCluster
from tidewatch.sources.registry import SchemaRegistry
from tidewatch.sources.schemas import (
    POSITION_COLUMNS,
    STREAMS,
    TABLE_SCHEMAS,
    TOPIC_MESSAGES,
)
from tidewatch.sources.tables import watch_table
from tidewatch.storage import Folder, cached
from tidewatch.streaming.deployment import Deployment, Flow, Job

_IDS_PER_BATCH = 1 << 40
_MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, received_ms bigint"
)


def topic_archive(deployment: Deployment) -> list[Flow]:
    """Deduplicate messages and store them unchanged in ``archive_table``."""
    archive = archive_table(deployment.output)
    messages_df = deployment.source(TOPIC_MESSAGES)
    return [
        Flow("topic-archive", messages_df, lambda batch_df, _: archive.add(batch_df))
    ]


def archive_table(output: Folder) -> MessageTable:
    return MessageTable(
        output / "archive", TABLE_SCHEMAS[TOPIC_MESSAGES], POSITION_COLUMNS
    )


def summarize_archive(output: Folder) -> DataFrame:
    """Return message counts, payload sizes and offset ranges by topic, partition and day."""
    day = floor_to("received_ms", DAY_MS).alias("day_start_ms")
    return (
        archive_table(output)
        .read()
        .groupBy("topic", "partition_no", day)
        .agg(
            count("*").alias("messages"),
            count_if(isnull("payload")).alias("null_payloads"),
            F.sum(coalesce_zero(length("payload"))).alias("payload_bytes"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
    )


def record_landing(registry: SchemaRegistry) -> Job:
    """Build a job that deduplicates and decodes messages into the tables in ``records_folder``.

    That folder can serve as the input for record-level jobs and as the data folder for queries.
    Each record keeps its partition and offset, and ``record_id`` increases by batch, partition and
    offset. Undecodable messages go to ``undecodable_quarantine`` and count in ``landing_counts``.
    """

    def build_flows(deployment: Deployment) -> list[Flow]:
        output = deployment.output
        landed_table = MessageTable(
            deployment.state / "landed-messages", _MESSAGE_SCHEMA, POSITION_COLUMNS
        )

        def write_records(decoded_df: DataFrame, stream: str, batch_id: int) -> None:
            records_df = decoded_df.filter(isnotnull(stream)).select("*", f"{stream}.*")
            records_df = records_df.select(
                *TABLE_SCHEMAS[stream].names, "partition_no", "offset_no"
            )
            write_batch(
                records_df, records_folder(output) / f"{stream}.parquet", batch_id
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df), cached(
                landed_table.distinct(landed_table.unseen(batch_df))
            ) as new_df:
                with cached(
                    decode_messages(_assign_record_ids(new_df, batch_id), registry)
                ) as decoded_df:
                    counts_df = decoded_df.groupBy("topic").agg(
                        count("*").alias("messages"),
                        count("reason").alias("undecodable"),
                    )
                    write_batch(counts_df, output / "landing-counts", batch_id)
                    run_concurrently(
                        batch_df.sparkSession,
                        lambda: undecodable_quarantine(output).entries.add(
                            select_undecodable(decoded_df)
                        ),
                        *(
                            partial(write_records, decoded_df, stream, batch_id)
                            for stream in STREAMS
                        ),
                    )
                # Write this last because it marks the messages as processed.
                landed_table.append(new_df)

        return [
            Flow(
                "record-landing",
                deployment.source(TOPIC_MESSAGES),
                process_batch,
                is_upstream=True,
            )
        ]

    return build_flows


def with_record_landing(registry: SchemaRegistry, *jobs: Job) -> Job:
    """Combine ``record_landing`` with downstream ``jobs`` that read the landed records."""

    def build_flows(deployment: Deployment) -> list[Flow]:
        landed_source = partial(
            watch_table, deployment.spark, records_folder(deployment.output).path
        )
        downstream = replace(deployment, source=landed_source)
        flows = (flow for job in jobs for flow in job(downstream))
        return [*record_landing(registry)(deployment), *flows]

    return build_flows


def records_folder(output: Folder) -> Folder:
    return output / "records"


def read_landed_records(output: Folder, stream: str) -> DataFrame:
    return read_batches(records_folder(output) / f"{stream}.parquet")


def undecodable_quarantine(output: Folder) -> Quarantine:
    return Quarantine(output, "undecodable")


def landing_counts(output: Folder) -> DataFrame:
    """Return the total counts of distinct and undecodable messages per topic."""
    counts_by_topic = read_batches(output / "landing-counts").groupBy("topic")
    return MergeableAggregates(messages=F.sum, undecodable=F.sum).total(counts_by_topic)


def make_publishing_job(
    registry: SchemaRegistry,
    max_message_bytes: int = DEFAULT_MAX_MESSAGE_BYTES,
    brokers: KafkaCluster | None = None,
) -> Job:
    """Build a job that publishes all four streams to ``brokers``, or to topic folders if unset.

    Encoding and write failures are recorded and counted without stopping the streams.
    """

    def build_flows(deployment: Deployment) -> list[Flow]:
        publisher = Publisher(
            deployment.output, registry, max_message_bytes=max_message_bytes
        )

        def publish_batch(stream: str, batch_df: DataFrame, batch_id: int) -> None:
            if brokers:
                publisher.send(stream, batch_df, brokers, batch_id)
            else:
                publisher.publish(stream, batch_df, batch_id)

        return [
            Flow(
                f"publish-{stream}",
                deployment.arrivals(stream),
                partial(publish_batch, stream),
            )
            for stream in STREAMS
        ]

    return build_flows


def message_checks(registry: SchemaRegistry) -> Job:
    """Build a job that decodes all topics, writes findings and quarantines invalid messages."""

    def build_flows(deployment: Deployment) -> list[Flow]:
        output = deployment.output
        outcomes = outcome_table(output)
        findings = finding_table(output)
        quarantine = Quarantine(output).entries

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Deduplicate after decoding, when most payloads have already been dropped.
            validated_df = _verdicts(
                outcomes.unseen(batch_df), registry, deployment.rules
            )
            with cached(outcomes.distinct(validated_df)) as deduped_df:
                findings_df = deduped_df.select("*", inline("findings"))
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: findings.append(findings.unseen(findings_df)),
                    lambda: quarantine.append(
                        quarantine.unseen(select_undecodable(deduped_df))
                    ),
                )
                # Write outcomes last because they mark the messages as processed.
                outcomes.append(
                    deduped_df.withColumn(
                        "findings", coalesce_zero(array_size("findings"))
                    )
                )

        return [
            Flow("message-checks", deployment.source(TOPIC_MESSAGES), process_batch)
        ]

    return build_flows


def finding_table(output: Folder) -> MessageTable:
    schema = f"{_MESSAGE_SCHEMA}, record_key string, finding string, observed double, detail string"
    return MessageTable(
        output / "message-findings", schema, [*POSITION_COLUMNS, "finding"]
    )


def outcome_table(output: Folder) -> MessageTable:
    schema = f"{_MESSAGE_SCHEMA}, outcome string, findings int"
    return MessageTable(output / "message-outcomes", schema, POSITION_COLUMNS)


def summarize_outcomes(output: Folder) -> DataFrame:
    """Return message counts by outcome and the total number of findings for each topic."""
    outcomes = ("UNDECODABLE", "REJECTED", "ACCEPTED")
    return (
        outcome_table(output)
        .read()
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(col("outcome") == name).alias(name.lower())
                for name in outcomes
            ),
            F.sum("findings").alias("findings"),
        )
    )


def _assign_record_ids(messages_df: DataFrame, batch_id: int) -> DataFrame:
    increments_df = messages_df.withColumn("record_id", lit(1).cast("bigint"))
    series = Series.balanced(increments_df, ["topic"], ["partition_no", "offset_no"])
    numbered_df = with_running_totals(
        increments_df, series, MergeableAggregates(record_id=F.sum)
    )
    return numbered_df.withColumn(
        "record_id", col("record_id") + batch_id * _IDS_PER_BATCH
    )


def _verdicts(
    messages_df: DataFrame, registry: SchemaRegistry, rules: Rules
) -> DataFrame:
    """Return each message's outcome and findings, keeping the payload only if not accepted."""
    rejection_reasons, findings = [], []
    for stream in STREAMS:
        record = col(stream)
        rejection_reasons.append(
            when(record.isNotNull(), checks.rejection_reason(stream, record.getField))
        )
        findings.append(
            when(record.isNotNull(), checks.findings(stream, record.getField, rules))
        )
    reason = coalesce("reason", *rejection_reasons)
    outcome = (
        when(isnotnull("reason"), "UNDECODABLE")
        .when(reason.isNotNull(), "REJECTED")
        .otherwise("ACCEPTED")
    )
    return decode_messages(messages_df, registry).select(
        *POSITION_COLUMNS,
        "record_key",
        "received_ms",
        "schema_tag",
        outcome.alias("outcome"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("payload")).alias("payload"),
        coalesce(*findings).alias("findings"),
    )
