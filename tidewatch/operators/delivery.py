"""Reconciliation of producer send logs with consumed messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    shiftright,
    struct,
    try_subtract,
    when,
)

from tidewatch.functions.millis import (
    MINUTE_MS,
    floor_to,
    has_event_time,
    lag_exceeds,
    lag_ms,
)
from tidewatch.functions.values import is_non_empty, coalesce_zero
from tidewatch.operators.checks import lag_limit_ms
from tidewatch.operators.windows import WINDOW
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sources.schemas import POSITION_COLUMNS, SENSOR_READINGS, ENTITY_KEYS

_PARTITION_KEYS = ("topic", "partition_no")
# Offsets are aggregated in stages: in ranges of 2^16, then 2^32, then per topic partition.
_OFFSET_RANGE_BITS = (16, 32)


def compute_publish_metrics(
    log: DataFrame, window_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Aggregate send counts, outcomes and ack latency by topic, wire format and window."""
    outcome = col("outcome")
    sends = log.select(
        "send_id",
        "topic",
        "wire_format",
        floor_to("sent_ms", window_ms).alias(WINDOW),
        outcome,
        "duration_ms",
    ).distinct()
    duration = when(
        (outcome == "ACKED") & (col("duration_ms") >= 0), col("duration_ms")
    )
    acked, failures, errors = (
        count_if(outcome == name) for name in ("ACKED", "FAILED", "ERROR")
    )
    return sends.groupBy("topic", "wire_format", WINDOW).agg(
        count("*").alias("sends"),
        acked.alias("acked"),
        failures.alias("failures"),
        errors.alias("errors"),
        (count("*") - acked - failures - errors).alias("unknown_outcomes"),
        ((failures + errors) / count("*")).alias("failure_share"),
        avg(duration).alias("mean_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
    )


def find_delivery_mismatches(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offsets that were not both acknowledged and delivered exactly once."""
    acknowledged = (
        log.filter(col("outcome") == "ACKED")
        .select(*POSITION_COLUMNS, "send_id", "sent_ms")
        .dropna()
    )
    offset_stats = (
        acknowledged.distinct()
        .unionByName(
            messages.select(*POSITION_COLUMNS, "received_ms"), allowMissingColumns=True
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            count("send_id").alias("acks"),
            count("received_ms").alias("deliveries"),
            F.min("sent_ms").alias("first_sent_ms"),
            F.min("received_ms").alias("received_ms"),
        )
    )
    acks = col("acks")
    deliveries = col("deliveries")
    problem = (
        when(deliveries == 0, "LOST")
        .when(acks == 0, "UNACKNOWLEDGED")
        .when(acks > 1, "CLAIMED_TWICE")
        .when(deliveries > 1, "REDELIVERED")
    )
    return offset_stats.filter(problem.isNotNull()).select(
        *POSITION_COLUMNS,
        problem.alias("problem"),
        acks,
        deliveries,
        "first_sent_ms",
        "received_ms",
    )


def classify_lag_causes(
    decoded: Mapping[str, DataFrame], log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find high lag and offline sensors in each stream's decoded messages and classify the cause.

    Lag is measured by the consumer's clock. The cause is SENDER if the limit was already exceeded
    when the producer first sent the message, and DELIVERY otherwise. It is UNKNOWN if the log has
    no acknowledged send for the message.
    """

    def build_limit(finding: str, limit_ms: int) -> Column:
        return struct(lit(finding).alias("finding"), lit(limit_ms).alias("limit_ms"))

    def find_late(stream: str, messages: DataFrame) -> DataFrame:
        limits = [build_limit("HIGH_LAG", lag_limit_ms(stream, rules))]
        if stream == SENSOR_READINGS:
            is_charged = col("battery_level") >= rules.maintenance_battery
            is_monitored = is_non_empty("sensor_id") & has_event_time() & is_charged
            limits.append(when(is_monitored, build_limit("OFFLINE", rules.offline_ms)))
        entity = col(ENTITY_KEYS[stream]).alias("entity")
        return messages.select(
            *POSITION_COLUMNS, entity, "event_ms", "received_ms", inline(array(*limits))
        ).filter(lag_exceeds(col("limit_ms")))

    findings = reduce(
        DataFrame.unionByName, (find_late(*item) for item in decoded.items())
    )
    acked = log.filter(col("outcome") == "ACKED")
    first_sends = acked.groupBy(*POSITION_COLUMNS).agg(
        F.min("sent_ms").alias("sent_ms")
    )
    send_lag_ms = col("sent_ms").cast("decimal(20, 0)") - col("event_ms")
    cause = when(isnull("sent_ms"), "UNKNOWN").when(
        send_lag_ms > col("limit_ms"), "SENDER"
    )
    return (
        findings.repartition(*POSITION_COLUMNS)
        .distinct()
        .join(first_sends, list(POSITION_COLUMNS), "left")
        .select(
            *POSITION_COLUMNS,
            "finding",
            "entity",
            lag_ms().alias("lag_ms"),
            "sent_ms",
            try_subtract("received_ms", "sent_ms").alias("delivery_ms"),
            cause.otherwise("DELIVERY").alias("cause"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, redeliveries and the safe replay offset for each topic partition."""
    offset = col("offset_no")
    zero = lit(0).cast("bigint")
    ranges = messages.groupBy(*POSITION_COLUMNS).agg(
        lit(1).cast("bigint").alias("messages"),
        (count("*") - 1).alias("redeliveries"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        zero.alias("gaps"),
        zero.alias("longest_gap"),
        lit(None).cast("bigint").alias("first_missing"),
    )
    first_offset = col("first_offset")
    last_offset = col("last_offset")
    for bits in _OFFSET_RANGE_BITS:
        ranges = _merge_offset_ranges(ranges, shiftright(first_offset, bits))
    return _merge_offset_ranges(ranges, lit(0)).select(
        *_PARTITION_KEYS,
        "messages",
        "redeliveries",
        first_offset,
        last_offset,
        "gaps",
        (last_offset - first_offset - (col("messages") - 1)).alias("missing_offsets"),
        "longest_gap",
        coalesce("first_missing", last_offset + 1).alias("resume_offset"),
    )


def _merge_offset_ranges(ranges: DataFrame, bucket: Column) -> DataFrame:
    """Merge offset ranges in the same ``bucket``, counting the gaps between them."""
    keys = (*_PARTITION_KEYS, "wider")
    expected = (
        lag("last_offset").over(Window.partitionBy(*keys).orderBy("first_offset")) + 1
    )
    gap = coalesce_zero(col("first_offset") - col("expected"))
    return (
        ranges.withColumn("wider", bucket)
        .withColumn("expected", expected)
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("redeliveries").alias("redeliveries"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(gap > 0)).alias("gaps"),
            F.max(greatest("longest_gap", gap)).alias("longest_gap"),
            F.min(when(gap > 0, col("expected")).otherwise(col("first_missing"))).alias(
                "first_missing"
            ),
        )
    )
