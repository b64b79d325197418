"""Data quality metrics for the four streams: volume, errors, lag, ordering, values and key skew.

Each operator takes a mapping of stream name to DataFrame and returns one combined report.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, MapType, NumericType, StructType

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import (
    ARRIVAL_ORDER,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    has_event_time,
    lag_ms,
)
from tidewatch.functions.values import finite, is_non_empty
from tidewatch.operators.checks import run_checks, lag_limit_ms, rejection_reason
from tidewatch.operators.series import Series, with_running_totals
from tidewatch.operators.watermarks import EVENT_TIME, select_with_watermark
from tidewatch.operators.windows import WINDOW, group_by_window
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sources.schemas import PAYLOAD_SCHEMAS, ENTITY_KEYS, WIRE_FORMATS

Streams = Mapping[str, DataFrame]

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def ingest_metrics(streams: Streams, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute accepted and rejected counts and lag per arrival minute, in batch or streaming."""

    def classify_records(stream: str, df: DataFrame) -> DataFrame:
        is_accepted = rejection_reason(stream).isNull()
        lag = when(is_accepted & has_event_time(), lag_ms())
        status_cols = {
            "wire_format": lit(WIRE_FORMATS[stream]),
            "is_accepted": is_accepted,
            "lag_ms": lag,
            "is_slow": lag > lit(lag_limit_ms(stream, rules)),
        }
        return select_with_watermark(
            df.withColumns(status_cols), "received_ms", *status_cols
        )

    classified = _union_streams(streams, classify_records)
    metrics = group_by_window(
        classified, ["topic", "wire_format"], MINUTE_MS, time="received_ms"
    ).agg(
        count_if("is_accepted").alias("accepted"),
        count_if(~col("is_accepted")).alias("errors"),
        avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        count_if("is_slow").alias("high_lag"),
    )
    return metrics.select("topic", *metrics.drop("topic", EVENT_TIME).columns)


def count_daily_findings(streams: Streams, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each check's findings and the affected symbols, users or devices per arrival day."""

    def select_findings(stream: str, df: DataFrame) -> DataFrame:
        entity_key = when(is_non_empty(ENTITY_KEYS[stream]), col(ENTITY_KEYS[stream]))
        findings = run_checks(df, stream, rules)
        return findings.select("received_ms", "finding", entity_key.alias("subject"))

    return (
        _union_streams(streams, select_findings)
        .groupBy("topic", _arrival_day(), "finding")
        .agg(count("*").alias("records"), count_distinct("subject").alias("subjects"))
    )


def late_records(streams: Streams, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize lateness per arrival hour, relative to the stream's running maximum event time."""
    event_ms = when(has_event_time(), col("event_ms"))
    arrivals = _union_streams(
        streams,
        lambda _, df: df.select(
            *ARRIVAL_ORDER, event_ms.alias("event_ms"), event_ms.alias("stream_time_ms")
        ),
    )
    series = Series.balanced(arrivals, ["topic"], ARRIVAL_ORDER)
    lateness_ms = col("stream_time_ms") - col("event_ms")
    return (
        with_running_totals(arrivals, series, MergeableAggregates(stream_time_ms=F.max))
        .groupBy("topic", _arrival_hour())
        .agg(
            count("*").alias("records"),
            count_if(lateness_ms.isNull()).alias("untimed"),
            count_if(lateness_ms > 0).alias("out_of_order"),
            count_if(lateness_ms > 5 * MINUTE_MS).alias("over_five_minutes"),
            count_if(lateness_ms > rules.lateness_ms).alias("too_late"),
            F.max(lateness_ms).alias("max_behind_ms"),
        )
    )


def lag_percentiles(streams: Streams, accuracy: int = 10_000) -> DataFrame:
    """Estimate lag percentiles per arrival hour, with a rank error of about ``1 / accuracy``."""
    lags = _union_streams(
        streams,
        lambda _, df: df.filter(has_event_time()).select(
            "received_ms", lag_ms().alias("lag")
        ),
    )
    percentiles = percentile_approx("lag", list(_QUANTILES.values()), accuracy)
    return lags.groupBy("topic", _arrival_hour()).agg(
        count("*").alias("records"),
        F.min("lag").alias("min_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
        *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_hot_keys(streams: Streams, min_percent: float = 1.0) -> DataFrame:
    """Return keys with at least ``min_percent`` of their stream's records, using exact counts."""
    keys = _union_streams(
        streams, lambda stream, df: df.select(col(ENTITY_KEYS[stream]).alias("hot_key"))
    )
    key_counts = (
        keys.filter(is_non_empty("hot_key"))
        .groupBy("topic", "hot_key")
        .agg(count("*").alias("estimated_records"))
    )
    stream_totals = key_counts.groupBy("topic").agg(
        F.sum("estimated_records").alias("total_records")
    )
    return key_counts.join(broadcast(stream_totals), "topic").filter(
        col("estimated_records") * 100 >= col("total_records") * min_percent
    )


def profile_fields(streams: Streams) -> DataFrame:
    """Count null, default, non-finite and negative values per payload field and arrival day."""

    def profile_stream(stream: str, df: DataFrame) -> DataFrame:
        field_stats = (
            _field_counts(name, data_type)
            for name, data_type in _leaf_fields(PAYLOAD_SCHEMAS[stream])
        )
        return (
            df.groupBy(_arrival_day())
            .agg(array(*field_stats).alias("fields"))
            .select("day_start_ms", inline("fields"))
        )

    profiles = _union_streams(streams, profile_stream)
    return profiles.select(
        "topic", "field_name", *profiles.drop("topic", "field_name").columns
    )


def _union_streams(
    streams: Streams, transform: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each stream, tag its rows with ``topic`` and union the results."""
    transformed = (
        transform(name, df).withColumn("topic", lit(name))
        for name, df in streams.items()
    )
    return reduce(DataFrame.unionByName, transformed)


def _arrival_hour() -> Column:
    return floor_to("received_ms", HOUR_MS).alias(WINDOW)


def _arrival_day() -> Column:
    return floor_to("received_ms", DAY_MS).alias("day_start_ms")


def _leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _field_counts(name: str, data_type: DataType) -> Column:
    value = col(name)
    is_non_finite = is_negative = lit(False)
    if isinstance(data_type, NumericType):
        is_finite = finite(value.cast("double"))
        is_default = value == 0
        is_non_finite = ~is_finite
        is_negative = is_finite & (value < 0)
    elif isinstance(data_type, MapType):
        is_default = size(value) == 0
    else:
        is_default = value == ""
    return struct(
        lit(name).alias("field_name"),
        count("*").alias("records"),
        count_if(value.isNull()).alias("null_count"),
        count_if(is_default).alias("default_count"),
        count_if(is_non_finite).alias("non_finite_count"),
        count_if(is_negative).alias("negative_count"),
    )
