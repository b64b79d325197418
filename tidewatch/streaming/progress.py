"""Per-trigger progress metrics for all running streaming queries."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    substring_index,
    try_divide,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tidewatch.storage import Folder

PROGRESS_FOLDER = "progress"
# Separates the flow name from the run id in a query name.
RUN_SEPARATOR = "@"
# Set this session config to "true" to report ``state_rows``, at some performance cost.
TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

_REPORT_SCHEMA = """
    name string, batchId bigint, timestamp timestamp, numInputRows bigint,
    durationMs struct<triggerExecution: bigint>,
    stateOperators array<struct<
        numRowsTotal: bigint, memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>,
    sources array<struct<metrics: struct<maxOffsetsBehindLatest: string>>>,
    observedMetrics map<string, struct<
        records: bigint, late_records: bigint, newest_arrival_ms: bigint>>
"""


class ProgressRecorder:
    """Writes a query's progress report for each trigger to a JSON file."""

    def __init__(self, output: Folder, flow_name: str, query: StreamingQuery):
        self._folder = output / PROGRESS_FOLDER / flow_name
        # Each PySpark progress object costs about a thousand JVM calls; fetching its JSON costs one.
        self._query = query._jsq
        self._recorded_batch = -1
        self._folder.create()

    def record_new_reports(self) -> int:
        """Write new progress reports and return their total of rows dropped by the watermark."""
        reports = self._query.recentProgress()
        newest_first = (reports[index] for index in reversed(range(len(reports))))
        new_reports = takewhile(
            lambda report: report.batchId() > self._recorded_batch, newest_first
        )
        # Skip idle reports, which refer to a batch that has not run yet.
        batch_reports = [
            report
            for report in new_reports
            if report.durationMs().containsKey("addBatch")
        ]
        for report in reversed(batch_reports):
            self._recorded_batch = report.batchId()
            report_file = self._folder / f"{self._recorded_batch}.json"
            if not report_file.exists():
                report_file.write_text(report.json())
        state_operators = (
            operator for report in batch_reports for operator in report.stateOperators()
        )
        return sum(operator.numRowsDroppedByWatermark() for operator in state_operators)


def read_progress(output: Folder) -> DataFrame:
    """Read the progress metrics, with one row per flow and trigger.

    Lag is reported as ``behind_ms``, the age of the newest record read, and for Kafka sources as
    ``offsets_behind``. ``tapped_records`` holds the row count at each ``observe()`` call in the
    flow, and ``late_records`` counts the input records that exceeded the allowed lateness.
    """
    reader = output.spark.read.schema(_REPORT_SCHEMA).option(
        "recursiveFileLookup", True
    )
    observations = map_values("observedMetrics")
    duration_ms = col("durationMs.triggerExecution")
    offsets_behind = col("sources.metrics.maxOffsetsBehindLatest").cast("array<bigint>")
    return reader.json((output / PROGRESS_FOLDER).path).select(
        substring_index("name", RUN_SEPARATOR, 1).alias("flow"),
        col("batchId").alias("batch_id"),
        unix_millis("timestamp").alias("started_ms"),
        duration_ms.alias("processing_ms"),
        col("numInputRows").alias("input_rows"),
        try_divide(col("numInputRows") * 1000, duration_ms).alias("rows_per_second"),
        (unix_millis("timestamp") - array_max(observations["newest_arrival_ms"])).alias(
            "behind_ms"
        ),
        array_max(offsets_behind).alias("offsets_behind"),
        _sum_counts(col("stateOperators.numRowsTotal")).alias("state_rows"),
        _sum_counts(col("stateOperators.memoryUsedBytes")).alias("state_bytes"),
        _sum_counts(col("stateOperators.numRowsDroppedByWatermark")).alias(
            "dropped_by_watermark"
        ),
        _sum_counts(observations["late_records"]).alias("late_records"),
        map_from_arrays(map_keys("observedMetrics"), observations["records"]).alias(
            "tapped_records"
        ),
    )


def late_record_count(output: Folder) -> int:
    """Return the number of records that exceeded the allowed lateness, summed over all flows."""
    return read_progress(output).agg(F.sum("late_records")).first()[0] or 0


def _sum_counts(counts: Column) -> Column:
    return aggregate(
        array_compact(counts), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
