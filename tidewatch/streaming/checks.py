"""Streaming jobs for data quality checks and ingest metrics on decoded records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import checks, quality
from tidewatch.session import run_concurrently
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sinks.writes import DAY, read_batches, write_batch
from tidewatch.sources.schemas import STREAMS
from tidewatch.storage import Folder, cached
from tidewatch.streaming.deployment import Deployment, Flow, Job, window_upsert_flow


class CheckResults:
    """The output tables of ``record_checks`` for one stream."""

    def __init__(self, output: Folder, stream: str):
        self.findings_folder = output / "findings" / stream
        self.quarantine_folder = output / "rejected-records" / stream
        self.counts_folder = output / "outcome-counts" / stream

    def findings(self) -> DataFrame:
        return read_batches(self.findings_folder)

    def quarantine(self) -> DataFrame:
        return read_batches(self.quarantine_folder)

    def counts(self) -> DataFrame:
        """Return a single row with the total accepted and rejected record counts."""
        return read_batches(self.counts_folder).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
        )


def record_checks(stream: str) -> Job:
    """Build a job that writes a stream's findings, quarantines rejects and counts outcomes."""

    def build_flows(deployment: Deployment) -> list[Flow]:
        results = CheckResults(deployment.output, stream)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                findings_df = checks.run_checks(batch_df, stream, deployment.rules)
                rejected_df = checks.rejected_records(batch_df, stream)
                counts_df = checks.outcome_counts(batch_df, stream)
                write_batch(findings_df, results.findings_folder, batch_id)
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: write_batch(
                        rejected_df, results.quarantine_folder, batch_id
                    ),
                    lambda: write_batch(counts_df, results.counts_folder, batch_id),
                )

        return [
            Flow(
                f"check-{stream}",
                deployment.arrivals(stream, ordered=False),
                process_batch,
            )
        ]

    return build_flows


def ingest_metrics(deployment: Deployment) -> list[Flow]:
    """Upsert each stream's per-minute record count, errors and lag into ``metrics_table``."""
    streams = {
        stream: deployment.arrivals(stream, watermark=True) for stream in STREAMS
    }
    metrics_df = quality.ingest_metrics(streams, deployment.rules)
    return [
        window_upsert_flow(
            "ingest-metrics", metrics_df, metrics_table(deployment.output), "topic"
        )
    ]


def metrics_table(output: Folder) -> VersionedTable:
    return VersionedTable(output / "ingest-metrics", [DAY])
