"""Start and monitor streaming jobs as a group."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql.streaming import StreamingQuery

from tidewatch.session import SHUFFLE_PARTITIONS, parallelism, temporary_settings
from tidewatch.streaming.deployment import Deployment, Flow, Job
from tidewatch.streaming.progress import (
    TRACK_STATE_ROWS_CONF,
    PROGRESS_FOLDER,
    RUN_SEPARATOR,
    ProgressRecorder,
)

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Unless the session sets a provider, state is stored off-heap in RocksDB. Each trigger uploads
# only its changelog, a stream-stream join keeps its four state stores in one database, and row
# count tracking is disabled because it requires a lookup before every write.
_ROCKSDB_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    TRACK_STATE_ROWS_CONF: "false",
}


def run_jobs(
    deployment: Deployment,
    *jobs: Job,
    on_running: Callable[[list[StreamingQuery]], None] | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Run ``jobs`` from their checkpoints until all have terminated or ``stop`` is set.

    ``on_running`` is called once all of them have started. If one fails, the others are stopped
    and its error is raised. Without a trigger interval, upstream flows run to completion first.
    """
    flows = list(_distinct_flows(deployment, jobs))
    if deployment.trigger_seconds is None and any(flow.is_upstream for flow in flows):
        _run_flows(deployment, [flow for flow in flows if flow.is_upstream], None, stop)
        flows = [flow for flow in flows if not flow.is_upstream]
    _run_flows(deployment, flows, on_running, stop)


def _run_flows(
    deployment: Deployment,
    flows: list[Flow],
    on_running: Callable[[list[StreamingQuery]], None] | None,
    stop: threading.Event | None,
) -> None:
    run_id = uuid.uuid4().hex
    active_queries: dict[StreamingQuery, ProgressRecorder] = {}
    try:
        for flow in flows:
            query = _start_query(deployment, flow, run_id)
            active_queries[query] = ProgressRecorder(
                deployment.output, flow.name, query
            )
        _log.info("all jobs are running, as %d queries", len(active_queries))
        if on_running:
            on_running(list(active_queries))
        while active_queries and not (stop and stop.is_set()):
            for query, recorder in list(active_queries.items()):
                terminated = query.awaitTermination(_POLL_SECONDS)
                if dropped := recorder.record_new_reports():
                    raise RuntimeError(
                        f"{query.name} lost {dropped} rows that were on time, because its input "
                        "came further out of arrival order than arrival_skew_ms allows"
                    )
                if terminated:
                    del active_queries[query]
    finally:
        for query in active_queries:
            query.stop()


def _distinct_flows(deployment: Deployment, jobs: Iterable[Job]) -> Iterator[Flow]:
    """Yield the jobs' flows, deduplicated by name so that a shared flow runs only once."""
    seen_names = set()
    for flow in (flow for job in jobs for flow in job(deployment)):
        if flow.name not in seen_names:
            seen_names.add(flow.name)
            yield flow


def _start_query(deployment: Deployment, flow: Flow, run_id: str) -> StreamingQuery:
    checkpoint = deployment.state / "checkpoints" / flow.name
    if (
        not checkpoint.exists()
        and (deployment.output / PROGRESS_FOLDER / flow.name).names()
    ):
        # Batch IDs would restart from 0, so new batches would be skipped as duplicates.
        raise ValueError(
            f"{flow.name} has output but no state; use its state or a new output"
        )
    writer = (
        flow.stream.writeStream.queryName(f"{flow.name}{RUN_SEPARATOR}{run_id}")
        .outputMode(flow.output_mode)
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(flow.handle)
    )
    if deployment.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{deployment.trigger_seconds} seconds")
    with temporary_settings(deployment.spark, _get_query_settings(deployment)):
        return writer.start()


def _get_query_settings(deployment: Deployment) -> dict[str, str]:
    """Return the settings that a query inherits from the session at startup."""
    spark = deployment.spark
    defaults = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_DEFAULTS
    )
    return {
        **{key: spark.conf.get(key, None) or value for key, value in defaults.items()},
        SHUFFLE_PARTITIONS: str(parallelism(spark)),
        # State eviction can wait for the next non-empty micro-batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # A micro-batch is cached for only seconds, so compression isn't worth the cost.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        **deployment.spark_settings,
    }
