"""Long-running streaming services, configured from a single TOML file."""

import threading
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.loads.publishing import DEFAULT_MAX_MESSAGE_BYTES
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sinks.feeds import TopicFeedSink
from tidewatch.sources.kafka import KafkaCluster
from tidewatch.sources.registry import SchemaRegistry, load_registry, topic_names
from tidewatch.sources.schemas import STREAMS, TOPIC_MESSAGES
from tidewatch.sources.tables import max_out_of_order_ms, watch_table
from tidewatch.storage import Folder
from tidewatch.streaming import (
    analytics,
    carts,
    checks,
    dashboards,
    messages,
    rates,
    sensors,
    stocks,
    users,
)
from tidewatch.streaming.deployment import Deployment, Flow, Job
from tidewatch.streaming.runner import run_jobs

_JOBS_WITH_OWN_INPUT = {"archive", "checks", "publish", "rate-alerts"}


@dataclass(frozen=True)
class ServiceConfig:
    """The settings of a service; ``conf/service.toml`` explains each."""

    output_dir: str
    state_dir: str
    input_dir: str | None = None
    from_raw_messages: bool = False
    arrival_as_event_time: bool = False
    brokers: KafkaCluster | None = None
    registry_url: str | None = None
    topics: Mapping[str, str] = field(default_factory=dict)
    consumer_group: str = "tidewatch"
    publish_to_brokers: bool = False
    max_message_bytes: int = DEFAULT_MAX_MESSAGE_BYTES
    feed_topics: Mapping[str, str] = field(default_factory=dict)
    trigger_seconds: float | None = None
    max_bytes_per_trigger: int | None = None
    arrival_skew_ms: int = 0
    join_lanes: int = 4
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        if not (self.input_dir or (self.brokers and self.registry_url)):
            raise ValueError("set input_dir, or both brokers and registry_url")
        if self.publish_to_brokers and not self.brokers:
            raise ValueError("publish_to_brokers needs brokers")

    @classmethod
    def load(cls, path: str | Path) -> "ServiceConfig":
        """Load a TOML file whose keys match this class's fields. Unknown keys raise an error."""
        settings = tomllib.loads(Path(path).read_text("utf-8"))
        rules = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.pop("rules", {}).items()
        }
        brokers = (
            KafkaCluster(**settings.pop("brokers")) if "brokers" in settings else None
        )
        return cls(**settings, brokers=brokers, rules=Rules(**rules))


class Service:
    """Connects the streaming jobs to the configured sources and sinks."""

    def __init__(self, spark: SparkSession, config: ServiceConfig):
        self._spark = spark
        self._config = config
        self._decodes = bool(config.brokers) or config.from_raw_messages
        self.deployment = Deployment(
            spark,
            self._open,
            output=Folder(spark, config.output_dir),
            state=Folder(spark, config.state_dir),
            rules=config.rules,
            feed_sink=(
                TopicFeedSink(config.brokers, config.feed_topics)
                if config.publish_to_brokers
                else None
            ),
            trigger_seconds=config.trigger_seconds,
            arrival_skew_ms=config.arrival_skew_ms,
            check_order=cache(self._check_order),
            join_lanes=config.join_lanes,
        )
        self.jobs: dict[str, Sequence[Job]] = {
            "analytics": list(analytics.JOBS.values()),
            "stock-alerts": [stocks.stock_alerts],
            "user-activity": [users.user_activity],
            "sensor-monitoring": [sensors.sensor_monitoring],
            "stock-interest": [stocks.stock_interest],
            "market-overview": [stocks.market_overview],
            "checks": [self._with_registry(messages.message_checks)],
            "decode": [self._with_registry(messages.record_landing)],
            "record-checks": [checks.record_checks(stream) for stream in STREAMS],
            "publish": [self._publishing],
            "archive": [messages.topic_archive],
            "dashboards": dashboards.JOBS,
            "ingest-metrics": [checks.ingest_metrics],
            "rate-alerts": [rates.rate_alerts],
            "latest-quotes": [stocks.latest_quotes],
            "closed-journeys": [users.closed_journeys],
            "unique-events": [users.unique_events],
            "active-users": [users.active_users],
            "abandoned-carts": [carts.abandoned_carts],
            "sensor-silences": [sensors.sensor_silences],
            "fleet-status": [sensors.fleet_status],
        }

    def run(self, *job_names: str, stop: threading.Event | None = None) -> None:
        """Run the named entries of ``jobs`` until they finish, one fails, or ``stop`` is set.

        If the source is raw messages, "decode" also runs when any job reads decoded records.
        """
        if unknown := set(job_names) - set(self.jobs):
            raise ValueError(
                f"unknown jobs {sorted(unknown)}; choose from {sorted(self.jobs)}"
            )
        if self._decodes and set(job_names) - _JOBS_WITH_OWN_INPUT:
            job_names = ("decode", *job_names)
        run_jobs(
            self.deployment,
            *(job for name in job_names for job in self.jobs[name]),
            stop=stop,
        )

    @cached_property
    def registry(self) -> SchemaRegistry:
        """The schema registry, loaded once. Restart the service to pick up new schema versions."""
        config = self._config
        if config.registry_url:
            return SchemaRegistry.from_service(config.registry_url, config.topics)
        return load_registry(self._spark, config.input_dir, config.topics)

    def _with_registry(self, job_factory: Callable[[SchemaRegistry], Job]) -> Job:
        """Wrap a job factory so that schemas are fetched lazily, only when the job runs."""
        return lambda deployment: job_factory(self.registry)(deployment)

    def _publishing(self, deployment: Deployment) -> list[Flow]:
        """Build flows that encode new records in the input tables and publish them as messages."""
        config = self._config
        brokers = config.brokers if config.publish_to_brokers else None
        job = messages.make_publishing_job(
            self.registry, config.max_message_bytes, brokers
        )
        return job(replace(deployment, source=self._watch))

    def _open(self, table: str) -> DataFrame:
        config = self._config
        if table == TOPIC_MESSAGES and config.brokers:
            topics = topic_names(config.topics).values()
            return config.brokers.subscribe(self._spark, topics, config.consumer_group)
        if table not in STREAMS:
            return self._watch(table)
        if self._decodes:
            # Read landed batches without a rate limit, since files within a batch are unordered.
            landing_dir = messages.records_folder(self.deployment.output)
            df = watch_table(self._spark, landing_dir.path, table)
        else:
            df = self._watch(table)
        if config.arrival_as_event_time:
            return df.withColumn("event_ms", col("received_ms"))
        return df

    def _watch(self, table: str) -> DataFrame:
        config = self._config
        if not config.input_dir:
            raise ValueError(f"reading {table} needs input_dir")
        return watch_table(
            self._spark, config.input_dir, table, config.max_bytes_per_trigger
        )

    def _check_order(self, table: str) -> None:
        """Raise if a rate-limited read of out-of-order backlog files would produce late data."""
        config = self._config
        if config.brokers or not config.max_bytes_per_trigger:
            return
        table = TOPIC_MESSAGES if self._decodes else table
        max_lag_ms = max_out_of_order_ms(self._spark, config.input_dir, table)
        if max_lag_ms > config.arrival_skew_ms:
            raise ValueError(
                f"the files of {table} are up to {max_lag_ms} ms out of arrival order; "
                "raise arrival_skew_ms to that, or unset max_bytes_per_trigger"
            )
