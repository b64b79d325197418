"""User analytics over stored events, in batch or by replaying them through a streaming job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.millis import is_on_time
from tidewatch.loads.segments import SegmentHistory
from tidewatch.loads.sessions import SessionTable
from tidewatch.models import behaviour, propensity
from tidewatch.operators import audience, identity, journeys
from tidewatch.plans.history import in_last_day, report_model_metrics
from tidewatch.rules import DEFAULT_RULES
from tidewatch.sources.schemas import USER_EVENTS
from tidewatch.sources.tables import read_table
from tidewatch.storage import materialize, work_folder
from tidewatch.streaming import carts
from tidewatch.streaming.checks import CheckResults, record_checks
from tidewatch.streaming.progress import late_record_count
from tidewatch.streaming.replay import catch_up, replay

_log = logging.getLogger(__name__)


def user_event_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming checks for purchases, logins, delivery lag and invalid events."""
    run = catch_up(spark, data_dir, [USER_EVENTS], record_checks(USER_EVENTS))
    findings = CheckResults(run.output, USER_EVENTS).findings()
    return findings.select("record_id", "finding", "user_id", "lag_ms", "detail")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by shared session IDs into one visitor identity."""
    return identity.build_identity_clusters(_read_user_events(spark, data_dir))


def audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users and buyers per combination of day, country and device from stored sketches."""
    summaries_path = work_folder(spark, "audience-summaries").path
    audience.audience_summaries(_read_user_events(spark, data_dir)).write.parquet(
        summaries_path
    )
    return audience.audience_rollup(spark.read.parquet(summaries_path))


def _read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_EVENTS)
