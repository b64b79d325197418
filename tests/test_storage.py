"""Tests for intermediate result storage and session configuration."""

from types import SimpleNamespace

import pytest

from tidewatch.session import run_concurrently, temporary_settings
from tidewatch.storage import CHECKPOINT_DIR_CONF, materialize, shared_root


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Create a fake cluster session whose SparkContext has no checkpoint directory."""
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_root_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({CHECKPOINT_DIR_CONF: "hdfs:///shared/"})
    assert shared_root(session) == "hdfs:///shared/tidewatch-app-1"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        shared_root(make_fake_cluster_session({}))


def test_materialized_rows_are_read_from_shared_root(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        shared_root(spark).rpartition("/")[2] in file for file in files
    )


def test_temporary_settings_are_reverted(spark):
    timezone_key = "spark.sql.session.timeZone"
    unset_key = "spark.tidewatch.example"
    original_timezone = spark.conf.get(timezone_key)
    with temporary_settings(spark, {timezone_key: "UTC", unset_key: "1"}):
        assert (spark.conf.get(timezone_key), spark.conf.get(unset_key)) == ("UTC", "1")
    assert (spark.conf.get(timezone_key), spark.conf.get(unset_key, None)) == (
        original_timezone,
        None,
    )


def test_run_concurrently_raises_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
