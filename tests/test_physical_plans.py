"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from tidewatch.loads.messages import decoded_table
from tidewatch.operators.lookups import look_up
from tidewatch.operators.messages import decode_stream
from tidewatch.plans.catalog import queries
from tidewatch.session import temporary_settings
from tidewatch.sources.registry import load_registry
from tidewatch.sources.tables import read_table

QUERIES = queries()


def get_physical_plan(df, capsys) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "stock_moving_average_alerts",
        "volume_surge_alerts",
        "stock_volatility",
        "battery_depletion_forecast",
        "weather_station_hourly",
    ],
)
def test_unskewed_query_uses_one_shuffle_and_no_python_udfs(
    spark, data_dir, capsys, name
):
    plan = get_physical_plan(QUERIES[name](spark, data_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search(
        "SinglePartition|Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    ("name", "scans", "exchanges"),
    [
        ("stock_moving_average_alerts", 2, 3),
        ("stock_volatility", 2, 3),
        ("sensor_weather_calibration", 4, 4),
    ],
)
def test_splitting_skewed_keys_adds_bounded_scans_and_shuffles(
    spark, one_cell_dir, capsys, tiny_slices, name, scans, exchanges
):
    plan = get_physical_plan(QUERIES[name](spark, one_cell_dir), capsys)
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange hashpartitioning") <= exchanges
    assert "SinglePartition" not in plan


def test_topic_decoding_uses_one_python_udf_and_one_shuffle(
    spark, data_dir, folder, capsys
):
    messages = read_table(spark, data_dir, "topic_messages")
    records = decode_stream(messages, load_registry(spark, data_dir), "stock_prices")
    plan = get_physical_plan(
        decoded_table(folder, "stock_prices").distinct(records), capsys
    )
    assert plan.count("ArrowEvalPython") == plan.count("Exchange hashpartitioning") == 1


def test_aqe_splits_skewed_lookup_join(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(30_000).selectExpr("if(id % 10 = 0, id, 0) AS key", "id")
    with temporary_settings(spark, skew_join_settings):
        joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df, capsys)
