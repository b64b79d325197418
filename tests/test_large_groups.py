"""Tests for operators on groups that are too large to process at once."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.inspection import count_operator_output_rows
from tests.support.rows import make_dataframe, make_report, values, write_table
from tidewatch.operators.components import connected_components
from tidewatch.operators.neighbours import compare_with_neighbours
from tidewatch.plans.catalog import queries
from tidewatch.session import temporary_settings
from tidewatch.sources.tables import read_table

QUERIES = queries()


@pytest.fixture
def tiny_arrow_batches(spark):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


def test_smoothing_continues_across_arrow_batches(
    spark, odd_dir, tiny_arrow_batches, any_slicing
):
    name = "stock_exponential_average"
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


def test_connected_components_of_chain_star_and_pair(spark, tiny_arrow_batches):
    chain = Random(2).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(1_000, 1_300)),
        (-1, -2),
    ]
    components = defaultdict(list)
    labels = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    for node, component in values(labels, "node", "component"):
        components[component].append(node)
    assert list(components.values()) == [
        [-2, -1],
        list(range(600)),
        list(range(1_000, 1_300)),
    ]


def test_neighbour_check_on_dense_station_clusters(spark, tmp_path):
    rng = Random(4)
    clusters = [
        (45.0, 179.99, 0.02),
        (45.1, -179.8, 0.1),
        (-89.9, 0.0, 0.05),
        (0.0, 0.0, 0.0),
    ]
    rows = []
    for i in range(1_200):
        centre_lat, centre_lon, extent = rng.choice(clusters)
        longitude = (centre_lon + rng.uniform(-extent, extent) + 180) % 360 - 180
        geo = {
            "latitude": centre_lat + rng.uniform(-extent, extent),
            "longitude": longitude,
        }
        rows.append(
            make_report(0, round(rng.gauss(15, 8), 1), station_id=f"s{i}", geo=geo)
        )
    write_table(tmp_path, "weather_reports", rows)
    name = "weather_neighbour_check"
    assert_matches_sql(QUERIES[name](spark, str(tmp_path)), name, tmp_path)


def test_neighbour_join_scales_subquadratically(spark):
    rng = Random(5)

    def make_station_report(index: int) -> dict:
        geo = {"latitude": rng.random() / 2, "longitude": rng.random() / 2}
        return make_report(0, rng.gauss(15, 8), station_id=f"s{index}", geo=geo)

    def count_joined_rows(num_stations: int) -> int:
        reports = make_dataframe(
            spark, "weather_reports", map(make_station_report, range(num_stations))
        )
        return count_operator_output_rows(compare_with_neighbours(reports), "Join")

    assert count_joined_rows(4_000) < 3.4 * count_joined_rows(2_000)
