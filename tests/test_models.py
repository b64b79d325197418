"""Tests for trained models against reference implementations and held-out data."""

import json
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, records, run_reference_sql
from tests.support.rows import (
    make_event,
    make_dataframe,
    make_report,
    read_parquet_rows,
    values,
)
from tidewatch.models import propensity, volatility, weather_outliers
from tidewatch.operators import stocks
from tidewatch.plans.catalog import queries
from tidewatch.sources.tables import read_table
from tidewatch.storage import shared_root

QUERIES = queries()


@pytest.fixture(params=["large_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def read_latest_quality_report(spark, model_name: str) -> dict:
    report_paths = Path(urlparse(shared_root(spark)).path).glob(
        f"{model_name}-*/quality.json"
    )
    return json.loads(
        max(report_paths, key=lambda file: file.stat().st_mtime).read_text()
    )


def test_propensity_uses_only_early_events_and_handles_empty_or_single_class_data(
    spark, folder
):
    sessions = {
        "short": ["CLICK"] * 3,
        "long": ["CLICK"] * 3 + ["ADD_TO_CART"] * 4 + ["PURCHASE"],
    }
    rows = [
        make_event(n, t, session_id=name)
        for name in sessions
        for n, t in enumerate(sessions[name])
    ]
    features_df = propensity.build_session_features(
        make_dataframe(spark, "user_events", rows)
    )
    (_, short_features), (_, long_features) = values(
        features_df, "purchased", "signals"
    )
    assert short_features == long_features
    for condition, probability in {
        "false": 0.0,
        "NOT purchased": 0.0,
        "purchased": 1.0,
    }.items():
        propensity.train(features_df.where(condition), folder / condition)
        scored_df = propensity.score(features_df, folder / condition)
        assert values(scored_df, "probability") == pytest.approx(
            [probability] * 2, abs=1e-3
        )


def test_volatility_forecast_outperforms_linear_baseline(spark, large_dir, any_slicing):
    forecasts = QUERIES["volatility_forecast"](spark, large_dir)
    assert_same_rows(
        forecasts.drop("forecast"), run_reference_sql("volatility_blocks", large_dir)
    )

    forecasts_pdf = pd.DataFrame(records(forecasts))
    log_scores = np.log(
        forecasts_pdf[["previous_score", "volatility_score", "forecast"]] + 1e-4
    )
    train_pdf = log_scores[~forecasts_pdf.is_test]
    test_pdf = log_scores[forecasts_pdf.is_test]
    baseline = np.poly1d(
        np.polyfit(train_pdf.previous_score, train_pdf.volatility_score, 1)
    )
    errors = {
        "rmse": test_pdf.forecast - test_pdf.volatility_score,
        "baseline_rmse": baseline(test_pdf.previous_score) - test_pdf.volatility_score,
    }
    rmse = {name: np.sqrt(np.mean(error**2)) for name, error in errors.items()}
    assert (forecasts_pdf.forecast >= 0).all() and rmse["rmse"] < rmse["baseline_rmse"]
    report = read_latest_quality_report(spark, "volatility-forecast")
    assert report == pytest.approx({**rmse, "blocks": len(test_pdf)})


def test_forecast_without_model_falls_back_to_previous_score(spark, odd_dir, folder):
    ticks = stocks.filter_valid_ticks(read_table(spark, odd_dir, "stock_prices"))
    features_df = volatility.with_lag_features(volatility.build_price_blocks(ticks))
    volatility.train(features_df.limit(0), folder / "model")
    pairs = values(
        volatility.forecast(features_df, folder / "model"), "forecast", "previous_score"
    )
    assert pairs and all(forecast == previous for forecast, previous in pairs)


def test_weather_outlier_scores_are_mahalanobis_distances(spark, tables):
    reports = pd.DataFrame(read_parquet_rows(tables, "weather_reports")).set_index(
        "record_id"
    )
    measures = reports[list(weather_outliers.MEASURES)].astype(float)
    is_valid = np.isfinite(measures).all(axis=1) & (reports.station_id != "")
    expected = []
    for station, station_pdf in measures[is_valid].groupby(reports.station_id):
        if (
            len(station_pdf) >= 30
            and np.linalg.det(station_pdf.corr().fillna(0)) > 1e-6
        ):
            centred = (station_pdf - station_pdf.mean()).to_numpy()
            scores = np.sqrt(
                (centred @ np.linalg.inv(station_pdf.cov()) * centred).sum(axis=1)
            ).tolist()
            expected += [
                {
                    "record_id": i,
                    "station_id": station,
                    "outlier_score": s,
                    "is_outlier": s > 4,
                }
                for i, s in zip(station_pdf.index, scores)
            ]
    assert expected
    assert_same_rows(QUERIES["weather_outlier_model"](spark, tables), expected)
