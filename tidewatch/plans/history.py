"""Helpers for splitting historical data for loads and model evaluation."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidewatch.functions.millis import DAY_MS
from tidewatch.storage import Folder
from tidewatch.streaming.deployment import newest_arrival_ms

_log = logging.getLogger(__name__)


def in_last_day(df: DataFrame, time_col: str) -> Column:
    """Return whether ``time_col`` is less than 24 hours before the latest arrival in ``df``."""
    return col(time_col) > (newest_arrival_ms(df) or 0) - DAY_MS


def report_model_metrics(folder: Folder, metrics: Mapping[str, float | None]) -> None:
    """Log a model's holdout metrics and save them alongside the model."""
    _log.info("quality of the model in %s: %s", folder.path, metrics)
    (folder / "quality.json").write_text(json.dumps(metrics))
