"""Forecast a symbol's volatility over its next block of prices."""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import period_index
from tidewatch.functions.values import ColumnLike
from tidewatch.operators.series import (
    Series,
    apply_with_lookback,
    with_running_totals,
    with_previous,
)
from tidewatch.operators.stocks import symbol_series
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.storage import Folder

# Scores are modelled as ln(score + _LOG_OFFSET), so the log is finite for a score of zero.
_LOG_OFFSET = 1e-4
_LOOKBACK_BLOCKS = 5


def build_price_blocks(ticks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Split each symbol's ticks into complete, consecutive blocks and compute their volatility.

    ``typical_step`` is the mean of the block's log-scaled absolute returns. Unlike the volatility
    score, it is robust to a single bad tick, which makes it a better predictor of the next block.
    """
    block_size = rules.volatility_prices
    series = symbol_series(ticks)
    lagged = with_previous(series.sliced(ticks), series, "price")
    index = col("tick_no") - 1
    prev_price = col("previous_price")
    abs_return = when(
        index % block_size > 0, F.abs(col("price") - prev_price) / prev_price
    )
    return (
        with_running_totals(
            lagged.withColumn("tick_no", lit(1).cast("bigint")),
            series,
            MergeableAggregates(tick_no=F.sum),
        )
        .groupBy("symbol", period_index(index, block_size).alias("block_no"))
        .agg(
            count("*").alias("tick_count"),
            F.min("event_ms").alias("start_ms"),
            avg(abs_return).alias("volatility_score"),
            avg(when(abs_return.isNotNull(), _log_scale(abs_return))).alias(
                "typical_step"
            ),
        )
        .filter(col("tick_count") == block_size)
        .drop("tick_count")
    )


def with_lag_features(blocks: DataFrame) -> DataFrame:
    """Add ``previous_score`` and lag features (``signals``), dropping each symbol's first block."""

    def add_lag_columns(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        previous_score = lag("volatility_score").over(window_spec)
        features = array(
            _log_scale(previous_score),
            lag("typical_step").over(window_spec),
            avg("typical_step").over(window_spec.rowsBetween(-_LOOKBACK_BLOCKS, -1)),
        )
        return df.withColumns({"previous_score": previous_score, "signals": features})

    series = Series.balanced(blocks, ["symbol"], ["block_no"])
    return apply_with_lookback(
        blocks, series, _LOOKBACK_BLOCKS, add_lag_columns
    ).filter(col("block_no") > 0)


def train(examples: DataFrame, folder: Folder) -> None:
    """Fit a log-scale linear model and save it to ``folder``. Does nothing if the input is empty."""
    labelled = _with_features(examples).withColumn(
        "label", _log_scale("volatility_score")
    )
    if not examples.isEmpty():
        LinearRegression(solver="normal", regParam=1e-6).fit(labelled).save(folder.path)


def forecast(examples: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``forecast``, falling back to the previous score if ``folder`` has no model."""
    if not folder.exists():
        return examples.withColumn("forecast", _cap_score("previous_score"))
    predictions = LinearRegressionModel.load(folder.path).transform(
        _with_features(examples)
    )
    score = greatest(_cap_score(exp("prediction") - _LOG_OFFSET), lit(0.0))
    return predictions.select(*examples.columns, score.alias("forecast"))


def quality(forecasts: DataFrame, is_test: Column) -> dict[str, float | None]:
    """Return log-scale test RMSE for the model and a baseline regression on the previous score."""
    actual = _log_scale("volatility_score")
    previous = _log_scale("previous_score")
    intercept, slope = (
        forecasts.filter(~is_test)
        .agg(regr_intercept(actual, previous), regr_slope(actual, previous))
        .first()
    )

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - actual) ** 2))

    metrics = forecasts.filter(is_test).agg(
        count("*").alias("blocks"),
        rmse(_log_scale("forecast")).alias("rmse"),
        rmse(previous * slope + intercept).alias("baseline_rmse"),
    )
    return metrics.first().asDict()


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("signals"))


def _log_scale(score: ColumnLike) -> Column:
    return log(_cap_score(score) + _LOG_OFFSET)


def _cap_score(score: ColumnLike) -> Column:
    """Cap the score to keep it finite for the model, as extreme prices can overflow it."""
    return least(score, lit(sys.float_info.max))
