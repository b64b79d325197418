"""Stock analytics over stored ticks, in batch or by replaying them through a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.functions.millis import MINUTE_MS, is_on_time
from tidewatch.loads.bars import BarTable
from tidewatch.models import volatility
from tidewatch.operators import smoothing, stocks
from tidewatch.plans.history import in_last_day, report_model_metrics
from tidewatch.rules import DEFAULT_RULES
from tidewatch.sources.schemas import STOCK_PRICES
from tidewatch.sources.tables import read_table
from tidewatch.storage import materialize, work_folder
from tidewatch.streaming.checks import CheckResults, record_checks
from tidewatch.streaming.replay import catch_up, replay


def stock_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming checks for invalid prices, high volumes and wide spreads."""
    run = catch_up(spark, data_dir, [STOCK_PRICES], record_checks(STOCK_PRICES))
    findings = CheckResults(run.output, STOCK_PRICES).findings()
    return findings.select("record_id", "finding", "symbol", "event_ms", "observed")


def stock_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean price over five-minute sliding windows."""
    return stocks.compute_moving_averages(
        stocks.closing_panes(_read_valid_ticks(spark, data_dir))
    )


def stock_moving_average_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every moving average update, including non-alerting ones, for threshold tuning."""
    ticks = _read_valid_ticks(spark, data_dir)
    return stocks.compute_running_averages(ticks, stocks.symbol_series(ticks))


def stock_moving_average_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that, in event-time order, open a window or move its mean price by over 5%."""
    ticks = _read_valid_ticks(spark, data_dir)
    return stocks.detect_moving_average_alerts(ticks, stocks.symbol_series(ticks))


def volume_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with over three times their minute's running mean volume, in event-time order."""
    ticks = _read_valid_ticks(spark, data_dir)
    return stocks.detect_volume_surges(ticks, stocks.symbol_series(ticks)).drop("price")


def stock_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's rolling volatility over its symbol's last twenty prices."""
    ticks = _read_valid_ticks(spark, data_dir)
    return stocks.with_volatility(ticks, stocks.symbol_series(ticks)).select(
        "record_id", "symbol", "event_ms", "price_count", "volatility_score", "is_high"
    )


def stock_exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average at each tick and flag price jumps away from it."""
    ticks = _read_valid_ticks(spark, data_dir)
    return smoothing.exponential_moving_average(
        ticks, stocks.symbol_series(ticks)
    ).select("record_id", "symbol", "event_ms", "price", "smoothed_price", "is_jump")


def stock_spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily liquidity by symbol and venue."""
    return stocks.summarize_spreads(_read_valid_ticks(spark, data_dir))


def surge_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the surge rule by measuring the price change in the five minutes after each alert."""
    ticks = _read_valid_ticks(spark, data_dir)
    surges = stocks.detect_volume_surges(ticks, stocks.symbol_series(ticks))
    return stocks.compute_price_impact(materialize(surges), ticks)


def price_bars_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly bars from on-time ticks, then merge in the late-arriving ticks."""
    ticks = _read_valid_ticks(spark, data_dir)
    on_time = is_on_time(DEFAULT_RULES.lateness_ms)
    bar_table = BarTable(work_folder(spark, "price-bars"))
    bar_table.add(ticks.filter(on_time))
    bar_table.add(ticks.filter(~on_time), late=True)
    return bar_table.read().drop("last_volume", "average_volume")


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility for each block of twenty prices, holding out the last day for testing."""
    is_test = in_last_day(read_table(spark, data_dir, STOCK_PRICES), "start_ms")
    blocks = materialize(
        volatility.build_price_blocks(_read_valid_ticks(spark, data_dir))
    )
    features = materialize(
        volatility.with_lag_features(blocks).withColumn("is_test", is_test)
    )
    folder = work_folder(spark, "volatility-forecast")
    volatility.train(features.filter(~col("is_test")), folder / "model")
    forecasts = volatility.forecast(features, folder / "model")
    report_model_metrics(folder, volatility.quality(forecasts, col("is_test")))
    score_cols = ("previous_score", "volatility_score", "forecast")
    return forecasts.select("symbol", "block_no", "start_ms", "is_test", *score_cols)


def _read_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.filter_valid_ticks(read_table(spark, data_dir, STOCK_PRICES))
