"""Search interest in stocks, in batch or by replaying history through the streaming job."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.millis import is_on_time
from tidewatch.operators import stocks
from tidewatch.rules import DEFAULT_RULES
from tidewatch.sources.schemas import STOCK_PRICES, USER_EVENTS
from tidewatch.sources.tables import read_table
from tidewatch.streaming.replay import replay


def _read_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stocks.filter_valid_ticks(read_table(spark, data_dir, STOCK_PRICES))
