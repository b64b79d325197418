"""Joins between rows and per-key aggregates when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def look_up(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``summaries`` on ``keys`` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) only handles skew when both sides of a join read directly from a
    shuffle. Summaries just grouped by the join keys are not shuffled again, which would send all
    rows of a hot key to one task. Adding the keys' hash as a join key forces that shuffle. Spark
    still broadcasts the summaries instead if they are small enough.
    """
    left, right = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (rows, summaries)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
