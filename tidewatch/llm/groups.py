"""Helpers for applying Arrow functions to row groups of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.session import parallelism


def group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed for ``total_size``, with at least one per parallel task."""
    return max(-(-total_size // group_size), parallelism(spark))


def get_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that this session expects."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group ``df`` by ``key``, apply ``func`` to each group and cast the result to ``schema``."""
    arrow_schema = get_arrow_schema(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: func(group).cast(arrow_schema), schema
    )
