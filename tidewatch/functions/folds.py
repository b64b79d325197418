"""Mergeable aggregates.

A *partial aggregate* is a row that summarises one or more records, for example as a count and a
sum. Merging partials produces another partial with the same schema, so one definition works for
single records, per-minute pre-aggregates, streaming state and running totals.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regr_sxy,
    sqrt,
    try_divide,
    when,
)

from tidewatch.functions.values import ColumnLike, as_column, coalesce_zero

Aggregate = Callable[[str], Column]


class MergeableAggregates:
    """Per-column aggregates that can be reapplied to partial results, such as sum, min and max."""

    def __init__(self, **aggregates: Aggregate):
        self.aggregates = aggregates

    def including(self, **aggregates: Aggregate) -> Self:
        """Return a copy with additional aggregate columns."""
        return type(self)(**self.aggregates, **aggregates)

    def total(self, grouped: GroupedData) -> DataFrame:
        """Merge the partial aggregates into one row per group."""
        return grouped.agg(
            *(expr.alias(name) for name, expr in self._columns().items())
        )

    def scan(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Replace each partial with the aggregate over its window frame."""
        return df.withColumns(
            {name: expr.over(window) for name, expr in self._columns().items()}
        )

    def add(self, df: DataFrame, other: Column) -> DataFrame:
        """Merge each row with the partial in struct ``other``, if any. Sum, min and max only."""
        merge_fns = {
            F.sum: lambda a, b: coalesce(a + b, a, b),
            F.min: least,
            F.max: greatest,
        }
        return df.withColumns(
            {
                name: merge_fns[agg](col(name), other[name])
                for name, agg in self.aggregates.items()
            }
        )

    def _columns(self) -> dict[str, Column]:
        return {name: agg(name) for name, agg in self.aggregates.items()}


class Moments(MergeableAggregates):
    """Count, mean and sum of squared deviations: ``reading_count``, ``mean_value``, ``scatter``."""

    @staticmethod
    def of(value: ColumnLike) -> dict[str, Column]:
        """Return the partial aggregate columns for a single value."""
        return {
            "reading_count": lit(1).cast("bigint"),
            "mean_value": as_column(value),
            "scatter": lit(0.0),
        }

    @staticmethod
    def std_dev() -> Column:
        """Return the sample standard deviation, which is exactly 0 for one value or equal values."""
        return coalesce_zero(sqrt(try_divide("scatter", col("reading_count") - 1)))

    def total(self, grouped: GroupedData) -> DataFrame:
        # Detect equal values explicitly: rounding errors in the merge can give a nonzero variance.
        min_mean = F.min("mean_value")
        constant_mean = when(min_mean == F.max("mean_value"), min_mean).alias(
            "mean_value"
        )
        sums_df = grouped.agg(
            constant_mean, *(expr.alias(name) for name, expr in self._columns().items())
        )
        return self._finished(sums_df, all_equal=col("mean_value").isNotNull())

    def scan(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Merge moments over the window frame, which must include the current row."""
        return self._finished(
            super().scan(df, window), all_equal=self._between_parts() == 0
        )

    def _columns(self) -> dict[str, Column]:
        weight = col("reading_count")
        value = col("mean_value")
        return {
            **super()._columns(),
            "reading_count": F.sum(weight),
            "scatter": F.sum("scatter"),
            "_sum": F.sum(weight * value),
            "_sum_comoment": regr_sxy(weight * value, value),
            "_weight_comoment": regr_sxy(weight, value),
        }

    @staticmethod
    def _between_parts() -> Column:
        """Compute ``sum(weight * (value - mean)^2)`` from Spark's centred co-moments.

        A naive sum of squares would lose precision when the variance is small and the mean large.
        """
        mean = col("_sum") / col("reading_count")
        return col("_sum_comoment") - mean * col("_weight_comoment")

    def _finished(self, sums_df: DataFrame, all_equal: Column) -> DataFrame:
        mean = col("_sum") / col("reading_count")
        between_sum_sq = when(all_equal, 0.0).otherwise(
            greatest(self._between_parts(), lit(0.0))
        )
        merged_columns = {
            "mean_value": when(all_equal, col("mean_value")).otherwise(mean),
            "scatter": col("scatter") + between_sum_sq,
        }
        return sums_df.withColumns(merged_columns).drop(
            "_sum", "_sum_comoment", "_weight_comoment"
        )


MOMENTS = Moments()
