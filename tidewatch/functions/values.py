"""Column predicates and arithmetic that safely handle null, NaN, infinity and zero."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnan,
    lit,
    map_entries,
    sort_array,
    transform,
    try_divide,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnLike) -> Column:
    return as_column(text) != ""


def coalesce_empty(text: ColumnLike) -> Column:
    return coalesce(text, lit(""))


def coalesce_zero(number: ColumnLike) -> Column:
    return coalesce(number, lit(0))


def holds(condition: ColumnLike) -> Column:
    """Coalesce a null ``condition`` to false so it can be safely negated."""
    return coalesce(condition, lit(False))


def finite(number: ColumnLike) -> Column:
    return F.abs(number) < math.inf


def exceeds(number: ColumnLike, threshold: float) -> Column:
    """Return ``number > threshold``, but false for NaN, which Spark orders above every number."""
    return (as_column(number) > threshold) & ~isnan(number)


def is_out_of_range(number: ColumnLike, bounds: Sequence[float]) -> Column:
    low, high = bounds
    return (as_column(number) < low) | exceeds(number, high)


def percent_change(before: ColumnLike, after: ColumnLike) -> Column:
    """Return the percent change from ``before`` to ``after``, or null if ``before`` is zero."""
    return try_divide(as_column(after) - as_column(before), before) * 100


def format_map_entries(map_col: ColumnLike) -> Column:
    """Format a map as ``key=value`` strings sorted by key; a null value yields only the key."""
    return transform(
        sort_array(map_entries(map_col)),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
