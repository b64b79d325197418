"""Skew-tolerant window computations over each key's ordered rows.

A plain SQL window sorts all rows of a key in one task. Here a hot key is split into consecutive
ranges, called *slices*, that are sorted independently. Each slice then receives the state it needs
from the preceding slices: merged aggregates (``with_running_totals``) or a few overlapping rows
(``apply_with_lookback``). The split points affect only load balancing, never the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import period_index
from tidewatch.operators.cuts import find_split_points, with_slice_index

SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class Series:
    """Partitioning by ``keys`` with a total ordering by the integer columns ``order``, all non-null.

    ``heavy`` is true for rows whose key is split. ``slicer`` adds the slice index, which is
    non-decreasing within a split key and 0 for all other keys. Both are ``None`` when no key is
    split.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    heavy: Column | None = None
    slicer: Callable[[DataFrame], DataFrame] | None = None
    backwards: bool = False

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Split the hot keys of ``df`` into slices of roughly equal size. Scans ``df`` once."""
        key_hash = xxhash64(*keys)
        split_points = find_split_points(df.select(*keys, *order), key_hash, order)
        if not split_points:
            return cls(tuple(keys), tuple(order))
        is_hot_key = key_hash.isin(sorted({point[0] for point in split_points}))

        def assign_slices(unsliced: DataFrame) -> DataFrame:
            return with_slice_index(
                unsliced, SLICE, [key_hash, *order], split_points, only_if=is_hot_key
            )

        return cls(tuple(keys), tuple(order), is_hot_key, assign_slices)

    @classmethod
    def by_period(cls, keys: Sequence[str], time_col: str, period_ms: int) -> "Series":
        """Split every key into fixed time periods. Expects one row per key and time step."""
        period = period_index(time_col, period_ms)
        return cls(
            tuple(keys), (time_col,), lit(True), lambda df: df.withColumn(SLICE, period)
        )

    @property
    def is_cut(self) -> bool:
        return self.slicer is not None

    @property
    def task_keys(self) -> tuple[str, ...]:
        """The partition columns: the keys, plus the slice index if any key is split."""
        return (*self.keys, SLICE) if self.is_cut else self.keys

    def per(self, *extra_keys: str) -> "Series":
        """Return a copy with the same slices, further partitioned by ``extra_keys``."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def reversed(self) -> "Series":
        """Return a copy with the same slices and the opposite sort order."""
        return replace(self, backwards=not self.backwards)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice index if needed. Chained steps that reuse it share one shuffle."""
        return self.slicer(df) if self.is_cut and SLICE not in df.columns else df

    def within_slice(self) -> WindowSpec:
        """Return an ordered window over one slice. Summary rows (null order columns) sort first."""
        return Window.partitionBy(*self.task_keys).orderBy(
            *map(self._sorted, self.order)
        )

    def across_slices(self, *order: str) -> WindowSpec:
        """Return an ordered window over a whole key. Use only with a few rows per slice."""
        return Window.partitionBy(*self.keys).orderBy(
            *map(self._sorted, (SLICE, *order))
        )

    def is_record(self) -> Column:
        """True for data rows, false for the summary rows prepended to a slice."""
        return col(self.order[-1]).isNotNull()

    def _sorted(self, name: str) -> Column:
        return desc_nulls_first(name) if self.backwards else asc_nulls_first(name)


def with_running_totals(
    df: DataFrame,
    series: Series,
    aggs: MergeableAggregates,
    ahead: MergeableAggregates | None = None,
) -> DataFrame:
    """Replace the columns of ``aggs`` with running aggregates per key, including the current row.

    The columns of ``ahead`` are instead aggregated over the key's rows after the current row.
    """
    sliced = result = series.sliced(df)
    scans = [(series, aggs, Window.currentRow)]
    if ahead:
        scans.append((series.reversed(), ahead, -1))
    for scan_series, scan_aggs, frame_end in scans:
        frame = scan_series.within_slice().rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        result = scan_aggs.scan(result, frame)
    if series.is_cut:
        # One column-pruned, pre-aggregated pass over the hot keys serves both scan directions.
        all_aggs = aggs.including(**ahead.aggregates) if ahead else aggs
        totals = all_aggs.total(sliced.filter(series.heavy).groupBy(*series.task_keys))
        for scan_series, scan_aggs, _ in scans:
            preceding_slices = scan_series.across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            totals = scan_aggs.scan(totals, preceding_slices)
        carryover = totals.select(
            *series.task_keys, struct(*all_aggs.aggregates).alias("_carried")
        )
        result = all_aggs.add(
            result.join(carryover, list(series.task_keys), "left"), col("_carried")
        )
    return result.select(*df.columns)


def with_running_distinct_count(
    df: DataFrame,
    series: Series,
    aggs: MergeableAggregates,
    distinct_col: str,
    output_col: str,
) -> DataFrame:
    """Compute running totals, plus a running distinct count of ``distinct_col`` as ``output_col``."""
    # Partition by the series' keys alone so that both steps share one shuffle.
    partitioned = series.sliced(df) if series.is_cut else df.repartition(*series.keys)
    count_agg = {output_col: F.sum}
    counted = with_running_totals(
        partitioned.withColumn(output_col, lit(1)),
        series.per(distinct_col),
        MergeableAggregates(**count_agg),
    )
    first_seen = counted.withColumn(output_col, (col(output_col) == 1).cast("bigint"))
    return with_running_totals(first_seen, series, aggs.including(**count_agg)).select(
        *df.columns, output_col
    )


def compute_slice_prefix_totals(
    totals: DataFrame, series: Series, aggs: MergeableAggregates
) -> DataFrame:
    """For each slice after a key's first, merge all preceding ``totals`` (a few rows per slice)."""
    key_window = series.across_slices()
    with_next_slice = totals.withColumn("_next_slice", lead(SLICE).over(key_window))
    running_totals = aggs.scan(
        with_next_slice,
        key_window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
    )
    last_of_slice = running_totals.filter(col("_next_slice") != col(SLICE))
    return last_of_slice.drop(SLICE).withColumnRenamed("_next_slice", SLICE)


def apply_with_lookback(
    df: DataFrame,
    series: Series,
    lookback_rows: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, window)``, which may read at most ``lookback_rows`` preceding rows.

    Each slice is temporarily padded with copies of the ``lookback_rows`` rows before it.
    """
    if not series.is_cut:
        return transform(df, series.within_slice())
    sliced = series.sliced(df)
    slice_tails = limit_per_partition(
        sliced.filter(series.heavy), series.reversed().within_slice(), lookback_rows
    )
    later_slices = collect_set(SLICE).over(
        series.across_slices(*series.order).rowsBetween(1, lookback_rows)
    )
    overlap = (
        slice_tails.withColumn("_borrowers", array_remove(later_slices, col(SLICE)))
        .withColumn(SLICE, explode("_borrowers"))
        .select(*sliced.columns, lit(True).alias("_borrowed"))
    )
    padded = sliced.unionByName(overlap, allowMissingColumns=True)
    result = transform(padded, series.within_slice())
    helper_cols = {SLICE, "_borrowed"} - set(df.columns)
    return result.filter(col("_borrowed").isNull()).drop(*helper_cols)


def with_previous(df: DataFrame, series: Series, *columns: str) -> DataFrame:
    """Add ``previous_<column>``: the value in the key's previous row, or null for its first row."""
    return apply_with_lookback(
        df,
        series,
        1,
        lambda padded, window: padded.withColumns(
            {f"previous_{name}": lag(name).over(window) for name in columns}
        ),
    )


def limit_per_partition(df: DataFrame, window: WindowSpec, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each partition of ``window``.

    Spark also applies this limit before the shuffle, so a large group is never shuffled in full.
    """
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") <= limit).drop("_rank")
