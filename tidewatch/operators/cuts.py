"""Split points for range-partitioning ordered rows into slices of similar size."""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, when

from tidewatch.functions.values import ColumnLike
from tidewatch.session import parallelism
from tidewatch.storage import cached

# Spark session config: keys with fewer rows than this are not worth splitting.
MIN_HEAVY_ROWS_CONF = "spark.tidewatch.minHeavyKeyRows"

_DEFAULT_MIN_HEAVY_ROWS = 50_000
# A key is heavy (skewed) once it has half the average rows per task; it then gets this many slices
# or more.
_MIN_SLICES_PER_HEAVY_KEY = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 10

SplitPoint = tuple[int, ...]


def find_split_points(
    df: DataFrame, key_hash: Column, order_by: Sequence[str]
) -> list[SplitPoint]:
    """Return sorted ``(key_hash, *order_by)`` points that split each heavy key roughly evenly.

    Split points are chosen from a random sample of rows. Regardless of input size, at most about
    ``_MAX_SLICES * _SAMPLES_PER_SLICE`` integer tuples are collected to the driver.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HEAVY_ROWS_CONF, str(_DEFAULT_MIN_HEAVY_ROWS)))
    min_samples = min(_MIN_SLICES_PER_HEAVY_KEY * _SAMPLES_PER_SLICE, min_rows)
    stride = max(min_samples // _MIN_SLICES_PER_HEAVY_KEY, 1)
    max_samples = stride * min(
        2 * _MIN_SLICES_PER_HEAVY_KEY * parallelism(spark), _MAX_SLICES
    )

    with cached(
        df.sample(min_samples / min_rows, seed=1).select(key_hash, *order_by)
    ) as sampled:
        if (sample_count := sampled.count()) < min_samples:
            return []
        samples = sampled.sample(min(1.0, max_samples / sample_count), seed=2).collect()

    split_points = []
    for _, group in groupby(sorted(map(tuple, samples)), key=lambda sample: sample[0]):
        if len(key_samples := list(group)) >= min_samples:
            split_points.extend(key_samples[stride::stride])
    return split_points


def with_slice_index(
    df: DataFrame,
    output_col: str,
    sort_cols: Sequence[ColumnLike],
    split_points: Sequence[SplitPoint],
    only_if: Column | bool = True,
) -> DataFrame:
    """Add ``output_col``: the number of sorted ``split_points`` at or before each row's sort key.

    The index is 0 unless ``only_if`` is true. This is a binary search with one projection per bit
    of the index, which Spark compiles to straight-line code, so thousands of split points cost
    about a dozen comparisons. Each projection embeds only its own candidate pivots, so every split
    point appears once in the query plan.
    """
    fields = [f"part_{index}" for index in range(len(sort_cols))]
    schema = f"struct<{', '.join(f'{field}: bigint' for field in fields)}>"
    sort_key = when(lit(only_if), struct(*sort_cols).cast(schema))
    df = df.withColumns({"_position": sort_key, output_col: lit(0)})
    higher_bits = col(output_col)
    for bit in reversed(range(len(split_points).bit_length())):
        pivots = [
            dict(zip(fields, point))
            for point in split_points[2**bit - 1 :: 2 ** (bit + 1)]
        ]
        pivot = get(from_json(lit(json.dumps(pivots)), f"array<{schema}>"), higher_bits)
        current_bit = when(pivot <= col("_position"), 1).otherwise(0)
        df = df.withColumn(output_col, higher_bits * 2 + current_bit)
    return df.drop("_position")
