"""Exponential moving average (EMA) of each symbol's price.

Each value depends on the previous one, which SQL window functions cannot express, so pandas runs
the recurrence over slices that Spark has partitioned and sorted. The recurrence is linear, so a
slice's effect on the average can be computed without its initial value. Slices of a hot symbol
are therefore summarised in parallel, and the summaries give each slice its exact initial value.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewatch.operators.series import SLICE, Series


def exponential_moving_average(
    ticks: DataFrame, series: Series, span: int = 20, jump_percent: float = 5.0
) -> DataFrame:
    """Compute the ``span``-tick EMA and flag prices over ``jump_percent`` from the previous EMA."""
    alpha = 2 / (span + 1)
    prices = series.sliced(ticks.select(*series.keys, *series.order, "price"))
    if series.is_cut:
        # Seed each slice by prepending its initial EMA as an extra price row.
        seeds = _compute_initial_averages(prices.where(series.heavy), series, alpha)
        prices = prices.unionByName(seeds, allowMissingColumns=True)
    smoothed = _smooth_slices(prices, series, alpha).where(series.is_record())
    previous_ema = col("smoothed_before")
    is_jump = F.abs(col("price") - previous_ema) > previous_ema * (jump_percent / 100)
    return smoothed.withColumn("is_jump", is_jump).drop("smoothed_before", SLICE)


def _smooth_slices(prices: DataFrame, series: Series, alpha: float) -> DataFrame:
    """Compute the EMA within each slice, starting from the slice's first price."""
    task_keys = series.task_keys

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_ema = None, 0.0
        for batch in filter(len, batches):
            keys = [batch[name] for name in task_keys]
            # Row 0 holds the previous batch's last EMA, since a slice can span batches.
            is_slice_start = np.zeros(len(batch) + 1, bool)
            is_slice_start[1] = [key[0] for key in keys] != last_key
            for key in keys:
                is_slice_start[2:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                    zero_copy_only=False
                )
            values = np.concatenate([[last_ema], batch["price"].to_numpy()])
            slices = pd.Series(values).groupby(is_slice_start.cumsum())
            ema = slices.ewm(alpha=alpha, adjust=False).mean().to_numpy()
            previous_ema = np.where(is_slice_start[1:], values[1:], ema[:-1])
            last_key = [key[-1] for key in keys]
            last_ema = ema[-1]
            batch = batch.append_column("smoothed_before", pa.array(previous_ema))
            yield batch.append_column("smoothed_price", pa.array(ema[1:]))

    ema_fields = [
        StructField(name, DoubleType())
        for name in ("smoothed_before", "smoothed_price")
    ]
    sorted_prices = prices.repartition(*task_keys).sortWithinPartitions(
        *task_keys, *series.order
    )
    return sorted_prices.mapInArrow(
        smooth_batches, StructType([*prices.schema, *ema_fields])
    )


def _compute_initial_averages(
    prices: DataFrame, series: Series, alpha: float
) -> DataFrame:
    """Return the initial EMA of each slice except a key's first, in the ``price`` column."""
    sort_key = struct(*series.order)
    summaries = (
        _smooth_slices(prices, series, alpha)
        .groupBy(*series.task_keys)
        .agg(
            min_by("price", sort_key).alias("price"),
            max_by("smoothed_price", sort_key).alias("own_end"),
            F.pow(lit(1 - alpha), count("*")).alias("memory"),
        )
    )
    schema = summaries.select(*series.task_keys, "price").schema

    def propagate_ema(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE)
        seeds = [slices["price"].iloc[0]]
        for summary in slices.itertuples():
            seeds.append(summary.own_end + summary.memory * (seeds[-1] - summary.price))
        return slices.assign(price=seeds[:-1]).iloc[1:][schema.names]

    return summaries.groupBy(*series.keys).applyInPandas(propagate_ema, schema)
