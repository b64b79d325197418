"""Moving averages, volume surges, volatility and liquidity of each symbol.

The alert rules compare each tick with the preceding ticks, so they take a ``Series`` that defines
the ordering: event order for historical data, arrival order in the live job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tidewatch.functions.folds import MergeableAggregates
from tidewatch.functions.millis import (
    DAY_MS,
    EVENT_ORDER,
    MINUTE_MS,
    floor_to,
    has_event_time,
    window_starts,
)
from tidewatch.functions.scoring import spread_percent
from tidewatch.functions.values import (
    exceeds,
    finite,
    is_non_empty,
    coalesce_empty,
    coalesce_zero,
    percent_change,
)
from tidewatch.operators.series import Series, apply_with_lookback
from tidewatch.operators.temporal import with_range_totals
from tidewatch.operators.windows import (
    PANE,
    WINDOW,
    repartition_and_explode_windows,
    aggregate_panes,
    with_running_window_totals,
)
from tidewatch.rules import DEFAULT_RULES, Rules

TICK_TOTALS = MergeableAggregates(tick_count=F.sum, price_sum=F.sum, volume_sum=F.sum)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks valid for analytics. Apply this before any other tick operator."""
    return ticks.filter(
        is_non_empty("symbol")
        & has_event_time()
        & (col("price") > 0)
        & finite("price")
        & (col("volume") >= 0)
    )


def symbol_series(ticks: DataFrame, order: Sequence[str] = EVENT_ORDER) -> Series:
    return Series.balanced(ticks, ["symbol"], order)


def aggregate_tick_panes(ticks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate ``ticks`` into the pane totals that windowed alert rules need for later ticks."""
    return aggregate_panes(
        _to_partial_aggregates(ticks), ["symbol"], TICK_TOTALS, rules.hop_ms
    )


def closing_panes(ticks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the tick count, price sum and ``last`` tick per symbol and hop.

    ``last`` stores the sum of the preceding prices, as subtracting a huge price loses precision.
    """
    hop_ms = rules.hop_ms
    aggs = MergeableAggregates(sum_before=F.sum)
    partials = ticks.select(
        "symbol", *EVENT_ORDER, "price", col("price").alias("sum_before")
    )
    series = symbol_series(ticks)
    prior_totals = with_running_window_totals(
        partials, series, aggs, hop_ms, hop_ms, include_own=False
    )
    return prior_totals.groupBy("symbol", col(WINDOW).alias(PANE)).agg(
        F.count("*").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        F.max(struct(*EVENT_ORDER, "sum_before")).alias("last"),
    )


def compute_moving_averages(
    panes: DataFrame, rules: Rules = DEFAULT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Compute each sliding window's mean price, with and without its last tick.

    ``panes`` comes from ``closing_panes`` and may have several rows per hop. ``extra_aggs`` are
    additional aggregates over a window's panes.
    """
    starts = window_starts(PANE, rules.average_window_ms, rules.hop_ms)
    exploded = repartition_and_explode_windows(panes, ["symbol"], [PANE], starts)
    is_last = (
        row_number().over(Window.partitionBy("symbol", WINDOW).orderBy(desc("last")))
        == 1
    )
    earlier_sum = when(is_last, col("last.sum_before")).otherwise(col("price_sum"))
    count = F.sum("tick_count")
    return (
        exploded.withColumn("earlier_sum", earlier_sum)
        .groupBy("symbol", WINDOW)
        .agg(
            count.alias("tick_count"),
            (F.sum("price_sum") / count).alias("current_average"),
            coalesce_zero(try_divide(F.sum("earlier_sum"), count - 1)).alias(
                "previous_average"
            ),
            *extra_aggs,
        )
        .transform(_with_change_percent)
    )


def compute_running_averages(
    ticks: DataFrame,
    series: Series,
    rules: Rules = DEFAULT_RULES,
    prior_panes: DataFrame | None = None,
) -> DataFrame:
    """Compute each sliding window's mean price before and after each of its ticks."""
    prior_totals = with_running_window_totals(
        _to_partial_aggregates(ticks),
        series,
        TICK_TOTALS,
        rules.average_window_ms,
        rules.hop_ms,
        earlier=prior_panes,
        include_own=False,
    )
    tick_no = coalesce_zero("tick_count") + 1
    return prior_totals.select(
        "record_id",
        WINDOW,
        "symbol",
        "event_ms",
        tick_no.alias("tick_no"),
        ((coalesce_zero("price_sum") + col("price")) / tick_no).alias(
            "current_average"
        ),
        coalesce_zero(col("price_sum") / col("tick_count")).alias("previous_average"),
    ).transform(_with_change_percent)


def detect_moving_average_alerts(
    ticks: DataFrame,
    series: Series,
    rules: Rules = DEFAULT_RULES,
    prior_panes: DataFrame | None = None,
) -> DataFrame:
    """Return ticks that open a sliding window or change its mean price by more than the threshold."""
    exceeds_threshold = exceeds(F.abs("change_percent"), rules.average_change_percent)
    return compute_running_averages(ticks, series, rules, prior_panes).filter(
        (col("tick_no") == 1) | exceeds_threshold
    )


def detect_volume_surges(
    ticks: DataFrame,
    series: Series,
    rules: Rules = DEFAULT_RULES,
    prior_panes: DataFrame | None = None,
) -> DataFrame:
    """Return ticks, with prices, whose volume exceeds a multiple of their window's running mean."""
    size_ms = rules.surge_window_ms
    running_totals = with_running_window_totals(
        _to_partial_aggregates(ticks),
        series,
        TICK_TOTALS,
        size_ms,
        size_ms,
        earlier=prior_panes,
    )
    volume = col("volume")
    count = col("tick_count")
    volume_sum = col("volume_sum")
    # Cross-multiply so that division rounding cannot flag a volume exactly at the threshold.
    surges = running_totals.filter(
        volume.cast("double") * count > volume_sum * rules.surge_factor
    )
    return surges.select(
        "record_id",
        "symbol",
        WINDOW,
        "event_ms",
        count.alias("tick_no"),
        volume.alias("current_volume"),
        (volume_sum / count).alias("average_volume"),
        try_divide(volume, volume_sum / count).alias("surge_multiplier"),
        "price",
    )


def with_volatility(
    ticks: DataFrame, series: Series, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a volatility score to each tick: the mean absolute return of its symbol's recent prices."""
    num_returns = rules.volatility_prices - 1

    def add_score(df: DataFrame, window: WindowSpec) -> DataFrame:
        previous_price = col("_previous")
        trailing_window = window.rowsBetween(1 - num_returns, 0)
        price_count = least(row_number().over(window), lit(rules.volatility_prices))
        mean_abs_return = avg(
            F.abs(col("price") - previous_price) / previous_price
        ).over(trailing_window)
        return (
            df.withColumn("_previous", lag("price").over(window))
            .withColumn("price_count", price_count)
            .withColumn("volatility_score", coalesce_zero(mean_abs_return))
            .drop("_previous")
        )

    scored = apply_with_lookback(ticks, series, num_returns, add_score)
    return scored.withColumn(
        "is_high", col("volatility_score") > rules.volatility_threshold
    )


def compute_price_impact(
    alerts: DataFrame, ticks: DataFrame, horizon_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Summarize the symbol's price movement within ``horizon_ms`` after each tick in ``alerts``."""
    partials = ticks.withColumns(
        {
            "follower_count": lit(1).cast("bigint"),
            "last": struct(*EVENT_ORDER, "price"),
            "high_price": col("price"),
            "low_price": col("price"),
        }
    )
    aggs = MergeableAggregates(
        follower_count=F.sum, last=F.max, high_price=F.max, low_price=F.min
    )
    alert_ticks = alerts.select("record_id", "symbol", "event_ms", "price")
    return with_range_totals(
        alert_ticks, partials, "symbol", aggs, 1, horizon_ms
    ).select(
        *alert_ticks.columns,
        coalesce_zero("follower_count").alias("follower_count"),
        col("last.price").alias("end_price"),
        "high_price",
        "low_price",
        percent_change("price", "last.price").alias("change_percent"),
    )


def summarize_spreads(ticks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute bid-ask spread statistics and flagged tick counts per symbol, exchange and day."""
    has_valid_quote = (
        finite("bid") & finite("ask") & (col("bid") > 0) & (col("ask") > 0)
    )
    spread = when(has_valid_quote, spread_percent("bid", "ask", "price"))
    uncrossed_spread = when(spread >= 0, spread)
    weight = when(spread >= 0, col("volume").cast("double"))
    return ticks.groupBy(
        "symbol",
        coalesce_empty("exchange_code").alias("exchange_code"),
        floor_to("event_ms", DAY_MS).alias("day_start_ms"),
    ).agg(
        F.count("*").alias("tick_count"),
        count_if(col("volume") > rules.high_volume).alias("high_volume_ticks"),
        F.count(spread).alias("quoted_ticks"),
        count_if(spread < 0).alias("crossed_ticks"),
        count_if(spread > rules.wide_spread_percent).alias("wide_ticks"),
        avg(uncrossed_spread).alias("mean_spread"),
        F.max(uncrossed_spread).alias("max_spread"),
        try_divide(F.sum(uncrossed_spread * weight), F.sum(weight)).alias(
            "weighted_spread"
        ),
    )


def _to_partial_aggregates(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns(
        {
            "tick_count": lit(1).cast("bigint"),
            "price_sum": col("price"),
            "volume_sum": col("volume").cast("double"),
        }
    )


def _with_change_percent(averages: DataFrame) -> DataFrame:
    change = percent_change("previous_average", "current_average")
    return averages.withColumn("change_percent", coalesce_zero(change))
