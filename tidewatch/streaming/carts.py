"""Streaming detection of abandoned carts: add-to-cart events with no purchase by the deadline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, try_add, when

from tidewatch.functions.millis import period_index
from tidewatch.functions.scoring import is_event_type
from tidewatch.functions.values import holds
from tidewatch.operators.lookups import look_up
from tidewatch.operators.profiles import user_events
from tidewatch.session import run_concurrently
from tidewatch.sinks.feeds import FolderFeedSink
from tidewatch.sinks.layouts import ABANDONED_CARTS
from tidewatch.sources.schemas import USER_EVENTS
from tidewatch.storage import Folder, cached
from tidewatch.streaming.carried import StateTable
from tidewatch.streaming.deployment import Deployment, Flow, newest_arrival_ms

_CART_ADD_COLUMNS = ("record_id", "user_id", "session_id", "page", "event_ms")


def abandoned_carts(deployment: Deployment) -> list[Flow]:
    """Report a cart add as abandoned once its deadline passes with no purchase by the same user.

    If a purchase made within the deadline arrives late, a second record retracts the report. Cart
    adds and purchases stay in state for as long as such a late arrival is possible.
    """
    timeout_ms = deployment.rules.cart_deadline_ms
    state_table = _cart_state_table(deployment)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            state_df = state_table.before(batch_id, like=batch_df)
            previous_ms = newest_arrival_ms(state_df)
            current_ms = newest_arrival_ms(batch_df.unionByName(state_df))
            was_due, is_due = (
                _is_due(clock_ms, timeout_ms) for clock_ms in (previous_ms, current_ms)
            )
            changes_df = _find_abandonment_changes(
                state_df, batch_df, was_due, is_due, timeout_ms
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: deployment.publish(ABANDONED_CARTS, changes_df, batch_id),
                lambda: state_table.add(
                    batch_df, batch_id, deployment.horizon_ms(current_ms)
                ),
            )

    events_df = user_events(deployment.timely(USER_EVENTS))
    cart_events_df = events_df.filter(
        is_event_type("ADD_TO_CART") | is_event_type("PURCHASE")
    )
    stream_df = cart_events_df.select(
        *_CART_ADD_COLUMNS,
        "received_ms",
        is_event_type("PURCHASE").alias("is_purchase"),
    )
    return [Flow(ABANDONED_CARTS.name, stream_df, process_batch)]


def close_open_carts(deployment: Deployment) -> None:
    """Finalize cart adds that are not yet due. Call only after the input has permanently ended."""
    state_table = _cart_state_table(deployment)
    timeout_ms = deployment.rules.cart_deadline_ms
    batch_id = state_table.next_batch_id()
    state_df = state_table.read()
    was_due = _is_due(newest_arrival_ms(state_df), timeout_ms)
    changes_df = _find_abandonment_changes(
        state_df, state_df.limit(0), was_due, lit(True), timeout_ms
    )
    deployment.publish(ABANDONED_CARTS, changes_df, batch_id)


def read_abandoned_carts(output: Folder) -> DataFrame:
    """Read the cart adds that were reported as abandoned and not retracted."""
    latest_df = FolderFeedSink(output).read_latest(ABANDONED_CARTS, "record_id")
    return latest_df.filter("is_abandoned").select(*_CART_ADD_COLUMNS, "deadline_ms")


def _cart_state_table(deployment: Deployment) -> StateTable:
    def evict_expired_events(events_df: DataFrame, horizon_ms: int) -> DataFrame:
        return events_df.filter(
            col("event_ms") >= horizon_ms - deployment.rules.cart_deadline_ms
        )

    return StateTable(deployment.state / "carts-and-purchases", evict_expired_events)


def _is_due(clock_ms: int | None, timeout_ms: int) -> Column:
    return lit(False) if clock_ms is None else col("event_ms") < clock_ms - timeout_ms


def _find_abandonment_changes(
    state_df: DataFrame,
    batch_df: DataFrame,
    was_due: Column,
    is_due: Column,
    timeout_ms: int,
) -> DataFrame:
    """Return the cart adds whose abandonment status changes, in either direction, with this batch.

    Events are bucketed into periods of ``timeout_ms``. A cart add converts if and only if the last
    purchase in its own period, or the first in the next, falls within its timeout. Aggregating
    purchases to these two per user and period avoids a many-to-many join with the cart adds.
    """
    event_ms = col("event_ms")
    is_new = col("is_new")
    is_purchase = col("is_purchase")
    join_keys = ["user_id", "period"]
    event_period = period_index(event_ms, timeout_ms)
    affected_periods = sequence(event_period - is_purchase.cast("int"), event_period)
    events_df = (
        state_df.withColumn("is_new", lit(False))
        .unionByName(batch_df.withColumn("is_new", lit(True)))
        .withColumn("period", explode(affected_periods))
    )
    affected_keys_df = (
        events_df.filter(is_new | (is_due & ~was_due)).select(*join_keys).distinct()
    )
    events_df = look_up(events_df, affected_keys_df, join_keys, "left_semi")

    def aggregate_purchase_times(condition: Column) -> Column:
        in_period = col("period") == event_period
        return struct(
            F.max(when(condition & in_period, event_ms)).alias("last_here"),
            F.min(when(condition & ~in_period, event_ms)).alias("first_next"),
        )

    def is_converted(times: Column) -> Column:
        return holds(
            (times["last_here"] >= event_ms)
            | (times["first_next"] - event_ms <= timeout_ms)
        )

    purchases_df = (
        events_df.filter(is_purchase)
        .groupBy(*join_keys)
        .agg(
            aggregate_purchase_times(~is_new).alias("before"),
            aggregate_purchase_times(lit(True)).alias("now"),
        )
    )
    was_abandoned = ~is_new & was_due & ~is_converted(col("before"))
    is_abandoned = is_due & ~is_converted(col("now"))
    return (
        look_up(events_df.filter(~is_purchase), purchases_df, join_keys, "left")
        .filter(is_abandoned != was_abandoned)
        .select(
            *_CART_ADD_COLUMNS,
            try_add(event_ms, lit(timeout_ms)).alias("deadline_ms"),
            is_abandoned.alias("is_abandoned"),
        )
    )
