"""SCD Type 2 history of each user's segment membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tidewatch.functions.millis import utc_day
from tidewatch.operators.profiles import ACTIVITY, active_hours, segment_periods
from tidewatch.operators.windows import WINDOW
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sinks.versioned import VersionedTable, compute_load_id
from tidewatch.sinks.writes import DAY
from tidewatch.storage import Folder, materialize

_PERIOD_KEYS = ("user_id", "valid_from_ms")


class SegmentHistory:
    """Stores segment periods and the hourly activity needed to correct them for late events."""

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES):
        self._hours = VersionedTable(folder / "active-hours", [DAY])
        self._periods = VersionedTable(folder / "periods", [DAY])
        self._rules = rules

    def merge(self, events: DataFrame) -> None:
        """Merge ``user_events``, closing, extending, inserting and correcting their users' periods.

        Idempotent: reloading the same events is a no-op, or completes an interrupted load.
        """
        load_id = compute_load_id(events)
        previous_loads = self._periods.loads()
        if load_id in previous_loads:
            return
        added = active_hours(events, self._rules).withColumn(DAY, utc_day(WINDOW))
        self._hours.merge(added, load_id, _merge_hourly_activity)
        if not previous_loads:
            self._periods.replace(self._periods_of(self._hours.read()), load_id)
            return

        recompute_starts = materialize(self._scopes(added))
        first_ms = recompute_starts.agg(F.min("resume_ms")).first()[0]

        def read_affected_rows(table: VersionedTable, time_col: str) -> DataFrame:
            recent = (
                table.read()
                .filter(col(time_col) >= lit(first_ms))
                .join(recompute_starts, "user_id")
            )
            return recent.filter(col(time_col) >= col("resume_ms")).drop("resume_ms")

        recomputed = self._periods_of(read_affected_rows(self._hours, WINDOW))
        stored = read_affected_rows(self._periods, "valid_from_ms")
        # Unchanged periods cancel out, so they do not trigger a rewrite of their day partition.
        changes = materialize(
            recomputed.withColumn("side", lit(1))
            .unionByName(stored.withColumn("side", lit(-1)))
            .groupBy(*recomputed.columns)
            .agg(F.sum("side").alias("side"))
            .filter(col("side") != 0)
        )
        upserts, deletes = (
            changes.filter(col("side") == side).drop("side") for side in (1, -1)
        )
        self._periods.upsert(upserts, _PERIOD_KEYS, load_id, deleted=deletes)

    def read(self) -> DataFrame:
        return self._periods.read().drop(DAY)

    def _scopes(self, added: DataFrame) -> DataFrame:
        """Return the time from which to recompute each user's periods: the start of the last period
        that begins before the earliest changed hour, or that hour if there is no such period.
        """
        changed = added.groupBy("user_id").agg(F.min(WINDOW).alias("changed_ms"))
        first_ms = lit(changed.agg(F.min("changed_ms")).first()[0])
        is_candidate = col("is_current") | (col("valid_to_ms") >= first_ms)
        candidates = self._periods.read().filter(is_candidate)
        prior_start = when(
            col("valid_from_ms") < col("changed_ms"), col("valid_from_ms")
        )
        resume_ms = coalesce(F.max(prior_start), F.min("changed_ms")).alias("resume_ms")
        return (
            changed.join(candidates, "user_id", "left")
            .groupBy("user_id")
            .agg(resume_ms)
        )

    def _periods_of(self, activity: DataFrame) -> DataFrame:
        return segment_periods(activity, self._rules).withColumn(
            DAY, utc_day("valid_from_ms")
        )


def _merge_hourly_activity(stored: DataFrame, added: DataFrame) -> DataFrame:
    return ACTIVITY.total(stored.unionByName(added).groupBy(WINDOW, "user_id", DAY))
