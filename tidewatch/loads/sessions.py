"""A session table that is updated incrementally from new events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    size,
    when,
)

from tidewatch.functions.millis import DAY_MS, floor_to, utc_day
from tidewatch.operators.reach import overlapping
from tidewatch.operators.sessions import SESSION, SPAN, event_spans, merge_spans
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.sinks.versioned import VersionedTable, compute_load_id
from tidewatch.sinks.writes import DAY
from tidewatch.storage import Folder, materialize


def _collect_flattened(lists: str) -> Column:
    return flatten(collect_list(lists))


# ``replaces`` lists the start times of the stored sessions that a merged session supersedes.
_SESSION_MERGE_AGGS = SPAN.including(new_events=F.sum, replaces=_collect_flattened)


class SessionTable:
    """A table of sessions, partitioned by start date."""

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES):
        self._table = VersionedTable(folder, [DAY])
        self._rules = rules

    def merge(self, events: DataFrame) -> None:
        """Merge ``session_events``, creating new sessions and extending or combining stored ones.

        Reads only sessions within the session gap of the events' days, and rewrites only the
        affected partitions. Reloading the same events is a no-op.
        """
        load_id = compute_load_id(events)
        previous_loads = self._table.loads()
        if load_id in previous_loads:
            return
        spans = event_spans(events, rules=self._rules).withColumns(
            {
                "new_events": col("total_events"),
                "replaces": array().cast("array<bigint>"),
            }
        )
        if not previous_loads:
            self._table.replace(self._changed_sessions(spans, load_id), load_id)
            return
        gap_ms = self._rules.session_gap_ms
        days = events.select(floor_to("event_ms", DAY_MS)).distinct().collect()
        time_ranges = [(day - gap_ms, day + DAY_MS + gap_ms) for (day,) in days]
        stored = (
            self._table.read()
            .filter(overlapping("start_ms", "end_ms", time_ranges))
            .join(spans, "session_id", "left_semi")
            .withColumns({"new_events": lit(0), "replaces": array("start_ms")})
        )
        spans = spans.unionByName(stored.select(*spans.columns))
        changed = materialize(self._changed_sessions(spans, load_id))
        superseded = changed.select("session_id", explode("replaces").alias("start_ms"))
        self._table.upsert(changed, SESSION, load_id, deleted=_with_day(superseded))

    def read(self) -> DataFrame:
        """Return all sessions, each with its merge action from the latest load."""
        in_latest_load = col("load_id") == self._table.loads()[-1]
        replaced_count = size("replaces")
        action = (
            when(~in_latest_load, "UNCHANGED")
            .when(replaced_count == 0, "INSERTED")
            .when(replaced_count == 1, "EXTENDED")
            .otherwise("JOINED")
        )
        return self._table.read().select(
            *SESSION,
            "end_ms",
            "first.user_id",
            "total_events",
            "is_converted",
            when(in_latest_load, col("new_events")).otherwise(0).alias("new_events"),
            when(in_latest_load, replaced_count)
            .otherwise(1)
            .cast("bigint")
            .alias("stored_sessions"),
            action.alias("merge_action"),
        )

    def _changed_sessions(self, spans: DataFrame, load_id: str) -> DataFrame:
        merged = merge_spans(spans, _SESSION_MERGE_AGGS, self._rules.session_gap_ms)
        changed = merged.filter(col("new_events") > 0)
        return _with_day(changed).withColumn("load_id", lit(load_id))


def _with_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(DAY, utc_day("start_ms"))
