"""A table of price bars that supports merging late-arriving ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidewatch.functions.millis import HOUR_MS, utc_day
from tidewatch.operators.market import BAR, bar_parts, describe_bars
from tidewatch.operators.windows import WINDOW
from tidewatch.sinks.versioned import VersionedTable, compute_load_id
from tidewatch.sinks.writes import DAY
from tidewatch.storage import Folder


class BarTable:
    """A table of price bars, partitioned by day.

    Each bar stores the positions of its open and close, so ticks can be merged in any order.
    Only the affected day partitions are rewritten. Reloading the same ticks is a no-op.
    """

    def __init__(self, folder: Folder, size_ms: int = HOUR_MS):
        self._table = VersionedTable(folder, [DAY])
        self._size_ms = size_ms

    def add(self, ticks: DataFrame, late: bool = False) -> None:
        """Merge ticks from ``filter_valid_ticks`` into bars, counting them as late if ``late``."""
        late_ticks = col("tick_count") if late else lit(0).cast("bigint")
        bars = bar_parts(ticks, self._size_ms).withColumns(
            {"late_ticks": late_ticks, DAY: utc_day(WINDOW)}
        )
        self._table.merge(bars, compute_load_id(ticks), _merge_bars)

    def read(self) -> DataFrame:
        """Return all bars, with a ``merge_action`` showing how late ticks affected each one."""
        late_ticks = col("late_ticks")
        merge_action = (
            when(late_ticks == 0, "UNCHANGED")
            .when(late_ticks == col("tick_count"), "INSERTED")
            .otherwise("UPDATED")
        )
        return describe_bars(
            self._table.read(), late_ticks, merge_action.alias("merge_action")
        )


def _merge_bars(stored: DataFrame, added: DataFrame) -> DataFrame:
    grouped_bars = stored.unionByName(added).groupBy(WINDOW, "symbol", DAY)
    return BAR.including(late_ticks=F.sum).total(grouped_bars)
