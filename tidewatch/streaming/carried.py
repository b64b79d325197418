"""Job state persisted across micro-batches in a Parquet table.

Spark's built-in state stores cover aggregations and joins. The alert rules also depend on record
order, and Spark only supports such logic per key, within a single task. Those jobs instead run the
range-partitioned batch operators on each micro-batch and persist the state they need here.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tidewatch.sinks.writes import batch_folder, list_batch_ids, write_batch
from tidewatch.storage import Folder, get_owned_folders


class StateTable:
    """A state table that is appended to per batch and compacted every ``compact_every`` batches.

    ``compact(df, horizon_ms)`` merges rows and evicts those only needed for event times before the
    horizon. If it is omitted, each batch replaces the previous state. Files are sorted by the
    ``time`` column, if given, to enable data skipping for filters on that column.

    The state a batch reads depends only on its id, so batches are safe to replay.
    """

    def __init__(
        self,
        folder: Folder,
        compact: Callable[[DataFrame, int], DataFrame] | None = None,
        time: str | None = None,
        compact_every: int = 10,
    ):
        self._folder = folder
        self._compact = compact
        self._time = time
        self._compact_every = compact_every if compact else 1

    def before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read the state written before ``batch_id``, using the schema of ``like``."""
        if batch_id == 0:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(
            *self._paths_before(batch_id)
        )

    def next_batch_id(self) -> int:
        """Return the last written batch id plus one."""
        return 1 + list_batch_ids(self._folder)[-1]

    def read(self) -> DataFrame:
        """Read the current state. At least one batch must have been written."""
        return self._folder.spark.read.parquet(
            *self._paths_before(self.next_batch_id())
        )

    def note(self, batch_id: int, name: str) -> str:
        """Read a metadata file that was written with a batch through ``notes``."""
        return (batch_folder(self._folder, batch_id) / name).read_text()

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        horizon_ms: int = 0,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        if self._compact and batch_id > 0 and batch_id % self._compact_every == 0:
            combined_df = self.before(batch_id, df).unionByName(df)
            df = self._compact(combined_df, horizon_ms).select(*df.columns)
        if self._time:
            df = df.sortWithinPartitions(self._time)
        write_state_batch(df, self._folder, batch_id, notes)
        delete_owned_batches(self._folder, before=self._last_compaction(batch_id))

    def _paths_before(self, batch_id: int) -> list[str]:
        prior_ids = range(self._last_compaction(batch_id), batch_id)
        return [batch_folder(self._folder, prior_id).path for prior_id in prior_ids]

    def _last_compaction(self, batch_id: int) -> int:
        return (batch_id - 1) // self._compact_every * self._compact_every


def write_state_batch(
    df: DataFrame, table: Folder, batch_id: int, notes: Mapping[str, str] | None = None
) -> None:
    """Write state with ``write_batch`` and register it for cleanup by ``delete_owned_batches``."""
    if written_folder := write_batch(df, table, batch_id, notes):
        get_owned_folders(table)[batch_id] = written_folder


def delete_owned_batches(table: Folder, before: int) -> None:
    """Delete batches with ids below ``before`` that this process wrote, even across job restarts."""
    owned_folders = get_owned_folders(table)
    for stale_id in [batch_id for batch_id in owned_folders if batch_id < before]:
        owned_folders.pop(stale_id).remove()
