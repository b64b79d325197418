"""Versioned Parquet tables with atomic updates, so readers never see a partial write."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from tidewatch.functions.millis import ARRIVAL_ORDER
from tidewatch.sinks.writes import write_once
from tidewatch.storage import Folder, cached, get_owned_folders, empty_dataframe

_VERSION_PREFIX = "version="
_SCHEMA_FILE = "_schema.json"


class VersionedTable:
    """A table in which each *load* commits a new ``version=<number>-<load id>`` directory.

    A load rewrites only the affected partitions (values of the first ``split_by`` column), and each
    partition is read from the latest version that contains it. The commit is a single rename that
    also records the load ID, so a retried load is skipped. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder, partition_cols: Sequence[str] = ()):
        self.folder = folder
        self.split_by = tuple(partition_cols)

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads, oldest first."""
        return [name.partition("-")[2] for name in self.folder.names(_VERSION_PREFIX)]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        versions = [self.folder / name for name in self.folder.names(_VERSION_PREFIX)]
        if not versions:
            raise FileNotFoundError(f"nothing has been loaded into {self.folder.path}")
        schema = StructType.fromJson(
            json.loads((versions[-1] / _SCHEMA_FILE).read_text())
        )
        requested = (
            None if partitions is None else set(map(self._partition_name, partitions))
        )
        paths = [
            (version / name).path
            for name, version in self._current_partitions(versions).items()
            if requested is None or name in requested
        ]
        if not paths:
            return empty_dataframe(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self, df: DataFrame, load_id: str, partitions: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        if load_id in self.loads():
            return

        def write_version(folder: Folder) -> None:
            rebalanced_df = (
                df.hint("rebalance", *self.split_by) if self.split_by else df
            )
            rebalanced_df.write.partitionBy(*self.split_by).parquet(folder.path)
            for partition in partitions:
                (folder / self._partition_name(partition)).create()
            (folder / _SCHEMA_FILE).write_text(df.schema.json())

        names = self.folder.names(_VERSION_PREFIX)
        version_no = (
            int(names[-1].removeprefix(_VERSION_PREFIX).partition("-")[0]) + 1
            if names
            else 0
        )
        version_dir = self.folder / f"{_VERSION_PREFIX}{version_no:010d}-{load_id}"
        get_owned_folders(self.folder)[version_no] = write_once(
            version_dir, write_version
        )

    def merge(
        self,
        changes_df: DataFrame,
        load_id: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions in ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        The initial load writes ``changes_df`` as is.
        """
        load_ids = self.loads()
        if load_id in load_ids:
            return
        if not load_ids:
            self.replace(changes_df, load_id)
        elif not self.split_by:
            self.replace(merge_fn(self.read(), changes_df), load_id)
        else:
            with cached(changes_df):
                partitions = [
                    value
                    for (value,) in changes_df.select(self.split_by[0])
                    .distinct()
                    .collect()
                ]
                self.replace(
                    merge_fn(self.read(partitions), changes_df), load_id, partitions
                )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys`` and delete existing rows whose keys are in ``deleted``."""
        if not self.loads():
            self.replace(df, load_id)
            return
        changes_df = df.withColumn("_is_row", lit(True))
        if deleted is not None:
            changes_df = changes_df.unionByName(deleted, allowMissingColumns=True)

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(changes_df, list(keys), "left_anti")
            return (
                changes_df.filter("_is_row")
                .select(*df.columns)
                .unionByName(unchanged_df)
            )

        self.merge(changes_df, load_id, apply_changes)

    def remove_superseded(self, keep: int = 10) -> None:
        """Delete versions written by this process that were already superseded ``keep`` loads ago.

        Their load IDs are lost too, so this is meant for streams, which retry only their last batch.
        """
        owned_versions = get_owned_folders(self.folder)
        candidates = sorted(owned_versions)[:-keep]
        in_use = self._current_partitions(
            [owned_versions[version_no] for version_no in candidates]
        ).values()
        for version_no in candidates:
            if owned_versions[version_no] not in in_use:
                owned_versions.pop(version_no).remove()

    def _partition_name(self, partition: str) -> str:
        return f"{self.split_by[0]}={partition}"

    def _current_partitions(self, versions: Sequence[Folder]) -> dict[str, Folder]:
        """Map each partition directory name (``""`` if unpartitioned) to its latest version."""
        if not self.split_by:
            return {"": version for version in versions}
        prefix = self._partition_name("")
        return {name: version for version in versions for name in version.names(prefix)}


def compute_load_id(df: DataFrame) -> str:
    """Compute a deterministic load ID, so the same records always get the same ID."""
    count, digest = df.agg(F.count("*"), bit_xor(xxhash64(*ARRIVAL_ORDER))).first()
    return f"records{count}x{(digest or 0) % 2**64:016x}"
