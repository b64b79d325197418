"""Helpers for directories and intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidewatch.session import is_local, temporary_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OWNED_FOLDERS: dict[str, dict[int, "OwnFolder"]] = {}


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self._location.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or [] if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist yet."""
        target.parent.create()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not exist yet."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A directory created by this process. Only these directories can be deleted."""

    def remove(self) -> None:
        self._files.delete(self._location, True)


def get_owned_folders(table: Folder) -> dict[int, OwnFolder]:
    """Return the directories this process created in ``table`` and may delete, keyed by number."""
    return _OWNED_FOLDERS.setdefault(table.path, {})


def shared_root(spark: SparkSession) -> str:
    """Return this application's directory for intermediate results, shared by all executors.

    Uses a subdirectory of ``spark.checkpoint.dir``, or else the SparkContext checkpoint directory.
    If neither is set, falls back to a temporary directory in local mode and raises on a cluster.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None):
        return f"{checkpoint_dir.rstrip('/')}/tidewatch-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path on shared storage for the tables and state of one run."""
    return Folder(spark, shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table provides accurate size statistics and column pruning.
    """
    return _write_and_read_back(rows, work_folder(rows.sparkSession, "interim"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. Do not read it after the block."""
    spark = rows.sparkSession
    folder = OwnFolder(spark, work_folder(spark, "interim").path)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Use it for steps that materialize their output, after which the shuffle files are not needed.
    """
    return temporary_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path, compression="zstd")
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    )
    return spark.range(1).select(*null_cols).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
