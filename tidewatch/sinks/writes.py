"""Idempotent writes by atomic rename or deduplicated append. Neither modifies existing data."""

import secrets
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, md5, shiftright, when
from pyspark.sql.types import StructType

from tidewatch.functions.millis import utc_day
from tidewatch.storage import Folder, OwnFolder, cached, empty_dataframe

BATCH = "batch"
DAY = "day"

_TOPIC_FOLDER_COLUMN = "topic_folder"
# Topic names are untrusted. Those matching this pattern become directory names; others are hashed.
_SAFE_TOPIC_PATTERN = r"\A[A-Za-z][\w.-]{0,99}\z"
_SEQUENCE_COLUMNS = ("offset_no", "record_id")
_RUN_BITS = 18


def write_once(target: Folder, write_fn: Callable[[Folder], None]) -> OwnFolder | None:
    """Call ``write_fn`` on a hidden staging directory, then rename it to ``target``.

    Readers never see a partial write. Return ``target``, or None without writing if it exists.
    """
    if target.exists():
        return None
    staging_dir = OwnFolder(
        target.spark, (target.parent / f"_pending-{uuid.uuid4().hex}").path
    )
    try:
        write_fn(staging_dir)
    except BaseException:
        staging_dir.remove()
        raise
    staging_dir.move_to(target)
    return OwnFolder(target.spark, target.path)


def batch_folder(table: Folder, batch_id: int) -> Folder:
    return table / f"{BATCH}={batch_id}"


def list_batch_ids(table: Folder) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in table.names(f"{BATCH}="))


def write_batch(
    df: DataFrame,
    table: Folder,
    batch_id: int,
    sidecar_files: Mapping[str, str] | None = None,
) -> OwnFolder | None:
    """Write a micro-batch and any small sidecar files to a Parquet table partitioned by ``batch``."""

    def write_files(folder: Folder) -> None:
        df.write.parquet(folder.path)
        for name, text in (sidecar_files or {}).items():
            (folder / name).write_text(text)

    return write_once(batch_folder(table, batch_id), write_files)


def read_batches(table: Folder) -> DataFrame:
    """Read all micro-batches written by ``write_batch``."""
    return table.spark.read.parquet(table.path).drop(BATCH)


class MessageTable:
    """A Parquet table of message-level records, partitioned by topic and arrival date."""

    def __init__(self, folder: Folder, schema: StructType | str, keys: Sequence[str]):
        self.folder = folder
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def add(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows whose keys are not already in the table."""
        deduplicated_df = self.distinct(df.select(*self._schema.names))
        if not self.folder.exists():
            self.append(deduplicated_df)
            return
        with cached(deduplicated_df):
            self.append(self.unseen(deduplicated_df))

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, using a shuffle that also partitions the rows for ``append``.

        Consecutive offsets are bucketed together, so buckets are bounded in size and close in time.
        """
        sequence_col = next(key for key in self.keys if key in _SEQUENCE_COLUMNS)
        bucketed_df = df.withColumn("_run", shiftright(sequence_col, _RUN_BITS))
        repartitioned_df = bucketed_df.repartition(
            "_run", *(key for key in self.keys if key != sequence_col)
        )
        return repartitioned_df.dropDuplicates(["_run", *self.keys]).drop("_run")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not already in the table.

        A duplicate has the same arrival time as the original, so only the date partitions in ``df``
        are listed, and only files that overlap its time range are read.
        """
        if not self.folder.exists():
            return df
        arrival_day = utc_day("received_ms")
        arrival_ms = col("received_ms")
        bounds_df = df.agg(
            collect_set(arrival_day), F.min(arrival_ms), F.max(arrival_ms)
        )
        days, min_ms, max_ms = bounds_df.first()
        existing_df = self.read(days).filter(arrival_ms.between(min_ms, max_ms))
        return df.join(existing_df.select(*self.keys), self.keys, "left_anti")

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given arrival dates (``yyyy-mm-dd``)."""
        spark = self.folder.spark
        folders = [
            self.folder / name for name in self.folder.names(f"{_TOPIC_FOLDER_COLUMN}=")
        ]
        if days is not None:
            day_dirs = (
                topic_dir / f"{DAY}={day}" for topic_dir in folders for day in days
            )
            folders = [folder for folder in day_dirs if folder.exists()]
        if not folders:
            return empty_dataframe(spark, self._schema)
        reader = spark.read.schema(self._schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))

    def append(self, df: DataFrame) -> None:
        """Append without a shuffle. Rows must be deduplicated and not already in the table."""
        topic = col("topic")
        safe_topic = (
            when(topic.rlike(_SAFE_TOPIC_PATTERN), topic)
            .otherwise(md5(topic))
            .alias(_TOPIC_FOLDER_COLUMN)
        )
        output_df = df.select(
            *self._schema.names, safe_topic, utc_day("received_ms").alias(DAY)
        )
        writer = output_df.write.partitionBy(_TOPIC_FOLDER_COLUMN, DAY)
        # With the default attempt ID of 0, this job would also commit a killed job's leftover output.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.folder.path)
