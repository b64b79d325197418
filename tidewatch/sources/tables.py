"""Batch and streaming readers for tables stored as ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, try_subtract, unix_micros

from tidewatch.sources.schemas import STREAMS, TABLE_SCHEMAS
from tidewatch.storage import Folder


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Batch-read the stored history of all four streams, keyed by stream name."""
    return {stream: read_table(spark, data_dir, stream) for stream in STREAMS}


def watch_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files, oldest first, then new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # The file source requires a literal path to be a directory; a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def max_out_of_order_ms(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the maximum lag of a file's earliest arrival time behind the files streamed before it.

    Files with the same modification time may be read in any order, so the worst case is assumed.
    """
    if not Folder(spark, table_path(data_dir, table)).exists():
        return 0
    reader = spark.read.schema(TABLE_SCHEMAS[table]).option("recursiveFileLookup", True)
    modified_time = unix_micros("_metadata.file_modification_time").alias("written")
    file_stats_df = (
        reader.parquet(table_path(data_dir, table))
        .groupBy("_metadata.file_path", modified_time)
        .agg(
            F.min("received_ms").alias("first_ms"),
            F.max("received_ms").alias("last_ms"),
        )
    )
    # A single partition is safe: it holds one row per file, no more than the stream itself tracks.
    window = Window.partitionBy(lit(0)).orderBy(
        "written", desc("first_ms"), desc("last_ms")
    )
    previous_max_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lags_df = file_stats_df.select(
        try_subtract(previous_max_ms, "first_ms").alias("ms")
    )
    return max(lags_df.agg(F.max("ms")).first()[0] or 0, 0)
