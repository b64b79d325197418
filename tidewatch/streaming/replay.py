"""Replay historical data through the streaming jobs, with output and state in a new work folder."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from tidewatch.functions.millis import DAY_MS
from tidewatch.operators.temporal import default_salt_buckets
from tidewatch.session import SHUFFLE_PARTITIONS, run_concurrently, parallelism
from tidewatch.sources.schemas import arrival_column
from tidewatch.sources.tables import read_table, table_path, watch_table
from tidewatch.storage import Folder, work_folder
from tidewatch.streaming.deployment import Deployment, Job
from tidewatch.streaming.runner import run_jobs

# Session config: the maximum arrival-time interval covered by one replay micro-batch.
DELIVERY_MS_KEY = "spark.tidewatch.replayDeliveryMs"
# Session config: the minimum number of intervals that a replay splits the history into.
MIN_DELIVERIES_KEY = "spark.tidewatch.replayMinDeliveries"

_DEFAULT_DELIVERY_MS = 2 * DAY_MS
_DEFAULT_MIN_DELIVERIES = 2
_MIN_BYTES_PER_TASK = 4 << 20
_MAX_BYTES_PER_TASK = 256 << 20


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    *jobs: Job,
    columns: Collection[str] | None = None,
    **settings,
) -> Deployment:
    """Run ``jobs`` over the stored ``tables`` as a simulated stream.

    The arrival-time range is split into equal intervals (*deliveries*), by default at least two
    and each at most two days long. The jobs process one delivery, stop, and resume from their
    checkpoints once the next is in the input folder. The split is independent of the file layout.

    If given, ``columns`` prunes the input to the columns that the jobs read. ``settings`` are
    fields of ``Deployment``.
    """
    work_dir = work_folder(spark, "replay")
    input_dir = work_dir / "inbox"
    staging_dir = work_dir / "waiting"
    table_dfs = {table: read_table(spark, data_dir, table) for table in tables}
    if columns is not None:
        for table, df in table_dfs.items():
            table_dfs[table] = df.select(
                *(name for name in df.columns if name in columns)
            )
    delivery_ids = _partition_by_arrival(table_dfs, staging_dir)
    deployment = _build_deployment(
        work_dir, data_dir, tables, len(delivery_ids), **settings
    )
    deployment = replace(deployment, source=partial(watch_table, spark, input_dir.path))
    for idx in delivery_ids:
        for table, df in table_dfs.items():
            partition = staging_dir / table / f"delivery={idx}"
            if not partition.exists():
                df.limit(0).write.parquet(partition.path)
            partition.move_to(
                Folder(spark, table_path(input_dir.path, table)) / f"delivery-{idx}"
            )
        run_jobs(deployment, *jobs)
    return deployment


def catch_up(
    spark: SparkSession, data_dir: str, tables: Sequence[str], *jobs: Job
) -> Deployment:
    """Run order-independent ``jobs`` directly over the files of ``tables``."""
    deployment = _build_deployment(work_folder(spark, "replay"), data_dir, tables, 1)
    run_jobs(deployment, *jobs)
    return deployment


def _build_deployment(
    work_dir: Folder, data_dir: str, tables: Sequence[str], num_batches: int, **settings
) -> Deployment:
    spark = work_dir.spark
    input_bytes = sum(
        Folder(spark, table_path(data_dir, table)).size_bytes() for table in tables
    )
    # Spark cannot coalesce small stateful partitions, so derive their count from the input size.
    num_tasks = input_bytes // num_batches // _MIN_BYTES_PER_TASK
    num_partitions = min(
        parallelism(spark), max(spark.sparkContext.defaultParallelism, num_tasks)
    )
    spark_settings = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        **settings.pop("spark_settings", {}),
    }
    settings.setdefault("join_lanes", default_salt_buckets(spark))
    max_bytes = _MAX_BYTES_PER_TASK * num_partitions
    source = partial(watch_table, spark, data_dir, max_bytes_per_trigger=max_bytes)
    return Deployment(
        spark,
        source,
        work_dir / "output",
        work_dir / "state",
        spark_settings=spark_settings,
        **settings,
    )


def _partition_by_arrival(
    table_dfs: dict[str, DataFrame], staging_dir: Folder
) -> list[int]:
    """Write each table partitioned by delivery. Return the non-empty delivery IDs, or ``[0]``."""
    spark = staging_dir.spark
    time_dfs = (
        df.select(col(arrival_column(name)).alias("ms"))
        for name, df in table_dfs.items()
    )
    min_ms, max_ms = (
        reduce(DataFrame.union, time_dfs).agg(F.min("ms"), F.max("ms")).first()
    )
    span_ms = 1 if min_ms is None else max_ms - min_ms + 1
    max_interval_ms = int(spark.conf.get(DELIVERY_MS_KEY, str(_DEFAULT_DELIVERY_MS)))
    min_deliveries = int(
        spark.conf.get(MIN_DELIVERIES_KEY, str(_DEFAULT_MIN_DELIVERIES))
    )
    interval_ms = -(-span_ms // max(min_deliveries, -(-span_ms // max_interval_ms)))

    def stage_table(table: str) -> None:
        elapsed_ms = col(arrival_column(table)).cast("decimal(20, 0)") - (min_ms or 0)
        delivery_id = call_function("div", elapsed_ms, lit(interval_ms))
        staged_df = table_dfs[table].withColumn("delivery", delivery_id)
        staged_df.write.partitionBy("delivery").parquet((staging_dir / table).path)

    run_concurrently(spark, *(partial(stage_table, table) for table in table_dfs))
    dir_names = {
        name for table in table_dfs for name in (staging_dir / table).names("delivery=")
    }
    return sorted(int(name.removeprefix("delivery=")) for name in dir_names) or [0]
