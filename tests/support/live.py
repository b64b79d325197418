"""Test harness for running streaming jobs one micro-batch at a time."""

import json
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support.rows import make_arrow_table
from tidewatch.sources.schemas import TABLE_SCHEMAS
from tidewatch.sources.tables import watch_table
from tidewatch.storage import Folder
from tidewatch.streaming.deployment import Deployment, Job
from tidewatch.streaming.runner import run_jobs


class StreamingHarness:
    """Runs streaming jobs against test input.

    Each ``deliver`` call resumes the jobs from their checkpoints, processes new rows, and stops.
    """

    def __init__(self, spark: SparkSession, root: Path, *jobs: Job, **settings):
        self.jobs = jobs
        self.inbox = root / "inbox"
        self.output = Folder(spark, str(root / "output"))
        self.deployment = Deployment(
            spark,
            lambda table: watch_table(spark, str(self.inbox), table),
            self.output,
            Folder(spark, str(root / "state")),
            **settings,
        )
        self._file_numbers = count()
        for table in TABLE_SCHEMAS:
            (self.inbox / f"{table}.parquet").mkdir(parents=True)

    def put(self, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            file = (
                self.inbox / f"{table}.parquet" / f"{next(self._file_numbers)}.parquet"
            )
            pq.write_table(make_arrow_table(table, rows), file)

    def deliver(self, **tables: list[dict]) -> None:
        self.put(**tables)
        run_jobs(self.deployment, *self.jobs)

    def feed(self, name: str, batch_id: int | str = "*") -> list[dict]:
        """Return a feed's JSON records exactly as a subscriber would read them."""
        files = sorted((Path(self.output.path) / name).glob(f"batch={batch_id}/*.json"))
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
