"""A file-backed fake of Spark's Kafka connector with the same schema and options.

``kafka.bootstrap.servers`` is interpreted as a directory. Readers load ``records.parquet`` from it.
Each client's options and any written records are saved there as JSON files.
"""

import json
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeConnector(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fake-kafka"

    def schema(self) -> str:
        return """key binary, value binary, topic string,
            partition int, offset long, timestamp timestamp, timestampType int"""

    def reader(self, schema):
        return _Reader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


class _Client:
    def __init__(self, options):
        self.options = {name.lower(): value for name, value in options.items()}
        self.folder = Path(self.options["kafka.bootstrap.servers"])
        self.note(type(self).__name__, self.options)

    def note(self, prefix: str, content) -> None:
        (self.folder / f"{prefix.strip('_')}-{uuid.uuid4().hex}.json").write_text(
            json.dumps(content)
        )

    def read(self, partition):
        for row in pq.read_table(self.folder / "records.parquet").to_pylist():
            if row["topic"] in self.options["subscribe"].split(","):
                yield tuple(row.values())


class _Reader(_Client, DataSourceReader):
    pass


class _StreamReader(_Client, DataSourceStreamReader):
    def initialOffset(self):
        return {"done": 0}

    def latestOffset(self):
        return {"done": 1}

    def partitions(self, start, end):
        return [InputPartition(0)] if start != end else []


class _Writer(_Client, DataSourceWriter):
    def write(self, rows):
        self.note(
            "sent", [[row.topic, row.key.decode(), row.value.hex()] for row in rows]
        )
        return WriterCommitMessage()
