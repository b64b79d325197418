"""JSON Lines import and export that preserves nulls, NaN, long integers and arbitrary text."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.storage import Folder, materialize

_CORRUPT_RECORD_COLUMN = "_unreadable_line"


@dataclass(frozen=True)
class JsonImportResult:
    """The parsed ``records`` and the corrupt (``unreadable``) lines with their source files."""

    records: DataFrame
    unreadable: DataFrame


def export_json_lines(records: DataFrame, folder: Folder) -> None:
    """Write one UTF-8 JSON object per record, including nulls. The folder must not exist yet."""
    records.write.option("ignoreNullFields", False).json(folder.path)


def import_json_lines(folder: Folder, schema: StructType) -> JsonImportResult:
    """Read JSON Lines with an explicit schema. Unknown fields and blank lines are ignored."""
    read_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    reader = folder.spark.read.schema(read_schema).options(
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    # With column pruning, Spark parses only the fields a query uses, so whether a line is corrupt
    # would depend on the query. Materialize to parse each line once against the full schema.
    lines = materialize(
        reader.json(folder.path).withColumn("_file", col("_metadata.file_path"))
    )
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    reparsed = materialize(
        _reparse_corrupt_records(lines.where(corrupt_record.isNotNull()))
    )
    return JsonImportResult(
        records=lines.union(reparsed)
        .where(corrupt_record.isNull())
        .select(*schema.names),
        unreadable=reparsed.where(corrupt_record.isNotNull())
        .select("_file", corrupt_record)
        .toDF("file", "line"),
    )


def _reparse_corrupt_records(corrupt_df: DataFrame) -> DataFrame:
    """Reparse in Python, since Spark rejects valid JSON with very long field names or strings."""
    arrow_schema = to_arrow_schema(corrupt_df.schema)

    def coerce_value(value: object, data_type: pa.DataType) -> object:
        if pa.types.is_struct(data_type) and isinstance(value, dict):
            return {
                field.name: coerce_value(value.get(field.name), field.type)
                for field in data_type
            }
        if pa.types.is_map(data_type) and isinstance(value, dict):
            return {
                key: coerce_value(item, data_type.item_type)
                for key, item in value.items()
            }
        is_non_finite = pa.types.is_floating(data_type) and value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_non_finite else value

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = pa.struct(arrow_schema)
        for batch in batches:
            rows = batch.to_pylist()
            for index, row in enumerate(rows):
                try:
                    parsed = coerce_value(
                        json.loads(row[_CORRUPT_RECORD_COLUMN]), record_type
                    ) | {_CORRUPT_RECORD_COLUMN: None}
                    pa.scalar(parsed, record_type)
                except (ValueError, TypeError, OverflowError, RecursionError):
                    continue
                rows[index] = parsed
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return corrupt_df.mapInArrow(parse_batches, corrupt_df.schema)
