"""Helpers for checking how much data a query scans and outputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def count_operator_output_rows(df: DataFrame, operator: str) -> int:
    """Run the query and sum ``numOutputRows`` over plan nodes whose name contains ``operator``."""

    def sum_output_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_output_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_output_rows(node.plan())
        row_count = (
            node.metrics().apply("numOutputRows").value() if operator in name else 0
        )
        return row_count + sum(
            sum_output_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_output_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def unreadable_rows(files: list[Path]) -> Iterator[None]:
    """Temporarily corrupt data pages in the Parquet files, leaving their footers intact."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        corrupted = bytearray(content)
        row_group = pq.read_metadata(file).row_group(0)
        for column in map(row_group.column, range(row_group.num_columns)):
            corrupted[column.data_page_offset : column.data_page_offset + 8] = (
                b"\xff" * 8
            )
        file.write_bytes(corrupted)
        file.with_name(f".{file.name}.crc").unlink()
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
