"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name."""
    field_names = df.select(struct_col).schema[0].dataType.names
    # Stage the struct under one of its field names, the only names known to be safe to overwrite.
    temp_col = field_names[0]
    return df.withColumn(temp_col, struct_col).withColumns(
        {n: col(temp_col)[n] for n in field_names}
    )


def document_key(docs: DataFrame) -> list[Column]:
    """Return the document join key: the id, plus a hash to distinguish texts that share an id."""
    return [
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(utf8_bytes(docs["text"])).alias("text_hash"),
    ]


def join_document_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join ``results_df``, which must have at most one row per ``document_key``, to ``docs``.

    Every row of ``docs`` is preserved. Unmatched rows get nulls in the result columns.
    """
    result_cols = [
        name for name in results_df.columns if name not in ("doc_id", "text_hash")
    ]
    # Stage the join key under a result column name, which is safe to overwrite. Precomputing it
    # as a column keeps the text out of the shuffle unless it is needed downstream.
    key_col = result_cols[0]
    left = docs.drop(*result_cols).withColumn(key_col, struct(*document_key(docs)))
    right = results_df.select(struct("doc_id", "text_hash").alias("key"), *result_cols)
    return left.join(right, left[key_col] == right["key"], "left").drop(
        left[key_col], right["key"]
    )


def broadcast_if_small(df: DataFrame, size: int, threshold: int) -> DataFrame:
    """Hint a broadcast join if the measured ``size`` is within ``threshold``, else sort-merge."""
    return broadcast(df) if size <= threshold else df.hint("merge")
