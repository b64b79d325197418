"""Corpus table loading and the holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tidewatch.sources.tables import table_path

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from all model training."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0
