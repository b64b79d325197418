"""Pipeline that turns raw documents into the token ids of a training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns. Nulls, empty texts and duplicate rows are handled as documented by
the operators in ``tidewatch.llm``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from tidewatch.llm.columns import with_struct_fields
from tidewatch.llm.decontamination import find_contamination
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.quality import fit_quality_rules, score_quality
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.llm.suffix_dedup import remove_repeated_bytes
from tidewatch.llm.tables import held_out, read_corpus_table
from tidewatch.llm.tokens import round_trip
from tidewatch.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules trained on the labelled documents in ``sf_dir``."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    rules = fit_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"), train_labels
    )
    scored = score_quality(_nest_columns(docs), rules, threshold=0.3)
    return _unnest_columns(scored.filter(col("predicted") == 1))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents this leaves empty."""
    deduped = remove_repeated_bytes(_nest_columns(docs), min_length=50)
    is_unchanged = size("removed_spans") == 0
    span = get("removed_spans", 0)
    deduped = deduped.filter(
        is_unchanged | (span.end - span.start < octet_length("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("kept_text"))
        deduped = deduped.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unnest_columns(deduped, "kept_text")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(_nest_columns(docs), benchmark, window=10)
    return _unnest_columns(flagged.filter(~col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether the round trip is lossless."""
    return with_struct_fields(docs, round_trip("text", PieceModel.standard())).select(
        "doc_id",
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a ``row`` struct so operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unnest_columns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    return docs.select(col("row").withField("text", col(text_col)).alias("row")).select(
        "row.*"
    )
