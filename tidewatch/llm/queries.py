"""Predefined queries that each apply one corpus operator to a full table in a data directory.

Long texts are reported as digests so that results are easy to compare across runs.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tidewatch.llm.columns import with_struct_fields
from tidewatch.llm.decontamination import find_contamination
from tidewatch.llm.language import fit_language_model, identify_language
from tidewatch.llm.licenses import BASE_NOTICES, scan_licenses
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.quality import fit_quality_rules, score_quality
from tidewatch.llm.simhash import find_near_duplicate_groups
from tidewatch.llm.style_tree import extract_main_text
from tidewatch.llm.substring_dedup import remove_repeated_windows
from tidewatch.llm.suffix_dedup import remove_repeated_bytes
from tidewatch.llm.tables import held_out, read_corpus_table
from tidewatch.llm.tokens import round_trip
from tidewatch.llm.vector_search import quantize, top_inner_products


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report per-document statistics."""
    docs = remove_repeated_bytes(_read_documents(spark, data_dir), min_length=50)
    removed = aggregate(
        "removed_spans", _to_long(lit(0)), lambda acc, s: acc + s.end - s.start
    )
    return docs.select(
        "doc_id",
        _to_long(coalesce(octet_length("text"), lit(0))).alias("n_bytes"),
        removed.alias("n_removed"),
        _to_long(size("removed_spans")).alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with their restrictiveness as ``score``."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention.phrase.isin(*BASE_NOTICES)
    )
    base_labels = sort_array(array_distinct(flatten(base_mentions.labels)))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _to_long(size(base_mentions)).alias("n_base"),
        array_min(base_mentions.word).alias("first_word"),
        array_max(base_mentions.word).alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding held-out labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_quality(docs, fit_quality_rules(docs, labels), threshold=0.3)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and report per-document statistics."""
    docs = remove_repeated_windows(_read_documents(spark, data_dir), window=35)
    return docs.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = round_trip("text", PieceModel.standard())
    return with_struct_fields(_read_documents(spark, data_dir), tokens).select(
        "doc_id",
        _to_long(size("ids")).alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        _to_long(size("hit_words")).alias("n_hit"),
        _to_long(size("item_ids")).alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle=4, max_distance=4
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", _to_long(length("text")).alias("n_chars")
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the query ``name``. Not every query has one."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _to_long(column: Column) -> Column:
    return column.cast("long")


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)
