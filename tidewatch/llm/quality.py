"""Text quality scoring with a rule ensemble trained on text statistics."""

import string
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tidewatch.llm.arrays import each_value
from tidewatch.llm.columns import utf8_bytes
from tidewatch.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

STATISTICS = (
    "words",
    "mean_word_bytes",
    "words_per_line",
    "word_variety",
    "doubled_word_share",
    "repeated_line_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "punctuation_per_word",
)

_PUNCTUATION = ".,;:?"
_SYMBOL_CHARS = [char for char in string.punctuation if char not in _PUNCTUATION]
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    _SYMBOL_CHARS,
    _PUNCTUATION,
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], np.int64
)


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text. All are 0 for null or empty text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        rows = np.array(
            [_compute_statistics(text) for text in each_value(texts)], float
        )
        return pa.StructArray.from_arrays(
            list(rows.reshape(-1, len(STATISTICS)).T), STATISTICS
        )

    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return arrow_udf(compute_batch, schema)(utf8_bytes(text))


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> RuleEnsemble:
    """Fit a rule ensemble on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Samples at most ``max_examples`` labelled documents by ``doc_id`` hash and collects only their
    statistics to the driver. Labels with a null id or any other quality value are ignored, and
    duplicate labels are dropped. A document with both labels yields one example per class. With no
    training examples, every document scores 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, rules: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality using only its full ``text``.

    Returns every row of ``docs`` with two columns added or overwritten: ``score``, the probability
    that the text is high quality, and ``predicted``, 1 if ``score >= threshold`` and 0 otherwise.
    Null text is scored as empty text. Duplicate rows get identical results, and empty input returns
    no rows.
    """
    scored = docs.withColumn("score", text_statistics("text"))
    scored = scored.withColumn("score", rules.probability(col("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0,) * len(STATISTICS)
    lines = [line for line in text.splitlines() if line]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    uppercase, lowercase, digits, symbols, punctuation = (
        _CHAR_CLASS_MASKS @ histogram
    ).tolist()
    total_word_bytes = sum(map(len, words))
    return (
        len(words),
        total_word_bytes / len(words),
        len(words) / len(lines),
        # Vocabulary grows as a power of length (Heaps' law), so the exponent is length-independent.
        log(1 + len(set(words))) / log(1 + len(words)),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        # Exclude the first uppercase letter, which carries no signal.
        max(uppercase - 1, 0) / max(uppercase + lowercase, 1),
        digits / total_word_bytes,
        symbols / total_word_bytes,
        punctuation / len(words),
    )
