"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword. For each bit, a binary naive Bayes classifier over byte n-grams
separates the languages with that bit set from the rest. A text is assigned the language whose
codeword minimizes a loss over the classifier margins, with each bit weighted by its accuracy for
that language (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting
Output Codes", 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidewatch.llm.arrays import run_start_mask, mix64, unpack_binary
from tidewatch.llm.columns import utf8_bytes, with_struct_fields

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4, 6)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BYTES_AT_ONCE = 1 << 16
_EXHAUSTIVE_CODE_LANGUAGES = 5
# Fraction of each language's n-grams assumed to come from foreign words, names and noise.
_SMOOTHING_WEIGHT = 0.02
_NOISE = 0.001
# Weights are quantized to multiples of 1/64, so sums are exact regardless of batching.
_WEIGHT_STEPS = 64
# Maps every non-letter ASCII byte to a space.
_LETTER_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)
_PREDICTION_SCHEMA = "choice int, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``codewords`` (+1 or -1) and ``reliability`` have shape (languages, bits). ``weights`` has shape
    (bits, n-gram buckets).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return classifier margins with shape (texts, bits). A positive margin predicts +1."""
        sums = np.zeros((len(self.weights), len(texts)))
        lengths = np.zeros(len(texts))
        for row_ids, buckets in _iter_ngram_buckets(texts):
            starts = np.flatnonzero(run_start_mask(row_ids))
            lengths[row_ids[starts]] += np.diff(starts, append=len(row_ids))
            for bit_sums, weights in zip(sums, self.weights):
                position_scores = weights.take(buckets).sum(axis=0, dtype=np.int32)
                bit_sums[row_ids[starts]] += (
                    np.add.reduceat(position_scores, starts) / _WEIGHT_STEPS
                )
        # Overlapping n-grams are highly correlated, so evidence grows sublinearly with their count.
        return (sums / np.sqrt(np.maximum(lengths, 1) * len(_NGRAM_ORDERS))).T

    def decode(
        self, margins: np.ndarray, min_score_gap: float
    ) -> tuple[np.ndarray, ...]:
        """Return each text's nearest codeword index, confidence score and ambiguity flag."""
        weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half of their bits; doubling restores the margins' scale.
        scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        scores = np.sort(scores / scores.sum(axis=1, keepdims=True), axis=1)
        runner_up = scores[:, -2] if len(self.languages) > 1 else 0
        return (
            losses.argmin(axis=1),
            scores[:, -1],
            scores[:, -1] - runner_up < min_score_gap,
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build codewords that differ pairwise in at least half of their bits.

    Uses an exhaustive code for a small number of languages and Hadamard matrix rows otherwise.
    """
    labels = np.arange(num_languages)[:, None]
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, max(2, 2**num_languages // 2)) >> labels & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 2 ** (num_languages - 1).bit_length()) & labels
            )
            & 1
        )
    return 2 * bits.astype(np.int8) - 1


def fit_language_model(
    train_df: DataFrame, max_languages: int = 128, reliability_examples: int = 2000
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    N-grams are counted over all such rows, including duplicates. Per-bit reliability is estimated
    on about ``reliability_examples`` rows per language, sampled by text hash. To bound the model
    size, raises ``ValueError`` if there are more than ``max_languages`` languages. Empty training
    data produces a model with no languages.
    """
    train_df = train_df.filter(col("lang").isNotNull() & _has_letter("text"))
    class_counts = dict(
        train_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(class_counts) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    languages = tuple(sorted(class_counts))
    codebook = codewords(len(languages))
    if not languages:
        return LanguageModel(
            languages, codebook, np.ones(codebook.shape), np.zeros((0, _NUM_BUCKETS))
        )

    label = (array_position(lit(list(languages)), col("lang")) - 1).alias("label")
    train_df = train_df.select(label, "text")
    weights = _compute_bit_weights(_count_ngrams(train_df, len(languages)), codebook)
    model = LanguageModel(languages, codebook, np.ones(codebook.shape), weights)

    class_count = lit([class_counts[language] for language in languages])[
        col("label").cast("int")
    ]
    sample_df = train_df.filter(
        pmod(xxhash64("text"), class_count) < reliability_examples
    )
    return replace(model, reliability=_estimate_reliability(model, sample_df))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict each row's language independently from its full ``text``.

    Returns every row of ``docs`` with these columns added, replacing any with the same name:
    ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (true if the top two scores differ by less
    than ``min_score_gap``). Ties go to the language that sorts first.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and ``ambiguous`` false. Duplicate rows get identical results, and empty input returns
    no rows.
    """
    fallback = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(False).alias("ambiguous"),
    )
    if not model.languages:
        return with_struct_fields(docs, fallback)

    def predict(texts: pa.Array) -> pa.Array:
        labels, scores, ambiguous = model.decode(model.margins(texts), min_score_gap)
        fields = [labels.astype(np.int32), scores, ambiguous]
        return pa.StructArray.from_arrays(fields, ["choice", "score", "ambiguous"])

    decoded = arrow_udf(predict, _PREDICTION_SCHEMA)(_lowercase_utf8("text"))
    prediction = struct(
        lit(list(model.languages))[decoded.choice].alias("lang_pred"),
        decoded.score.alias("score"),
        decoded.ambiguous.alias("ambiguous"),
    )
    return with_struct_fields(
        docs, when(_has_letter("text"), prediction).otherwise(fallback)
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _lowercase_utf8(text_col: str) -> Column:
    return utf8_bytes(lower(text_col))


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, each byte position's row index and its hash bucket per n-gram order.

    Each text is normalized to its runs of letters, separated and padded by single spaces.
    """
    data, offsets = unpack_binary(texts)
    multipliers = mix64(np.array(_NGRAM_ORDERS)) | 1
    chunk_bounds = [
        *np.flatnonzero(run_start_mask(offsets[:-1] // _BYTES_AT_ONCE)),
        len(texts),
    ]
    for start_row, end_row in zip(chunk_bounds, chunk_bounds[1:]):
        local_offsets = offsets[start_row : end_row + 1] - offsets[start_row]
        letters = _LETTER_TABLE.take(data[offsets[start_row] : offsets[end_row]])
        separators = np.tile(np.frombuffer(b" \0 ", np.uint8), len(local_offsets))
        buffer = np.insert(letters, np.repeat(local_offsets, 3), separators)
        buffer = buffer.compress((buffer != ord(" ")) | run_start_mask(buffer))
        # Pad the separators to eight null bytes so that no n-gram spans two texts.
        buffer = np.insert(buffer, np.repeat(np.flatnonzero(buffer == 0), 7), 0)[1:]
        positions = np.flatnonzero(buffer[:-1])
        row_bounds = np.searchsorted(positions, np.flatnonzero(buffer == 0)[::8])
        row_ids = np.repeat(np.arange(start_row, end_row), np.diff(row_bounds))
        sliding_view = np.ndarray(len(buffer) - 7, "<u8", buffer.data, strides=(1,))
        for start in range(0, len(positions), 2 * _BYTES_AT_ONCE):
            batch = slice(start, start + 2 * _BYTES_AT_ONCE)
            windows = sliding_view[positions[batch]]
            hashes = [
                (windows << 64 - 8 * n >> 64 - 8 * n) * m
                for n, m in zip(_NGRAM_ORDERS, multipliers)
            ]
            yield row_ids[batch], (np.stack(hashes) >> 64 - _BUCKET_BITS).view(np.int64)


def _count_ngrams(train_df: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-grams per (language, bucket), pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_languages * _NUM_BUCKETS, np.int64)
        for batch in batches:
            offsets = batch["label"].to_numpy() * _NUM_BUCKETS
            for row_ids, buckets in _iter_ngram_buckets(batch["text"]):
                np.add.at(counts, (offsets[row_ids] + buckets).ravel(), 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "count": counts[flat_indices]})

    lowercase_df = train_df.withColumn("text", _lowercase_utf8("text"))
    partial_counts_df = lowercase_df.mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_languages * _NUM_BUCKETS)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(num_languages, _NUM_BUCKETS)


def _compute_bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute the quantized n-gram log-likelihood ratios for each bit's classifier."""
    freqs = counts / counts.sum(axis=1, keepdims=True)
    freqs = (1 - _SMOOTHING_WEIGHT) * freqs + _SMOOTHING_WEIGHT * freqs.mean(axis=0)

    def compute_likelihoods(mask: np.ndarray) -> np.ndarray:
        return (
            mask / np.maximum(mask.sum(axis=0), 1)
        ).T @ freqs + _NOISE / _NUM_BUCKETS

    log_ratios = np.log(
        compute_likelihoods(codebook > 0) / compute_likelihoods(codebook < 0)
    )
    return np.round(_WEIGHT_STEPS * log_ratios).astype(np.int16)


def _estimate_reliability(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Estimate the Laplace-smoothed accuracy of each bit's classifier for each language."""

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        correct, total = np.zeros((2, *model.codewords.shape), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            np.add.at(
                correct,
                labels,
                model.margins(batch["text"]) * model.codewords[labels] > 0,
            )
            np.add.at(total, labels, 1)
        flat_indices = np.arange(total.size)
        yield pa.record_batch(
            {"cell": flat_indices, "right": correct.ravel(), "seen": total.ravel()}
        )

    lowercase_df = sample_df.withColumn("text", _lowercase_utf8("text"))
    accuracy = ((F.sum("right") + 1) / (F.sum("seen") + 2)).alias("share")
    partial_counts_df = lowercase_df.mapInArrow(
        evaluate_partition, "cell long, right long, seen long"
    )
    reliability = np.full(model.codewords.shape, 0.5)
    for row in partial_counts_df.groupBy("cell").agg(accuracy).collect():
        reliability.flat[row.cell] = row.share
    return reliability
