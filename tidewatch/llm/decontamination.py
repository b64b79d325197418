"""Benchmark contamination detection by winnowing, using only built-in Spark functions.

Each span of words is fingerprinted by its minimum k-gram hash (its minimizer). Adjacent spans
usually share a minimizer, so a text yields few fingerprints, while identical spans always yield
the same one (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting", 2003). Training document fingerprints are joined to benchmark fingerprints. Each
hit is then expanded into its candidate windows, which are verified by exact match.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tidewatch.llm.columns import (
    broadcast_if_small,
    document_key,
    join_document_results,
)
from tidewatch.llm.sieve import DEFAULT_BLOOM_SLOTS, apply_bloom_filter
from tidewatch.operators.lookups import look_up
from tidewatch.storage import materialize

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Java regex matches a class of single characters with one lookup, but tests ranges sequentially.
_WORD_PATTERN = (
    "[^" + "".join(rf"\x{ord(separator):02x}" for separator in _SEPARATORS) + "]+"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 32 << 20,
    bloom_slots: int = DEFAULT_BLOOM_SLOTS,
) -> DataFrame:
    """Flag the words in ``docs`` that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    item is split into sliding windows of ``window`` words; a shorter item is a single window. The
    benchmark is broadcast if its windows fit in ``max_broadcast_bytes``. Otherwise it is shuffled,
    and the document fingerprints are first pruned by a Bloom filter with ``bloom_slots`` slots.
    Allow one slot per 15 windows.

    Returns every row of ``docs`` with these columns added, replacing any with the same name:
    ``n_words``, ``hit_words`` (zero-based positions of the flagged words), ``item_ids`` (distinct,
    sorted ids of the matched items) and ``contaminated``.

    A null text has no words, and an item without words never matches. An item with a null id flags
    words but is omitted from ``item_ids``. Duplicate items count once; duplicate documents, and
    those with a null ``doc_id``, each get their own result. An empty benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("window must be positive")
    windows_df = materialize(_benchmark_windows(benchmark, window))
    size_bytes = F.sum(octet_length("window") + 16 * size("item_ids") + 32)
    spans, size_bytes = windows_df.agg(
        collect_set("span"), coalesce(size_bytes, lit(0))
    ).first()

    def with_join_hint(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, size_bytes, max_broadcast_bytes)

    lookup_df = windows_df.groupBy("span", "fingerprint").agg(
        collect_set("length").alias("lengths")
    )
    fingerprints_df = _document_fingerprints(docs, sorted(spans) or [window], window)
    if size_bytes > max_broadcast_bytes:
        fingerprints_df = apply_bloom_filter(
            fingerprints_df, windows_df, ["span", "fingerprint"], bloom_slots
        )
    hits_df = look_up(
        fingerprints_df, with_join_hint(lookup_df), ["span", "fingerprint"]
    )
    window_items_df = windows_df.select("window", "length", "item_ids")
    matches_df = _expand_hits_to_windows(hits_df).join(
        with_join_hint(window_items_df), ["window", "length"]
    )

    positions = sequence("start", col("start") + col("length") - 1)
    results_df = matches_df.groupBy("doc_id", "text_hash").agg(
        _array_union_agg(positions).alias("hit_words"),
        _array_union_agg(col("item_ids")).alias("item_ids"),
    )
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    # Materialize the results so Spark knows their size and can skip shuffling the texts if small.
    return join_document_results(
        docs.withColumn("n_words", n_words), materialize(results_df)
    ).withColumns(
        {
            "hit_words": coalesce("hit_words", F.array()),
            "item_ids": coalesce("item_ids", F.array()),
            "contaminated": col("hit_words").isNotNull(),
        }
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct benchmark windows, each fingerprinted on its first ``span`` words.

    The span is ``window``, halved repeatedly for a short item until it fits. This limits the number
    of distinct spans for which the documents must be winnowed.
    """

    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window))
        starts = when(length > 0, sequence(lit(1), size(words) - length + 1))
        return transform(starts, lambda start: F.slice(words, start, length))

    words = col("words")
    candidate_spans = [window >> shift for shift in range(window.bit_length())]
    span_fingerprints = (
        when(
            size(words) >= span,
            struct(
                lit(span).alias("span"),
                _minimizer_hashes(words, span)[0].alias("fingerprint"),
            ),
        )
        for span in candidate_spans
    )
    return (
        benchmark.select(
            "item_id", explode(_let(_words("text"), build_windows)).alias("words")
        )
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("choice", coalesce(*span_fingerprints))
        .select(
            array_join(words, " ").alias("window"),
            size(words).alias("length"),
            "choice.*",
            "item_ids",
        )
    )


def _document_fingerprints(docs: DataFrame, spans: list[int], window: int) -> DataFrame:
    """Return one row per run of equal minimizers, with its length (``starts``) and context words."""

    def winnow(words: Column, span: int) -> Column:
        max_length = min(2 * span, window)

        def encode_runs(minimizers: Column) -> Column:
            def build_run(start: Column, end: Column) -> Column:
                run_length = coalesce(end, size(minimizers)) - start
                return struct(
                    lit(span).alias("span"),
                    minimizers[start].alias("fingerprint"),
                    start.alias("first"),
                    run_length.alias("starts"),
                    F.slice(words, start + 1, run_length + (max_length - 1)).alias(
                        "context"
                    ),
                )

            run_starts = F.filter(
                _indices(size(minimizers)),
                lambda i: ~minimizers[i].eqNullSafe(get(minimizers, i - 1)),
            )
            return _let(
                run_starts,
                lambda starts: transform(
                    starts, lambda s, i: build_run(s, get(starts, i + 1))
                ),
            )

        return _let(_minimizer_hashes(words, span), encode_runs)

    runs = _let(
        _words("text"), lambda words: concat(*(winnow(words, s) for s in spans))
    )
    return docs.select(*document_key(docs), "text").select(
        "doc_id", "text_hash", inline(runs)
    )


def _expand_hits_to_windows(hits_df: DataFrame) -> DataFrame:
    """Expand each hit into candidate windows of every benchmark length for its fingerprint."""
    windows = transform(
        _indices(col("starts")),
        lambda offset: struct(
            (col("first") + offset).alias("start"),
            array_join(F.slice("context", offset + 1, col("length")), " ").alias(
                "window"
            ),
        ),
    )
    exploded_df = hits_df.withColumn("length", explode("lengths"))
    return exploded_df.select("doc_id", "text_hash", "length", inline(windows))


def _words(text: str) -> Column:
    replacements = ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(
        coalesce(text, lit("")), ascii_uppercase + _SEPARATORS, replacements
    )
    return array_remove(split(normalized, " "), "")


def _minimizer_hashes(words: Column, span: int) -> Column:
    """Return the minimum k-gram hash of each window of ``span`` words, with k = ceil(span / 2)."""
    k = (span + 1) // 2
    word_hashes = transform(words, lambda word: xxhash64(word))
    return _sliding_reduce(
        _sliding_reduce(word_hashes, k, xxhash64), span - k + 1, least
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    def reduce_windows(array: Column) -> Column:
        starts = _indices(size(array) - (width - 1))
        return transform(
            starts, lambda start: combine(*(array[start + i] for i in range(width)))
        )

    return values if width == 1 else _let(values, reduce_windows)


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once so Spark cannot inline it into a loop."""
    return transform(F.array(value), body)[0]


def _array_union_agg(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
