import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.samples import documents, with_conflicting_columns
from tidewatch.llm import queries
from tidewatch.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_language,
)

EXAMPLES_SCHEMA = "lang string, text string"
# Seven synthetic languages, each with its own alphabet.
ALPHABETS = dict(
    zip("abcdefg", ["abcde", "defgh", "ghijk", "jklmn", "mnopé", "éжзий", "иqrsa"])
)


def random_sentence(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_sentence(lang, 200, seed))
        for lang in ALPHABETS
        for seed in range(1, 9)
    ]
    rows += [(None, "unlabelled"), ("h", None), ("h", "123"), rows[0]]
    return fit_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codeword_hamming_distance_is_at_least_half_the_length(languages):
    codebook = codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_downweights_unreliable_bits_and_flags_ties():
    codebook = codewords(4)
    model = LanguageModel(tuple("abcd"), codebook, np.ones(codebook.shape), np.zeros(0))
    single_bit_errors = 9.0 * codebook[2] * (1 - 2 * np.eye(7))
    predicted, _, ambiguous = model.decode(single_bit_errors, 0.5)
    assert (predicted == 2).all() and not ambiguous.any()

    tied_margins = 9.0 * codebook[[0]]
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    tied_margins[0, differing_bits[:2]] *= -1
    assert model.decode(tied_margins, 0.5)[2].all()
    model.reliability[1, differing_bits[2:]] = 0.1
    assert model.decode(tied_margins, 0.5)[0].tolist() == [1]


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    assert model.languages == tuple(ALPHABETS)
    expected = {random_sentence(lang, 6).upper(): lang for lang in ALPHABETS}
    expected |= {None: "und", "": "und", "12 !? 🙂 €": "und"}
    expected[f"{random_sentence('a', 20_000)} {random_sentence('d', 90_000)}"] = "d"
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    rows = identify_language(docs, model).collect()
    assert [row.lang_pred for row in rows] == [expected[row.text] for row in rows]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert len(rows) == 2 * len(expected) and not any(row.ambiguous for row in rows)


def test_unknown_script_is_ambiguous(spark, model):
    row = identify_language(documents(spark, [(1, "漢字")]), model).first()
    assert row.lang_pred in model.languages and row.ambiguous


def test_margins_are_independent_of_batching(model):
    texts = [
        random_sentence("a", 3),
        "",
        "x",
        "  ",
        random_sentence("f", 30_000),
        random_sentence("b", 1),
    ]
    unbatched_margins = [model.margins(pa.array([text], pa.binary())) for text in texts]
    assert (
        model.margins(pa.array(texts, pa.binary())) == np.vstack(unbatched_margins)
    ).all()


@pytest.mark.parametrize(
    ("examples", "expected"), [([], "und"), ([("xx", "words")], "xx")]
)
def test_model_with_zero_or_one_language(spark, examples, expected):
    model = fit_language_model(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "text")]), model).first().lang_pred
        == expected
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        fit_language_model(
            spark.createDataFrame([("a", "a"), ("b", "b")], EXAMPLES_SCHEMA), 1
        )


def test_accuracy_on_held_out_documents(spark, data_dir):
    ground_truth = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (
        queries.language_id(spark, data_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
