import pytest

from tests.llm.brute_force import tokenize_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries
from tidewatch.llm.license_expressions import evaluate, to_postfix
from tidewatch.llm.licenses import BASE_NOTICES, scan_licenses


@pytest.mark.parametrize(
    ("expression", "postfix", "labels", "restriction"),
    [
        ("MIT", "mit", "mit", 0.1),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "mit gpl-3.0-only cc-by-nc-4.0 and or",
            "cc-by-nc gpl mit",
            0.1,
        ),
        (
            "(MIT or GPL-2.0+) and CC-BY-4.0",
            "mit gpl-2.0+ or cc-by-4.0 and",
            "cc-by gpl mit",
            0.2,
        ),
        (
            "ISC AND GPL-2.0 WITH Classpath-2.0",
            "isc gpl-2.0 classpath-2.0 with and",
            "gpl isc",
            0.45,
        ),
        ("Apache-2.0. And so on", "apache-2.0", "apache-2", 0.15),
        ("MIT\nAND GPL-2.0", "mit", "mit", 0.1),
        ("((MIT AND (", "mit", "mit", 0.1),
        ("MIT) AND GPL-2.0", "mit", "mit", 0.1),
        ("Mitten-1.0", "mitten-1.0", "unknown", 0.8),
        ("OR", "", "unknown", 0.8),
        ("(" * 5000 + "MIT", "mit", "mit", 0.1),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_and_evaluates_spdx_expressions(
    expression, postfix, labels, restriction
):
    assert to_postfix(expression.encode()) == postfix.split()
    terms = evaluate(postfix.split())
    assert (sorted(terms.labels), terms.restriction) == (
        labels.split(),
        pytest.approx(restriction),
    )


def test_detects_license_notices_and_spdx_tags(spark):
    # These notices are synthetic test data and do not license anything.
    rows = [
        (1, "Ünder the MIT license? UNDER\nthe  (MIT) license; CC-BY-NC"),
        (2, "é // SPDX-License-Identifier: (MIT OR Apache-2.0)\nand more"),
        (3, "thunder the mit license, apache license version 20, cc by ncé"),
        (None, f"{random_text(17, 200_000)} all rights reserved"),
    ]
    results_by_id = {
        row.doc_id: row for row in scan_licenses(documents(spark, rows)).collect()
    }
    assert {
        doc_id: [m.word for m in row.mentions] for doc_id, row in results_by_id.items()
    } == {
        1: [4, 8],
        2: [1],
        3: [],
        None: [200_000],
    }
    assert {
        doc_id: (row.labels, row.restriction) for doc_id, row in results_by_id.items()
    } == {
        1: (["cc-by-nc", "mit"], 0.9),
        2: (["apache-2", "mit"], 0.1),
        3: ([], 0.0),
        None: (["all-rights-reserved"], 1.0),
    }


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_handles_edge_cases_and_empty_input(spark, texts):
    docs = with_conflicting_columns(documents(spark, [(1, text) for text in texts]))
    assert_same_rows(
        scan_licenses(docs)["n_words", "labels", "score"],
        [
            {"n_words": len(tokenize_words(text)), "labels": [], "score": "own"}
            for text in texts
        ],
    )


def test_query_matches_brute_force(spark, data_dir):
    phrase_labels = {
        tokenize_words(phrase): label for phrase, label in BASE_NOTICES.items()
    }
    expected = []
    for row in read_parquet_rows(data_dir, "documents"):
        words = tokenize_words(row["text"])
        matches = [
            (i, label)
            for i in range(len(words))
            for phrase, label in phrase_labels.items()
            if words[i : i + len(phrase)] == phrase
        ]
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(words),
                "n_base": len(matches),
                "first_word": matches[0][0] if matches else None,
                "last_word": matches[-1][0] if matches else None,
                "base_labels": ",".join(sorted({label for _, label in matches})),
            }
        )
    assert any(row["n_base"] for row in expected)
    assert_same_rows(
        queries.license_scan(spark, data_dir).drop("labels", "score"), expected
    )
