import pytest

import corpus_pipeline
from tests.llm.samples import random_text, with_conflicting_columns
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.tokens import decode
from tidewatch.storage import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
PASSAGE = random_text(100, 60)
ITEM = random_text(101, 12)
# Synthetic data: clean texts, symbol-heavy texts, duplicates, a shared passage and a benchmark leak.
TEXTS = {
    **{n: random_text(n, 80 + n) for n in range(30)},
    **{n: random_text(n, 80).replace(" ", "$$$ ") for n in range(30, 60)},
    60: random_text(1, 81).replace(" ", "  "),
    61: f"{random_text(61, 200)} {PASSAGE}",
    62: f"{PASSAGE}\n{random_text(62, 200)}",
    63: PASSAGE,
    64: f"{random_text(64, 90)} {ITEM}",
    65: random_text(65, 40_000),
}


def documents(spark, texts):
    rows = [(doc_id, text, None, text and len(text) or None) for doc_id, text in texts]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS.items()).write.parquet(f"{output_dir}/documents.parquet")
    label_rows = [(n, int(n < 30)) for n in range(60)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{output_dir}/labels.parquet")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    tokens = corpus_pipeline.run(spark, corpus_dir)
    assert tokens.filter("not is_lossless").isEmpty()
    texts = dict(
        tokens.select("doc_id", decode("token_ids", PieceModel.standard())).collect()
    )
    assert texts == {n: TEXTS[n] for n in (*range(30), 61, 65)} | {
        62: f"\n{random_text(62, 200)}"
    }


def test_quality_filter_keeps_some_but_not_all_rows_with_random_labels(
    spark, data_dir, tmp_path
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    random_labels = docs.selectExpr("doc_id", "pmod(hash(doc_id), 2) AS quality")
    random_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        0
        < corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count()
        < docs.count()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stages_preserve_schema_and_handle_edge_cases_and_empty_input(
    spark, corpus_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, None),
        (2, ""),
        (None, TEXTS[3]),
        (4, TEXTS[61]),
        (4, TEXTS[61]),
        (5, TEXTS[62]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = materialize(stage(spark, docs, corpus_dir))
    assert result.dtypes == docs.dtypes
    result = result.collect()
    assert {None, 4, 5} <= {row.doc_id for row in result}
    assert all(set(row[4:]) == {"own"} for row in result)
    assert all((row.n_chars or 0) == len(row.text or "") for row in result)
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
