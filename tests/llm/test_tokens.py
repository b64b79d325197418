import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries, tokens
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.tokens import Decoder, Encoder, decode, encode

EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "=",
    "----",
    "a",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "é",
    "𝄞",
    "�",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.standard()


@pytest.fixture(scope="module")
def model_file(model) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def coders(model) -> tuple[Encoder, Decoder]:
    return Encoder(model), Decoder(model)


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(max_size=3)
        | st.integers(259, 31_999)
    )
)
def test_encoding_matches_sentencepiece(model, library, coders, parts):
    text = "".join(
        model.pieces[part] if isinstance(part, int) else part for part in parts
    )
    assert coders[0].encode([text]).to_pylist() == [library.encode(text)]


@pytest.mark.parametrize("unit", [" ", "=", "a", "ab", "* "])
def test_merge_tie_breaking_matches_sentencepiece(library, coders, unit):
    texts = [
        unit * count + suffix for count in [*range(70), 20_001] for suffix in ("", "x")
    ]
    assert coders[0].encode(texts).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("stretch", [1, 5, 64])
def test_chunked_word_encoding_matches_sentencepiece(
    model, library, monkeypatch, stretch
):
    monkeypatch.setattr(tokens, "_STRETCH_CHARACTERS", stretch)
    monkeypatch.setattr(tokens, "_FIRST_MARGIN", 1)
    rng = random.Random(stretch)
    alpha_pieces = [
        piece for piece in model.pieces if piece.isascii() and piece.isalpha()
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300)))
        for fragments in (
            alpha_pieces,
            EDGE_CASE_FRAGMENTS,
            "acgt",
            "aaaaaaab",
            "=-",
            " ",
        )
        for _ in range(40)
    ]
    assert Encoder(model).encode(texts).to_pylist() == library.encode(texts)


def test_long_word_needs_few_pair_validator_calls(model, library, monkeypatch):
    batch_sizes = []
    original_call = tokens._TokenPairValidator.__call__

    def validator_spy(self, left, right):
        batch_sizes.append(len(left))
        return original_call(self, left, right)

    monkeypatch.setattr(tokens._TokenPairValidator, "__call__", validator_spy)
    word = "".join(random.Random(0).choices("acgt", k=200_000))
    assert Encoder(model).encode([word]).to_pylist() == [library.encode(word)]
    assert len(batch_sizes) < 5000


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(120, 280)
        | st.sampled_from([35, 28_705, 31_999])
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, coders, ids):
    assert coders[1].text(np.array(ids, np.int32)) == library.decode(ids)


@pytest.mark.parametrize("count", [0, 2])
def test_edge_case_and_long_texts_round_trip(spark, model, library, count):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(18, 50_000),
        random_text(19, 20_000).replace(" ", ""),
    ] * count
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    encoded = docs.select(encode("text", model).alias("ids"))
    assert_same_rows(
        encoded.withColumn("text", decode("ids", model)),
        [{"ids": library.encode(text or ""), "text": text or ""} for text in texts],
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark, model):
    df = spark.createDataFrame([(None,), ([None, 40_000],)], "ids array<int>")
    assert [text for (text,) in df.select(decode("ids", model)).collect()] == [
        "",
        " ⁇  ⁇ ",
    ]


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Append a synthetic trainer spec that overrides the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(str(tmp_path / "unigram.model"))


@pytest.mark.parametrize("forgetful", [False, True])
def test_query_matches_sentencepiece_on_stored_documents(
    spark, data_dir, library, monkeypatch, forgetful
):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 200_000)
    if forgetful:
        monkeypatch.setattr(tokens, "_REMEMBERED_WORD_BYTES", 700_000)
        monkeypatch.setattr(tokens, "_REMEMBERED_PAIRS", 20_000)
    encoded = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_parquet_rows(data_dir, "documents")
    }
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256_hex(",".join(map(str, ids))),
            "decoded_sha256": sha256_hex(library.decode(ids)),
        }
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, data_dir), expected)
