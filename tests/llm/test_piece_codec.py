"""Tests for SentencePiece encoding and decoding, checked against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    column_values,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.merges import MAX_VECTORIZED_WORD_LENGTH, MergeTable, merge_words
from tillwise.llm.piece_codec import PieceCodec

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "a▁b",
    "▁",
    "\n\t a\r\n",
    "<s>a</s><0x41>",
    "\x00\x7f",
    "�",
    "😀𝔘 ﬁ",
    "漢字かな한글",
    "é",
]


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return PieceCodec(str(tokenizer_dir / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aeht=-.\r\n"), min_size=1, max_size=8))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode_batch(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28705)),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece_including_control_ids_and_invalid_bytes(
    codec, library, id_lists
):
    decoded = codec.decode_batch(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize(
    "length", [17, MAX_VECTORIZED_WORD_LENGTH - 1, MAX_VECTORIZED_WORD_LENGTH, 30_001]
)
def test_encodes_long_words_and_runs_with_tied_ranks(codec, library, length):
    texts = [
        " " * length,
        "a" * length,
        "=-" * length,
        "".join(random.Random(length).choices("etaoinsh", k=length)),
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


def test_new_higher_priority_pair_merges_before_existing_pairs():
    # a + a -> 1 at rank 5, and 1 + a -> 2 at rank 1, so "aaaa" is [2, a] and never [1, 1].
    table = MergeTable({(0, 0): (5, 1), (1, 0): (1, 2)})
    symbols, positions = merge_words(
        np.zeros(7, np.int32), lengths_to_offsets([4, 1, 2]), table
    )
    assert (symbols.tolist(), positions.tolist()) == ([2, 0, 0, 1], [0, 3, 4, 5])


def test_column_functions_handle_null_empty_duplicate_and_very_long_texts(
    spark, codec, library
):
    texts = [*EDGE_CASE_TEXTS, None, "same", "same", prose(random.Random(0), 500_000)]
    df = with_conflicting_columns(create_texts_df(spark, texts))
    ids = library.encode([text or "" for text in texts])
    decoded = [library.decode(token_ids) for token_ids in ids]
    assert column_values(df, codec.encode("text")) == ids
    assert column_values(df, codec.decode(codec.encode("text"))) == decoded
    assert column_values(df, codec.round_trip("text")) == [
        {"ids": a, "decoded": b} for a, b in zip(ids, decoded)
    ]
    assert column_values(df.limit(0), codec.encode("text")) == []


def test_null_ids_decode_to_empty_string_and_invalid_utf8_encodes_as_replacement_char(
    spark, codec, library
):
    df = create_texts_df(spark, [""])
    assert column_values(df, codec.decode(F.lit(None).cast("array<int>"))) == [""]
    assert column_values(df, codec.encode(F.lit(b"a\xff").cast("string"))) == [
        library.encode("a�")
    ]


@pytest.mark.parametrize("ids", [[32_000], [-1], [None]])
def test_rejects_out_of_vocabulary_ids(codec, ids):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode_batch(pa.array([ids], pa.list_(pa.int32())))


def test_rejects_unsupported_model_types(tmp_path):
    (tmp_path / "blank.model").write_bytes(b"")
    with pytest.raises(ValueError, match="other than BPE, no byte fallback"):
        PieceCodec(str(tmp_path / "blank.model"))
