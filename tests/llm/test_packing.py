"""Tests for sequence packing, checked against exhaustive search, naive best fit and the tokenizers library."""

import json
import random
import struct
import zlib
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpora import prose, create_texts_df, with_conflicting_columns
from tillwise.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from tillwise.llm.byte_tokens import ByteTokenizer
from tillwise.llm.packing import (
    tokenize_into_pieces,
    sequences,
    with_sequence_positions,
)
from tillwise.session import create_small_dataframe


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizers(vocabulary):
    return ByteTokenizer(vocabulary), Tokenizer.from_file(vocabulary)


def bin_count(plan):
    return sum(bins.count for bins in plan)


def optimal_bin_count(sizes, capacity):
    @cache
    def search(num_packed, residuals):
        if num_packed == len(sizes):
            return len(residuals)
        options = [
            (*residuals[:i], free - sizes[num_packed], *residuals[i + 1 :])
            for i, free in enumerate((*residuals, capacity))
        ]
        return min(
            search(num_packed + 1, tuple(sorted(option)))
            for option in options
            if min(option) >= 0
        )

    return search(0, ())


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remainder = reduce_by_dominance(Counter(sizes), 30)
    assert bin_count(fixed) + optimal_bin_count(
        list(Counter(remainder).elements()), 30
    ) == optimal_bin_count(sizes, 30)


def test_dominance_reduction_fixes_single_items_pairs_and_triples():
    fixed, remainder = reduce_by_dominance(
        {99: 10**12, 70: 1, 60: 1, 40: 1, 34: 1, 33: 2, 26: 1}, 100
    )
    contents = [(bins.count, bins.content) for bins in fixed]
    assert contents == [
        (10**12, ((99, 1),)),
        (1, ((70, 1), (26, 1))),
        (1, ((60, 1), (40, 1))),
        (1, ((34, 1), (33, 2))),
    ]
    assert remainder == {}
    assert reduce_by_dominance({10: 20}, 100) == ([], {10: 20})


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_plan_packs_all_items_and_best_fit_matches_naive_reference(histogram):
    residuals = []
    for size in sorted(Counter(histogram).elements(), reverse=True):
        best = min((free for free in residuals if free >= size), default=None)
        residuals.append(
            (40 if best is None else residuals.pop(residuals.index(best))) - size
        )
    assert sorted(residuals) == [
        bins.room
        for bins in best_fit_decreasing(histogram, 40)
        for _ in range(bins.count)
    ]
    packed = Counter()
    for bins in plan_bins(histogram, 40):
        assert (
            0
            <= bins.room
            == 40 - sum(size * count_per_bin for size, count_per_bin in bins.content)
        )
        for size, count_per_bin in bins.content:
            packed[size] += count_per_bin * bins.count
    assert packed == histogram


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" \n\t's1ré.") | st.just("<|endoftext|>")).map("".join)
)
def test_token_ids_match_tokenizers_library(tokenizers, text):
    tokenizer, reference = tokenizers
    assert (
        tokenizer.encode(text).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_token_ids_match_for_long_whitespace_runs_and_other_vocabularies(
    tokenizers, tokenizer_dir, tmp_path
):
    tokenizer, reference = tokenizers
    text = "\n" * 1_100_000 + "a"
    assert (
        tokenizer.encode(text).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )
    lowercase_path = tmp_path / "lowering.json"
    lowercase_path.write_text(
        json.dumps(
            json.loads(reference.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    for path in map(str, (lowercase_path, tokenizer_dir / "word_bpe_49k.json")):
        expected = (
            Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
        )
        assert ByteTokenizer(path).encode("Two  Words").tolist() == expected


def test_documents_round_trip_through_packed_sequences(
    spread_spark, vocabulary, tokenizers
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "same",
        "same",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(rng, 50_000),
    ]
    texts += [prose(rng, rng.randint(1, 60)) for _ in range(300)]
    pieces_df = with_sequence_positions(
        tokenize_into_pieces(
            with_conflicting_columns(create_texts_df(spread_spark, texts)),
            vocabulary,
            2,
            64,
        ),
        64,
    )
    packed = {
        row["sequence_id"]: row["ids"] for row in collect_rows(sequences(pieces_df))
    }
    unpacked = [[] for _ in texts]
    for piece in collect_rows(pieces_df.orderBy("doc_id", "piece")):
        ids = packed[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        assert piece["start"] == len(unpacked[piece["doc_id"]])
        assert piece["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert piece["length"] == 64 or piece["piece"] == 0
        unpacked[piece["doc_id"]] += ids
    assert unpacked == [
        [*tokenizers[1].encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert max(map(len, packed.values())) == 64
    assert len(packed) <= 1.005 * sum(map(len, unpacked)) / 64


def test_duplicate_rows_get_distinct_positions_and_invalid_lengths_get_null(spark):
    rows = [(None, 0, 5)] * 4 + [(1, 0, None), (2, 0, 0), (3, 0, 11)]
    pieces_df = with_sequence_positions(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "doc_id long, piece int, length long")
        ),
        10,
    )
    positions = Counter(
        (row["sequence_id"], row["offset"], row["rank"])
        for row in collect_rows(pieces_df)
    )
    assert positions.pop((None, None, "rank")) == 3
    assert positions == {
        (sequence_id, offset, "rank"): 1 for sequence_id in (0, 1) for offset in (0, 5)
    }


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        sequences(
            with_sequence_positions(
                tokenize_into_pieces(create_texts_df(spark, []), vocabulary, 2)
            )
        ).count()
        == 0
    )
