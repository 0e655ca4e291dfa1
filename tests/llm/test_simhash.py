"""Tests for SimHash fingerprints and near-duplicate groups against reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    column_values,
    prose,
    reference_components,
    create_texts_df,
    with_conflicting_columns,
)
from tests.measure import work_done
from tillwise.llm import simhash
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    fingerprint_roots,
    near_duplicate_groups,
)
from tillwise.session import create_small_dataframe


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        format(xxh64_intdigest(b" ".join(shingle), seed=42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def flip_bits(rng, value, num_bits, positions=range(64)):
    flipped = (value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))) % 2**64
    return flipped - 2**64 * (flipped >> 63)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "a b c",
        "A\nB\x0cC  D",
        "a b c d e",
        "É é\xa0x\x1cy",
        "a " * 9,
    ]
    texts += [prose(random.Random(0), 200_000), "a b" + " " * 3_000_000 + "c"]
    actual = column_values(
        with_conflicting_columns(create_texts_df(spark, texts)),
        simhash.fingerprint("text"),
    )
    assert [value % 2**64 for value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("corpus", "tables"), [(10**5, 5), (10**7, 15), (10**10, 35), (10**11, 70)]
)
def test_similar_fingerprints_share_a_block_key_at_every_corpus_size(corpus, tables):
    masks = block_masks(corpus, 4)
    rng = random.Random(corpus)
    assert len(masks) == tables
    for difference in (flip_bits(rng, 0, 4) for _ in range(2000)):
        assert any(difference & mask == 0 for mask in masks)


def test_skewed_buckets_preserve_connected_components(spread_spark):
    rng = random.Random(1)
    values = {
        flip_bits(rng, 12345, rng.randint(0, 3), range(0, 64, 4)) for _ in range(700)
    }
    for _ in range(100):
        value = flip_bits(rng, 0, 32)
        for _ in range(6):
            values.add(value := flip_bits(rng, value, rng.choice([3, 4, 4, 5])))
    # These pairs differ in four blocks, so they collide only in the first block's skewed bucket.
    for value in (flip_bits(rng, 12345, 25, range(12, 63)) for _ in range(60)):
        values |= {value, value ^ (1 << 20 | 1 << 30 | 1 << 40 | 1 << 60)}
    pairs = [pair for pair in combinations(values, 2) if distance(*pair) <= 4]
    roots_df = fingerprint_roots(
        create_small_dataframe(spread_spark, zip(values), "fingerprint long"),
        tile_rows=16,
    )
    expected = {
        node: root
        for node, root in reference_components(values, pairs).items()
        if node != root
    }
    assert dict(roots_df.collect()) == expected


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    # Pairing the 128 tiles in each of the four skewed buckets would shuffle every fingerprint 500 times.
    with work_done(spark) as metrics:
        roots = fingerprint_roots(
            spark.range(4096).toDF("fingerprint"), tile_rows=32
        ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 4096)]
    assert metrics.rows_shuffled < 100 * 4096


def test_groups_match_brute_force_comparison(spark):
    rng = random.Random(2)
    originals = [prose(rng, 400) for _ in range(15)]
    texts = [
        None,
        "",
        *(
            rng.choice(originals) + " " + prose(rng, rng.randrange(12))
            for _ in range(120)
        ),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_texts_df(spark, texts))
    ).select("id", "component_id")
    assert dict(groups_df.collect()) == reference_components(range(len(texts)), pairs)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spread_spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_IDS", broadcast_limit)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
        (5, "d"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            create_small_dataframe(spread_spark, rows, "doc_id long, text string")
        )
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(1, "a"), (2, "b"), (3, None), (5, "d"), (None, "c")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == expected


def test_deduplicating_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).count() == 0


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spread_spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, spoke) for spoke in range(1000, 4000)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    components_df = connected_components(
        create_small_dataframe(
            spread_spark, [*edges, (None, 600)], "one long, other long"
        )
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
