"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into ``distance + k`` blocks, any two within ``distance`` bits match on at least ``k``
blocks. Fingerprints are therefore joined on every combination of ``k`` blocks, and Hamming distance is verified only
for the resulting candidate pairs. ``k`` grows with the corpus to limit random collisions; it never affects the
result. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).

Texts are read once and never shuffled. Fingerprints are deduplicated before the join, and each task returns a
spanning forest of its matches instead of all pairs. Buckets skewed by near duplicates avoid an all-pairs comparison:
they are salted into tiles that are verified separately, which connects most of the bucket. Only fingerprints outside
its largest component are then compared with every tile. No match is lost, since all other pairs are already connected.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.llm.arrays import union_components
from tillwise.llm.columns import unnest_columns, nest_columns
from tillwise.llm.components import connected_components
from tillwise.llm.tasks import CHUNK_BYTES, GroupedBatch, map_groups, map_texts
from tillwise.operators.joins import lookup_join
from tillwise.storage import materialized

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Maximum average number of unrelated fingerprints per bucket, and target rows per tile of a skewed bucket.
CHANCE_BUCKET_ROWS = 64
TILE_ROWS = 1024
SAMPLES_PER_TILE = 32
# Broadcast up to this many dropped document ids to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000

_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with too few words forms a single
    shingle. Null texts and texts without words have fingerprint 0. Texts are never truncated.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(text, shingle_words) for text in encoded_texts
                ),
                "<i8",
            )
        )

    return map_texts(simhash, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``id``, ``fingerprint`` and near-duplicate group of each row.

    Rows are connected when their fingerprints differ in at most ``max_distance`` bits. ``root`` is the smallest
    fingerprint and ``component_id`` the smallest id in the row's connected component, including the row itself.

    Null and empty texts share fingerprint 0 and therefore one group. Each row is grouped by its own text, even if
    its id is null or duplicated; a group with only null ids has a null ``component_id``. Other columns are ignored,
    and empty input gives an empty result.
    """
    hashed_docs = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    hashed_docs = materialized(hashed_docs)
    fingerprints = materialized(
        hashed_docs.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots = _with_roots(
        fingerprints,
        fingerprint_roots(fingerprints.select("fingerprint"), max_distance),
    )
    component_ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(roots.drop("first_id"), component_ids, "root")
    return lookup_join(hashed_docs, components, "fingerprint").select(
        "id", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one canonical row, with all its columns, for each group from ``near_duplicate_groups``.

    The canonical row has the smallest id. Null ids sort last, and ties are broken by text in ascending order.
    """
    groups = near_duplicate_groups(
        docs, id_column, text_column, shingle_words, max_distance
    )
    groups = materialized(groups.withColumn("leads", F.expr("id <=> component_id")))
    id_flags = groups.groupBy("id").agg(
        F.max("leads").alias("leads"), F.expr("count(id) != 1 AS is_shared")
    )
    flagged_ids = materialized(id_flags.where("is_shared OR NOT leads"))
    flagged_count, needs_tiebreak = flagged_ids.agg(
        F.count("*"), F.max("leads")
    ).first()

    nested_df = nest_columns(docs, id=F.col(id_column), text=F.col(text_column))
    excluded_ids = (
        F.broadcast(flagged_ids) if flagged_count <= MAX_BROADCAST_IDS else flagged_ids
    )
    deduplicated_df = unnest_columns(
        nested_df.where("id IS NOT NULL").join(excluded_ids, "id", "left_anti")
    )
    if not needs_tiebreak:
        return deduplicated_df
    # A null or duplicate id cannot identify the canonical row, so disambiguate those rows by fingerprint.
    ambiguous_df = nested_df.join(
        flagged_ids.where("leads").selectExpr("id AS wanted"),
        F.expr("id <=> wanted"),
        "left_semi",
    )
    ambiguous_df = materialized(
        ambiguous_df.withColumn("fingerprint", fingerprint("text", shingle_words))
    )
    canonical_keys = (
        groups.where("leads").select("fingerprint", "root", "component_id").distinct()
    )
    candidates = lookup_join(
        ambiguous_df, canonical_keys, "fingerprint", "inner"
    ).where("id <=> component_id")
    row_number = F.row_number().over(
        Window.partitionBy("root").orderBy("text", F.to_json("row"))
    )
    return deduplicated_df.union(
        unnest_columns(candidates.withColumn("place", row_number).where("place = 1"))
    )


def fingerprint_roots(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``connected_components`` of distinct ``fingerprint`` values linked within ``max_distance`` bits."""
    masks = block_masks(fingerprints.count(), max_distance)
    bucket = F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
                for mask in masks
            )
        )
    )
    # Detect skewed buckets from a sample. This affects only how work is distributed, not the result.
    stride = max(1, tile_rows // SAMPLES_PER_TILE)
    sampled_df = fingerprints.where(F.xxhash64("fingerprint") % stride == 0).select(
        bucket.alias("bucket")
    )
    tile_counts = sampled_df.groupBy("bucket").agg(
        F.ceil(F.count("*") * stride / tile_rows).cast("int").alias("parts")
    )
    skewed_buckets = materialized(tile_counts.where("parts > 2"))
    members = lookup_join(
        fingerprints.select("fingerprint", bucket.alias("bucket")),
        skewed_buckets,
        "bucket",
    )
    members = members.withColumn(
        "tile", F.expr("coalesce(pmod(xxhash64(fingerprint, bucket), parts), 0)")
    )
    roots = connected_components(_verified_links(members, max_distance))
    if skewed_buckets.isEmpty():
        return roots
    remaining_tiles = _tile_unmerged_fingerprints(
        _with_roots(members.where("parts IS NOT NULL"), roots), tile_rows
    )
    return connected_components(
        roots.union(_verified_links(remaining_tiles, max_distance))
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` bits match under at least one."""
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"The distance must lie between 0 and {BITS // 4 - 1} bits")
    num_blocks = max_distance + 1
    while num_fingerprints > CHANCE_BUCKET_ROWS * 2 ** (
        BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    single_block_masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(single_block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return materialized(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def _tile_unmerged_fingerprints(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles so each fingerprint outside its bucket's largest component is compared with the whole bucket."""
    component_sizes = members.groupBy("bucket", "root").count()
    num_batches = F.ceil((F.sum("count") - F.max("count")) / tile_rows)
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        num_batches.alias("lots"),
    )
    member_tiles = "transform(sequence(0, lots - 1), lot -> lot * parts + tile)"
    unmerged_tiles = "transform(sequence(0, parts - 1), part -> pmod(xxhash64(fingerprint), lots) * parts + part)"
    tile_expr = f"explode(if(root = main, {member_tiles}, array_union({member_tiles}, {unmerged_tiles}))) AS tile"
    unresolved_df = lookup_join(
        members, materialized(buckets.where("lots > 0")), "bucket", "inner"
    )
    return unresolved_df.selectExpr("fingerprint", "bucket", tile_expr)


def _verified_links(members: DataFrame, max_distance: int) -> DataFrame:
    def verify_tiles(tiles: Iterator[GroupedBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(table["fingerprint"].to_numpy(), offsets, max_distance)
            for table, offsets in tiles
        )

    tiled_df = members.select("fingerprint", "bucket", "tile")
    return map_groups(
        tiled_df, ["bucket", "tile"], verify_tiles, "fingerprint long, other long"
    )


def _spanning_links(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare the fingerprints within each tile, and link each to the smallest one in its connected component."""
    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    indices = np.arange(len(values))
    for shift in range(1, np.diff(offsets).max()):
        indices = indices[indices + shift < tile_ends[indices]]
        matches = indices[
            np.bitwise_count(
                (values[indices] ^ values[indices + shift]).view(np.uint64)
            )
            <= max_distance
        ]
        union_components(roots, nodes[matches], nodes[matches + shift])
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"fingerprint": distinct[is_non_root], "other": distinct[roots[is_non_root]]}
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks, to avoid holding the full word list of a very long text in memory."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])
