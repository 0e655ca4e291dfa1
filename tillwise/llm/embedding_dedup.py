"""Exact near-duplicate detection for embeddings, using a distributed dual-tree traversal of cover trees.

Vectors are partitioned into a bounded number of cells: each is assigned to its nearest sampled centre, and a dense
core around a centre becomes its own nested cell. Cell pairs are pruned or matched in bulk using their exact covering
radii, so a large group of duplicates takes linear time. Cells are split into blocks, a cover tree is built for each
block, and each remaining candidate block pair is traversed by one task.

Sampling affects only how work is distributed; no match is missed. Pruning depends on the data: if vectors are
spread uniformly over many dimensions, no exact method avoids comparing most pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import list_array, lengths_to_offsets, union_components
from tillwise.llm.columns import unnest_columns, nest_columns
from tillwise.llm.components import connected_components
from tillwise.llm.cover_tree import (
    CoverTree,
    DualTraversal,
    build_tree_layout,
    cosine_to_distance,
    net,
)
from tillwise.llm.tasks import map_batches
from tillwise.llm.vectors import (
    most_common_dimension,
    to_matrix,
    sample_vectors,
    normalize_rows,
    select_valid_vectors,
)
from tillwise.operators.joins import lookup_join
from tillwise.session import get_shuffle_partitions, create_small_dataframe
from tillwise.storage import materialized

# Approximate number of vector elements per block. A task holds two blocks in memory.
BLOCK_VALUES = 1 << 21
MIN_BLOCK_ROWS = 256
PAIRS_PER_TASK = 2
MAX_CENTRES = 512
# Safety margin on cell bounds, so that rounding error cannot change the result.
TOLERANCE = 1e-6

_LINKS_SCHEMA = "id long, links long, other long"


@dataclass(frozen=True)
class CellStats:
    """Statistics with one array entry per cell. Cell ``2c`` is the dense core of centre ``c``, ``2c + 1`` the rest.

    ``approaches[a, b]`` is false if ``b`` is a dense core and no vector in ``a`` is close enough to match any in ``b``.
    """

    numbers: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_ids: np.ndarray
    approaches: np.ndarray


def with_duplicate_groups(
    df: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
    max_centres: int = MAX_CENTRES,
) -> DataFrame:
    """Add duplicate group columns, matching vectors whose double-precision cosine similarity is at least ``threshold``.

    ``n_links`` is the number of other vectors that match directly, ``component_id`` is the smallest id in the row's
    connected component (including its own), and ``kept`` is true for the row with that id.

    A vector matches nothing if it is null or zero, has a null or non-finite element, differs from the most common
    dimension, or has a null id; its row is kept. Rows that share an id count as one vector and get the same result.
    Empty input gives an empty result. Input columns with an output column's name are replaced; the rest are preserved.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie strictly between -1 and 1")
    vectors = select_valid_vectors(df, id_column, vector_column)
    matches = materialized(_find_links(vectors, threshold, block_values, max_centres))
    roots = connected_components(matches.select("id", "other")).selectExpr(
        "node AS id", "0L AS links", "root"
    )
    combined = matches.selectExpr("id", "links", "id AS root").union(roots)
    match_summary = combined.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )

    joined = lookup_join(
        nest_columns(df, id=F.col(id_column).cast("long")), match_summary, "id"
    )
    component_id = F.coalesce("root", "id")
    is_canonical = component_id.eqNullSafe(F.col("id"))
    return unnest_columns(
        joined,
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component_id,
        kept=is_canonical,
    )


def _find_links(
    vectors: DataFrame, threshold: float, block_values: int, max_centres: int
) -> DataFrame:
    """Return rows with a partial match count (``links``) for an ``id`` and an ``other`` id in the same component."""
    dimension, count = most_common_dimension(vectors)
    if not count:
        return create_small_dataframe(vectors.sparkSession, [], _LINKS_SCHEMA)
    vectors = vectors.where(F.size("vector") == dimension)
    max_distance = float(cosine_to_distance(threshold))
    # Use smaller blocks for small tables so that every task has block pairs to process.
    target_blocks = math.sqrt(
        2 * PAIRS_PER_TASK * get_shuffle_partitions(vectors.sparkSession)
    )
    block_rows = min(
        math.ceil(block_values / dimension),
        max(MIN_BLOCK_ROWS, math.ceil(count / target_blocks)),
    )
    _, sample = sample_vectors(
        vectors, min(max_centres, math.ceil(1.25 * count / block_rows))
    )
    centres = normalize_rows(
        sample[np.unique(net(normalize_rows(sample), max_distance / 2))]
    )
    members, cells = _assign_cells(
        vectors, centres, max_distance, crowd_rows=block_rows // 4
    )

    cell_centres = centres[cells.numbers // 2]
    excess = cosine_to_distance(cell_centres @ cell_centres.T) - max_distance
    radius_sums = cells.radii[:, None] + cells.radii
    excess = np.maximum(excess, excess.T)
    all_match = excess + radius_sums < -TOLERANCE
    is_candidate = (
        ~all_match
        & (excess - radius_sums <= TOLERANCE)
        & cells.approaches
        & cells.approaches.T
    )
    block_matches = _traverse_block_pairs(
        members, cells, is_candidate, threshold, block_rows
    )
    return block_matches.union(_link_whole_cells(members, cells, all_match))


def _assign_cells(
    vectors: DataFrame, centres: np.ndarray, max_distance: float, crowd_rows: int
) -> tuple[DataFrame, CellStats]:
    """Return the vectors with their assigned ``cell``, and per-cell statistics.

    A dense core requires at least ``crowd_rows`` vectors within ``max_distance / 2`` of a centre.
    """

    def find_nearest_centres(batch: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(batch))
        cosines = points @ centres.T
        nearest = cosines.argmax(axis=1)
        is_nearby = cosine_to_distance(cosines) <= 1.5 * max_distance + TOLERANCE
        distances = np.linalg.norm(points - centres[nearest], axis=1)
        nearby = list_array(
            np.nonzero(is_nearby)[1], lengths_to_offsets(is_nearby.sum(axis=1))
        )
        return pa.StructArray.from_arrays(
            [nearest, distances, nearby], ["centre", "distance", "nearby"]
        )

    assignment = map_batches(
        find_nearest_centres,
        "centre long, distance double, nearby array<long>",
        "vector",
    )
    assigned = materialized(
        vectors.withColumn("place", assignment).select("id", "vector", "place.*")
    )
    is_near = F.col("distance") < max_distance / 2 - TOLERANCE
    dense_counts = (
        assigned.where(is_near)
        .groupBy("centre")
        .count()
        .where(F.col("count") >= crowd_rows)
        .collect()
    )
    dense_centres = [centre for centre, _ in dense_counts]
    members = assigned.withColumn(
        "cell",
        2 * F.col("centre")
        + (~(is_near & F.col("centre").isin(dense_centres))).cast("long"),
    )
    stats_rows = (
        members.groupBy("cell")
        .agg(F.count("*"), F.max("distance"), F.min("id"))
        .collect()
    )
    cell_ids, *stats = map(np.array, zip(*sorted(stats_rows)))

    nearby_cores = members.select("cell", F.explode("nearby").alias("crowd")).where(
        F.col("crowd").isin(dense_centres)
    )
    may_match = np.tile(cell_ids % 2 == 1, (len(cell_ids), 1))
    for cell, dense_centre in nearby_cores.distinct().collect():
        may_match[tuple(np.searchsorted(cell_ids, [cell, 2 * dense_centre]))] = True
    return members.select("id", "vector", "cell"), CellStats(
        cell_ids, *stats, may_match
    )


def _link_whole_cells(
    members: DataFrame, cells: CellStats, all_match: np.ndarray
) -> DataFrame:
    roots = np.arange(len(cells.numbers))
    union_components(roots, *np.nonzero(all_match))
    match_counts = all_match @ cells.sizes - all_match.diagonal()
    cell_matches = _create_broadcast_df(
        members, cell=cells.numbers, links=match_counts, other=cells.first_ids[roots]
    )
    return members.join(cell_matches.where("links > 0"), "cell").select(
        "id", "links", "other"
    )


def _traverse_block_pairs(
    members: DataFrame,
    cells: CellStats,
    is_candidate: np.ndarray,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(members.sparkSession)
    block_counts = -(-cells.sizes // block_rows)
    block_offsets = lengths_to_offsets(block_counts)
    has_candidates = is_candidate.any(axis=1)
    layout = _create_broadcast_df(
        members,
        cell=cells.numbers,
        first=block_offsets[:-1],
        blocks=block_counts,
        is_open=has_candidates,
    )
    blocks = members.join(layout.where("is_open"), "cell")
    blocks = blocks.selectExpr(
        "id", "vector", "cell", "first + pmod(xxhash64(id, cell), blocks) AS block"
    )
    tree_schema = blocks.selectExpr(
        "*", "0 AS place", "0Y AS level"
    ).schema.toNullable()
    trees = materialized(
        blocks.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(_build_block_tree, tree_schema)
    )

    source, target = np.nonzero(is_candidate)
    candidate_ranges = _create_broadcast_df(
        members,
        cell=cells.numbers[source],
        first=block_offsets[target],
        last=block_offsets[target + 1] - 1,
    )
    paired = trees.join(candidate_ranges, "cell").withColumn(
        "partner", F.explode(F.sequence("first", "last"))
    )
    pair_keys = [
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    ]
    paired = paired.selectExpr(
        "id", "vector", "place", "level", "block > partner AS is_right", *pair_keys
    )

    def traverse_pair(key: tuple, table: pa.Table) -> pa.Table:
        return _find_block_pair_links(table, key[0] == key[1], threshold)

    by_pair = paired.repartition(num_partitions, "left_block", "right_block").groupBy(
        "left_block", "right_block"
    )
    return by_pair.applyInArrow(traverse_pair, _LINKS_SCHEMA)


def _build_block_tree(block: pa.Table) -> pa.Table:
    """Build a block's cover tree and append each row's position (``place``) and ``level``."""
    block = block.sort_by("id")
    order, levels = build_tree_layout(normalize_rows(to_matrix(block["vector"])))
    positions = pa.array(np.arange(len(order), dtype=np.int32))
    return (
        block.take(order)
        .append_column("place", positions)
        .append_column("level", pa.array(levels))
    )


def _find_block_pair_links(
    table: pa.Table, is_self_join: bool, threshold: float
) -> pa.Table:
    table = table.sort_by([("is_right", "ascending"), ("place", "ascending")])
    ids = table["id"].to_numpy()
    points = normalize_rows(to_matrix(table["vector"]))
    levels = table["level"].to_numpy()
    split = np.count_nonzero(~table["is_right"].to_numpy())
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    if is_self_join:
        tree = CoverTree(points, levels)
        traversal = DualTraversal(tree, tree, threshold)
        match_counts = traversal.links[:split] - 1
        roots = traversal.roots[:split]
    elif 0 < split < len(ids):
        left = CoverTree(points[:split], levels[:split])
        right = CoverTree(points[split:], levels[split:])
        traversal = DualTraversal(left, right, threshold)
        match_counts = traversal.links
        roots = traversal.roots
    return pa.table({"id": ids, "links": match_counts, "other": ids[roots]}).filter(
        match_counts > 0
    )


def _create_broadcast_df(df: DataFrame, **columns: np.ndarray) -> DataFrame:
    """Create a broadcast DataFrame of cells or cell pairs in the session of ``df``. ``max_centres`` bounds its size."""
    return F.broadcast(df.sparkSession.createDataFrame(pa.table(columns)))
