"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The hyperplanes are fitted on a bounded sample, and every row is then assigned to one leaf per tree. Each query
selects leaves through the forest's priority queue; the probe count is calibrated by measuring recall against brute
force. Rows and queries are shuffled by branch, a range of adjacent leaves, so a query is shuffled once per branch
rather than once per leaf. Candidates in each probed leaf are reranked by exact distance. Skewed branches are split
into tiles, so no candidate is dropped and no task is overloaded.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import SEED
from tillwise.llm.arrays import list_array, run_offsets, offsets_to_segment_ids
from tillwise.llm.projection_forest import ProjectionForest
from tillwise.llm.tasks import GroupedBatch, map_batches, map_groups
from tillwise.llm.vectors import (
    most_common_dimension,
    keep_first_per_key,
    to_matrix,
    sample_vectors,
    select_valid_vectors,
)
from tillwise.operators.joins import lookup_join
from tillwise.session import fits_broadcast, get_shuffle_partitions
from tillwise.storage import materialized, replace_materialized

BRANCH_LEAVES = 32
# A task holds about one tile of rows and one tile of queries in memory, and compares them block by block.
TILE_ROWS = 8192
BLOCK_ROWS = 1024
CALIBRATION_QUERIES = 200
# Number of matches, and of leaf ids, that a task buffers before flushing.
MATCHES_HELD = LEAVES_HELD = 1_000_000

_MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("score", np.float64), ("id", np.int64)]
)
_MATCH_SCHEMA = "query_id long, score double, id long"


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of a table's valid vectors and their leaf assignments. Create one with ``build``.

    A vector is excluded, both as a row and as a query, if it is null or zero, has a null or non-finite component,
    differs in dimension from most indexed vectors, or has a null id. Rows are deduplicated by id. Other columns
    are ignored, and the result is empty if there are no rows or no queries.
    """

    rows: DataFrame
    forest: ProjectionForest
    k: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        k: int = 10,
        target_recall: float = 0.98,
        num_trees: int = 16,
        leaf_size: int = 64,
        sample_size: int = 20_000,
    ) -> "NeighbourIndex":
        """Build an index for ``k``-nearest-neighbour search, calibrated to ``target_recall``.

        The forest is fitted on at most ``sample_size`` vectors, which bounds the data collected to the driver and sent
        to tasks. Tree depth scales with the full row count, so that a leaf holds about ``leaf_size`` rows.
        """
        valid_df = select_valid_vectors(df, id_column, vector_column)
        dimension, _ = most_common_dimension(valid_df)
        # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can ever be returned.
        capped_df = keep_first_per_key(valid_df, "vector", order="id", rows=k + 1)
        vectors = capped_df.where(F.size("vector") == dimension)
        depth = int(math.log2(max(1, vectors.count() / leaf_size)))
        if not depth:
            return cls._of_one_leaf(vectors, dimension, k)
        _, sample = sample_vectors(vectors, sample_size)
        forest = ProjectionForest.fit(sample, num_trees, depth, SEED)
        indexed_df = replace_materialized(
            capped_df,
            vectors.withColumn(
                "visits", _leaf_masks_by_branch(forest.leaves_of, num_trees)
            ),
        )
        return cls(
            indexed_df,
            forest.calibrated(*_sample_exact_neighbours(indexed_df, k), target_recall),
            k,
        )

    def search(
        self,
        queries: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return ``query_id, rank, id, score`` for the ``k`` nearest rows found, or all rows if there are fewer.

        ``score`` is the exact distance in double precision. Ranks start at 1, ties are broken by smallest id, and the
        row with the query's own id is never returned. Queries with too few candidates fall back to brute force.
        """
        valid_queries = self._usable(queries, id_column, vector_column)
        matches = materialized(self._search(valid_queries, tile_rows))
        complete_ids = matches.where(F.col("rank") == self.k).select("query_id")
        incomplete_queries = materialized(
            valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if incomplete_queries.isEmpty():
            return matches
        return matches.join(complete_ids, "query_id", "left_semi").union(
            self._brute_force(incomplete_queries)
        )

    def measure_recall(
        self,
        queries: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> float:
        """Return the recall of ``search`` on these queries, measured against a tiled brute-force search."""
        exact = self._brute_force(self._usable(queries, id_column, vector_column))
        approx = self.search(queries, id_column, vector_column).selectExpr(
            "query_id", "id", "1 AS hit"
        )
        hits, total = (
            exact.join(approx, ["query_id", "id"], "left")
            .agg(F.count("hit"), F.count("*"))
            .first()
        )
        return hits / total if total else 1.0

    @classmethod
    def _of_one_leaf(
        cls, vectors: DataFrame, dimension: int, k: int
    ) -> "NeighbourIndex":
        forest = ProjectionForest.fit(
            np.zeros((0, dimension)), trees=1, depth=0, seed=SEED
        )
        return cls(
            vectors.withColumn(
                "visits", F.expr("array(struct(0L AS branch, 1L AS leaves))")
            ),
            forest,
            k,
        )

    def _usable(
        self, queries: DataFrame, id_column: str, vector_column: str
    ) -> DataFrame:
        has_index_dimension = F.size("vector") == self.forest.normals.shape[2]
        return select_valid_vectors(queries, id_column, vector_column).where(
            has_index_dimension
        )

    def _search(self, queries: DataFrame, tile_rows: int) -> DataFrame:
        # Queries are small but expensive to route, so size-based partitioning would give too little parallelism.
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "id"
        )
        routed = materialized(
            repartitioned.withColumn(
                "visits",
                _leaf_masks_by_branch(self.forest.leaves_to_search, self.forest.probes),
            )
        )
        tiles = _assign_tiles(self.rows, routed, tile_rows)
        return _rank_matches(
            map_groups(
                tiles, ["branch", "tile"], partial(_rerank, k=self.k), _MATCH_SCHEMA
            ),
            self.k,
        )

    def _brute_force(self, queries: DataFrame) -> DataFrame:
        return self._of_one_leaf(
            self.rows, self.forest.normals.shape[2], self.k
        )._search(queries, TILE_ROWS)


def _leaf_masks_by_branch(
    leaf_selector: Callable[[np.ndarray], np.ndarray], leaves_per_vector: int
) -> Column:
    """Encode the leaves that ``leaf_selector`` returns for each vector as one leaf bitmask per ``branch``."""
    block_size = max(1, LEAVES_HELD // leaves_per_vector)

    def choose_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in (
            block
            for batch in batches
            for block in _split_into_blocks(batch, block_size)
        ):
            leaves = np.sort(leaf_selector(to_matrix(vectors)))
            offsets = np.arange(len(leaves) + 1) * leaves.shape[1]
            branches, bit_positions = np.divmod(leaves.ravel(), BRANCH_LEAVES)
            starts = run_offsets(offsets_to_segment_ids(offsets), branches)[:-1]
            fields = [
                branches[starts],
                np.bitwise_or.reduceat(1 << bit_positions, starts),
            ]
            yield list_array(
                pa.StructArray.from_arrays(fields, ["branch", "leaves"]),
                np.searchsorted(starts, offsets),
            )

    return map_batches(
        choose_leaves, "array<struct<branch: long, leaves: long>>", "vector"
    )


def _split_into_blocks(
    rows: np.ndarray | pa.Array | pa.RecordBatch, block_size: int = BLOCK_ROWS
) -> list:
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _sample_exact_neighbours(
    indexed_df: DataFrame, k: int
) -> tuple[np.ndarray, list[list[set]]]:
    """Return sampled query vectors and the leaves of their exact neighbours, using one brute-force pass."""
    query_ids, queries = sample_vectors(indexed_df, CALIBRATION_QUERIES, salt=1)

    def brute_force_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in _split_into_blocks(batch))
        matches = (
            _find_nearest(
                query_ids,
                queries,
                block["id"].to_numpy(),
                to_matrix(block["vector"]),
                k,
            )
            for block in blocks
        )
        return _buffered_top_k(matches, k)

    exact = _rank_matches(
        indexed_df.select("id", "vector").mapInArrow(
            brute_force_partition, _MATCH_SCHEMA
        ),
        k,
    )
    leaf_sets = {query_id: [] for query_id in query_ids.tolist()}
    for query_id, visits in (
        indexed_df.join(F.broadcast(exact), "id").select("query_id", "visits").collect()
    ):
        pairs = product(visits, range(BRANCH_LEAVES))
        leaf_sets[query_id].append(
            {
                branch * BRANCH_LEAVES + bit
                for (branch, mask), bit in pairs
                if mask >> bit & 1
            }
        )
    return queries, list(leaf_sets.values())


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    # dense_rank gives duplicate matches from different trees a single rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (
        matches.select("query_id", rank.alias("rank"), "id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _assign_tiles(rows: DataFrame, queries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign ``branch`` and ``tile`` keys so that each row-query pair in a branch shares exactly one tile."""
    combined = rows.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    visits = combined.select("id", "vector", "is_query", F.inline("visits"))
    part_counts = [
        F.ceil(F.count_if(F.col("is_query") == is_query) / tile_rows)
        for is_query in (False, True)
    ]
    grid_sizes = (
        visits.groupBy("branch")
        .agg(*part_counts)
        .toDF("branch", "row_parts", "query_parts")
    )
    probed_branches = materialized(grid_sizes.where("row_parts * query_parts > 0"))
    if fits_broadcast(probed_branches):
        # Prune unprobed branches with a broadcast join, so a small query set does not shuffle the whole index.
        joined = visits.join(F.broadcast(probed_branches), "branch")
    else:
        skewed_branches = materialized(
            probed_branches.where("row_parts * query_parts > 1")
        )
        joined = lookup_join(visits, skewed_branches, "branch").fillna(
            1, ["row_parts", "query_parts"]
        )
    tiles = F.expr(
        "if(is_query,"
        " transform(sequence(0, row_parts - 1), part -> part * query_parts + pmod(xxhash64(id), query_parts)),"
        " transform(sequence(0, query_parts - 1), part -> pmod(xxhash64(id), row_parts) * query_parts + part))"
    )
    return joined.select(*visits.columns, F.explode(tiles).alias("tile"))


def _rerank(groups: Iterator[GroupedBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top matches among the rows in its probed leaves, across a task's tiles."""

    def iter_matches() -> Iterator[np.ndarray]:
        for table, offsets in groups:
            ids, is_query, leaf_masks = (
                table[name].to_numpy() for name in ("id", "is_query", "leaves")
            )
            vectors = to_matrix(table["vector"])
            for (start, end), bit in product(pairwise(offsets), range(BRANCH_LEAVES)):
                leaf_idx = start + np.flatnonzero(leaf_masks[start:end] >> bit & 1)
                for query_idx, row_idx in product(
                    _split_into_blocks(leaf_idx[is_query[leaf_idx]]),
                    _split_into_blocks(leaf_idx[~is_query[leaf_idx]]),
                ):
                    yield _find_nearest(
                        ids[query_idx],
                        vectors[query_idx],
                        ids[row_idx],
                        vectors[row_idx],
                        k,
                    )

    return _buffered_top_k(iter_matches(), k)


def _buffered_top_k(
    match_batches: Iterator[np.ndarray], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer matches and flush the top ``k`` per query whenever the buffer fills, and at the end of the input."""
    buffer, num_buffered = [], 0
    for matches in match_batches:
        buffer.append(matches)
        if (num_buffered := num_buffered + len(matches)) >= MATCHES_HELD:
            yield _top_k_per_query(buffer, k)
            buffer, num_buffered = [], 0
    if buffer:
        yield _top_k_per_query(buffer, k)


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> np.ndarray:
    """Select candidates with one matrix product, allowing for rounding error, then compute their exact distances."""
    shifted_queries = queries - rows[0]
    shifted_rows = rows - rows[0]
    sq_norm_sums = np.square(shifted_queries).sum(axis=1)[:, None] + np.square(
        shifted_rows
    ).sum(axis=1)
    approx_sq_dist = sq_norm_sums - 2 * shifted_queries @ shifted_rows.T
    tolerance = 1e-12 * sq_norm_sums
    kth = min(k, len(rows) - 1)
    cutoffs = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
    query_idx, row_idx = np.nonzero(
        ~(approx_sq_dist - tolerance > cutoffs) & (query_ids[:, None] != ids)
    )
    matches = np.empty(len(query_idx), _MATCH_DTYPE)
    matches["query_id"], matches["id"] = query_ids[query_idx], ids[row_idx]
    for start in range(0, len(query_idx), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        matches["score"][block] = np.sqrt(
            np.square(queries[query_idx[block]] - rows[row_idx[block]]).sum(axis=1)
        )
    return matches


def _top_k_per_query(match_batches: list[np.ndarray], k: int) -> pa.RecordBatch:
    matches = np.concatenate(match_batches)
    matches = matches[
        np.lexsort((matches["id"], matches["score"], matches["query_id"]))
    ]
    matches = matches[run_offsets(matches["query_id"], matches["id"])[:-1]]
    offsets = run_offsets(matches["query_id"])
    top_k = matches[
        np.arange(len(matches)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
    ]
    return pa.record_batch(
        {name: np.ascontiguousarray(top_k[name]) for name in _MATCH_DTYPE.names}
    )
