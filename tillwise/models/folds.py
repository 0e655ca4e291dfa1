"""Cross-validation of gradient-boosted trees, training all depths and folds in shared passes over the data.

MLlib fits one model at a time, each with its own copy of the data and its own pass for every level of every tree.
Here rows are cached as blocks of bin indices, and one pass builds the residual histograms for a level of all models.
Scaling, split points, loss and gain match ``fit_classifier``, so the trees match too, except that floating-point
rounding breaks ties between splits of equal gain.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tillwise.models.boosting import (
    MIN_GAIN,
    PROBABILITY,
    Boosting,
    laid_out,
    scaler_and_split_points,
)
from tillwise.session import map_concurrently, get_shared_folder
from tillwise.shipping import ship_library

# Python tasks have more startup overhead than MLlib tasks, so each gets more rows.
MIN_ROWS_PER_TASK = 40_000
BATCHES_PER_BLOCK = 10
ROUNDS_PER_CHECKPOINT = 10
# Above this many tasks, histograms are merged on the executors before they are collected.
MAX_COLLECTED_TASKS = 64

_ROOT = 1


class _Model(NamedTuple):
    """Identifies a model by its maximum tree depth and its held-out fold."""

    depth: int
    fold: int


class _Block(NamedTuple):
    """A block of training rows: ``bins`` by feature, labels as ``signs`` of -1 or 1, and ``margins`` by model."""

    bins: np.ndarray
    signs: np.ndarray
    margins: dict[_Model, np.ndarray]


@dataclass
class _Tree:
    """A regression tree where node n has children 2n and 2n + 1. A split is (feature, last bin of the left child)."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def rows_by_leaf(self, bins: np.ndarray) -> dict[int, np.ndarray]:
        leaves = {_ROOT: np.arange(bins.shape[1])}
        for node, (feature, last_bin) in self.splits.items():
            row_indices = leaves.pop(node)
            goes_left = bins[feature].take(row_indices) <= last_bin
            leaves[2 * node], leaves[2 * node + 1] = row_indices.compress(
                goes_left
            ), row_indices.compress(~goes_left)
        return leaves

    def predict(self, bins: np.ndarray) -> np.ndarray:
        predictions = np.empty(bins.shape[1])
        for leaf, row_indices in self.rows_by_leaf(bins).items():
            predictions[row_indices] = self.values[leaf]
        return predictions


# Maps (model, node) to the node's row counts and residual sums, each indexed by feature and bin.
_Histograms = dict[tuple[_Model, int], np.ndarray]


def out_of_fold_probabilities(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    depths: Sequence[int],
    num_folds: int,
    boosting: Boosting,
) -> DataFrame:
    """Return the out-of-fold probability of class 1 for each customer and ``depth``.

    ``df`` has one row per customer, with a 1-based ``fold``, and is read several times.
    """
    if min(depths) < 0:
        raise ValueError(f"A tree cannot have depth {min(depths)}")
    fold_ids = range(1, num_folds + 1)

    def prepare_fold(fold: int) -> tuple:
        return scaler_and_split_points(
            df.where(f"fold <> {fold}"), features, label, boosting
        )

    prepared = dict(
        zip(
            fold_ids,
            map_concurrently(df.sparkSession, prepare_fold, fold_ids),
            strict=True,
        )
    )
    scaled_columns = [
        scaler.as_array().alias(f"scaled_{fold}")
        for fold, (scaler, _) in prepared.items()
    ]
    split_points = {fold: bin_edges for fold, (_, bin_edges) in prepared.items()}
    width = 1 + max(
        len(edges) for bin_edges in split_points.values() for edges in bin_edges
    )
    models = {
        fold: [_Model(depth, fold) for depth in dict.fromkeys(depths)]
        for fold in fold_ids
    }

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, rows, bins in _iter_binned_blocks(
            batches, split_points, width, tested=False
        ):
            signs = 2 * rows[label].to_numpy().astype(np.int8) - 1
            block = _Block(
                bins, signs, {model: np.zeros(len(signs)) for model in models[fold]}
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    ship_library()
    get_shared_folder(df.sparkSession)
    training_df = laid_out(
        df.select("customer_id", *features, label, "fold"),
        df.count(),
        MIN_ROWS_PER_TASK,
    )
    serialized_df = training_df.select("fold", label, *scaled_columns).mapInArrow(
        serialize_blocks, "block binary"
    )
    blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.block))
    rounds = _boost(
        blocks, [model for fold in fold_ids for model in models[fold]], width, boosting
    )
    passthrough = ["customer_id", "fold", label]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, rows, bins in _iter_binned_blocks(
            batches, split_points, width, tested=True
        ):
            for model in models[fold]:
                margins = sum(trees[model].predict(bins) for trees in rounds)
                scored = rows.select(passthrough).append_column(
                    "depth", [np.full(len(rows), model.depth, np.int32)]
                )
                yield from scored.append_column(
                    PROBABILITY, [1 - 1 / (1 + np.exp(2 * margins))]
                ).to_batches()

    schema = df.select(*passthrough).schema.toDDL()
    return df.select(*passthrough, *scaled_columns).mapInArrow(
        score, f"{schema}, depth int, {PROBABILITY} double"
    )


def _iter_binned_blocks(
    batches: Iterator[pa.RecordBatch],
    split_points: Mapping[int, list[list[float]]],
    width: int,
    tested: bool,
) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Yield ``(fold, rows, bins)`` per block and fold, with the held-out rows if ``tested``, else the training rows."""
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(block_batches)
        for fold, bin_edges in split_points.items():
            rows = table.filter(
                (pc.equal if tested else pc.not_equal)(table["fold"], fold)
            )
            values = (
                pc.list_flatten(rows[f"scaled_{fold}"])
                .to_numpy()
                .reshape(len(rows), len(bin_edges))
            )
            bins = [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, values.T, strict=True)
            ]
            yield fold, rows, np.array(bins, np.min_scalar_type(width))


def _boost(
    blocks: RDD, models: Sequence[_Model], width: int, boosting: Boosting
) -> list[dict[_Model, _Tree]]:
    """Run gradient boosting and return each round's new trees, keyed by model."""
    rounds, cached_rdds = [], []
    try:
        for round_num in range(1, boosting.trees + 1):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if round_num % ROUNDS_PER_CHECKPOINT == 0 and round_num < boosting.trees:
                blocks.checkpoint()
            # The first tree fits the signed labels at full weight; they equal half the residuals at margin 0.
            weight = boosting.learning_rate if rounds else 0.5
            rounds.append(
                _grow_trees(blocks, models, width, weight, boosting.min_leaf_rows)
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, rounds[-1]))
        return rounds
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_trees(
    blocks: RDD, models: Sequence[_Model], width: int, weight: float, min_leaf_rows: int
) -> dict[_Model, _Tree]:
    """Grow one tree per model, in one pass per level. The larger sibling's histogram is derived by subtraction."""
    trees = {model: _Tree() for model in models}
    reduce_depth = 1 if blocks.getNumPartitions() <= MAX_COLLECTED_TASKS else 2
    # Maps each node to aggregate in the next pass to its parent's histogram.
    wanted = {(model, _ROOT): None for model in models}
    while wanted:
        histograms = blocks.mapPartitions(
            partial(_sum_histograms, trees, set(wanted), width)
        ).treeReduce(_merge_histograms, reduce_depth)
        for (model, node), parent_histogram in wanted.items():
            if parent_histogram is not None:
                sibling_histogram = parent_histogram - histograms[model, node]
                # Zero out rounding error in empty bins, which could otherwise shift the split point.
                histograms[model, node ^ 1] = sibling_histogram * (
                    sibling_histogram[0] > 0
                )
        wanted = {}
        for (model, node), histogram in histograms.items():
            tree, level = trees[model], node.bit_length()
            count, residual_sum = histogram[:, 0].sum(axis=1)
            tree.values.setdefault(node, residual_sum / count * weight)
            if level <= model.depth and (
                best_split := _find_best_split(histogram, min_leaf_rows)
            ):
                tree.splits[node], left, right = best_split
                tree.values[2 * node] = left[1] / left[0] * weight
                tree.values[2 * node + 1] = right[1] / right[0] * weight
                if level < model.depth:
                    wanted[model, 2 * node + int(right[0] < left[0])] = histogram
    return trees


def _sum_histograms(
    trees: Mapping[_Model, _Tree],
    wanted: set[tuple[_Model, int]],
    width: int,
    blocks: Iterator[_Block],
) -> Iterator[_Histograms]:
    """Aggregate the histograms of the ``wanted`` leaves over one partition's blocks."""

    def build_leaf_histogram(
        block: _Block, model: _Model, row_indices: np.ndarray
    ) -> np.ndarray:
        signs = block.signs.take(row_indices)
        residuals = (
            4 * signs / (1 + np.exp(2 * signs * block.margins[model].take(row_indices)))
        )
        histogram = np.empty((2, len(block.bins), width))
        for feature, column in enumerate(block.bins):
            bins = column.take(row_indices).astype(np.intp)
            histogram[0, feature] = np.bincount(bins, minlength=width)
            histogram[1, feature] = np.bincount(bins, residuals, minlength=width)
        return histogram

    def build_block_histograms(block: _Block) -> _Histograms:
        return {
            (model, leaf): build_leaf_histogram(block, model, row_indices)
            for model in block.margins.keys() & active_models
            for leaf, row_indices in trees[model].rows_by_leaf(block.bins).items()
            if (model, leaf) in wanted
        }

    active_models = {model for model, _ in wanted}
    yield reduce(_merge_histograms, map(build_block_histograms, blocks), {})


def _merge_histograms(first: _Histograms, second: _Histograms) -> _Histograms:
    return first | {
        key: first.get(key, 0) + histogram for key, histogram in second.items()
    }


def _update_margins(trees: Mapping[_Model, _Tree], block: _Block) -> _Block:
    margins = {
        model: previous + trees[model].predict(block.bins)
        for model, previous in block.margins.items()
    }
    return block._replace(margins=margins)


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[tuple[int, int], np.ndarray, np.ndarray] | None:
    """Return the first split with the highest variance reduction and its child totals, or None if none qualifies."""
    left = histogram.cumsum(axis=2)
    totals = left[:, :, -1:]
    right = totals - left
    gains = (
        _variance(totals[:, :1])
        - left[0] / totals[0] * _variance(left)
        - right[0] / totals[0] * _variance(right)
    )
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[feature, last_bin] < MIN_GAIN:
        return None
    return (feature, last_bin), left[:, feature, last_bin], right[:, feature, last_bin]


def _variance(totals: np.ndarray) -> np.ndarray:
    """Compute the variance assuming each squared residual is 4, as in round 1. The squares cancel out in the gain."""
    count = np.maximum(totals[0], 1)
    return (4 * count - totals[1] ** 2 / count) / count
