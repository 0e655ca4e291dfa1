"""Vectorized BPE merging for batches of words, applied in rounds over flat arrays."""

import heapq
from collections.abc import Mapping

import numpy as np

from tillwise.llm.arrays import index_ranges, lengths_to_offsets

NO_MERGE = np.iinfo(np.int32).max
# Each round applies one merge per word, so the total cost is quadratic in word length. Longer words use
# a heap, which applies the same merges in the same order.
MAX_VECTORIZED_WORD_LENGTH = 512

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FREE = _GONE = -1


class MergeTable:
    """Open-addressing hash table that maps each mergeable symbol pair to its rank and merged symbol."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._bits = (4 * len(merges) + 1).bit_length()
        pairs = np.array([left << 32 | right for left, right in merges], np.int64)
        order = np.argsort(self._home(pairs))
        # Linear probing: inserted in hash order, each pair takes its home slot or the slot after the previous pair.
        indices = np.arange(len(pairs))
        slots = np.maximum.accumulate(self._home(pairs[order]) - indices) + indices
        self._entries = np.full((1 << self._bits) + len(pairs), _FREE, np.int32)
        self._entries[slots] = order
        self._pairs = np.append(pairs, _FREE)
        self._ranks, self._results = np.array(
            [*merges.values(), (NO_MERGE, _GONE)], np.int32
        ).T.copy()

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the rank and merged symbol of each pair. The rank is ``NO_MERGE`` for pairs that do not merge."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._home(pairs)
        entries = self._entries[slots]
        collisions = np.flatnonzero(
            (entries != _FREE) & (self._pairs[entries] != pairs)
        )
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self._entries[slots[collisions]]
            collisions = collisions[
                (probed != _FREE) & (self._pairs[probed] != pairs[collisions])
            ]
        return self._ranks[entries], self._results[entries]

    def as_dict(self) -> dict[int, tuple[int, int]]:
        """Return a dict of ``(rank, merged symbol)`` keyed by ``left << 32 | right``."""
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._results.tolist()))
        )

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the lowest-rank pair in each word, taking the leftmost on ties, until no mergeable pairs remain.

    Words are the non-empty segments of ``symbols`` delimited by ``offsets``. Returns the remaining symbols and
    their start positions in ``symbols``.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
    merged = np.full(len(symbols), _GONE, np.int32)
    _merge_in_rounds(
        symbols,
        index_ranges(starts[~is_long], lengths[~is_long]),
        lengths[~is_long],
        table,
        merged,
    )
    if is_long.any():
        merges = table.as_dict()
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            merged[start:end] = _merge_long_word(symbols[start:end].tolist(), merges)
    positions = np.flatnonzero(merged != _GONE)
    return merged[positions], positions


def _merge_in_rounds(
    source: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    table: MergeTable,
    merged: np.ndarray,
) -> None:
    """Merge the words at ``positions`` in ``source``, writing finished words to the same positions in ``merged``."""
    symbols = source[positions]
    # ranks[i] is the rank of the pair starting at symbol i. No pair starts at the last symbol of a word.
    ranks, results = table.find(symbols, np.roll(symbols, -1))
    ranks[np.cumsum(lengths) - 1] = NO_MERGE
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        # Pack the index into the low bits so one segmented minimum finds the lowest rank and its leftmost position.
        best = np.minimum.reduceat(
            ranks.astype(np.int64) << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        has_merge = best >> 32 != NO_MERGE
        merge_idx = best[has_merge] & 0xFFFFFFFF

        symbols[merge_idx], ranks[merge_idx] = results[merge_idx], NO_MERGE
        prev_idx = merge_idx[merge_idx > offsets[:-1][has_merge]] - 1
        inner_idx = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
        ranks[prev_idx], results[prev_idx] = table.find(
            symbols[prev_idx], symbols[prev_idx + 1]
        )
        ranks[inner_idx], results[inner_idx] = table.find(
            symbols[inner_idx], symbols[inner_idx + 2]
        )

        is_active = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~is_active)
        merged[positions[finished]] = symbols[finished]
        is_active[merge_idx + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        ranks = ranks[active]
        results = results[active]
        positions = positions[active]
        lengths = lengths[has_merge] - 1


def _merge_long_word(
    symbols: list[int], merges: dict[int, tuple[int, int]]
) -> list[int]:
    """Merge one word in place; symbols that were merged into their left neighbour become ``_GONE``."""
    end = len(symbols)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))
    heap = []

    def get_merge(left: int) -> tuple[int, int] | None:
        if left < 0 or symbols[left] == _GONE or next_idx[left] == end:
            return None
        return merges.get(symbols[left] << 32 | symbols[next_idx[left]])

    def push_candidate(left: int) -> None:
        if merge := get_merge(left):
            heapq.heappush(heap, merge[0] << 32 | left)

    for position in range(end):
        push_candidate(position)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        if (merge := get_merge(left)) and merge[0] == rank:
            right = next_idx[left]
            symbols[left], symbols[right] = merge[1], _GONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols
