"""Bin packing for integer-sized items, planned from a histogram of their sizes.

The first step is the reduction procedure from Martello and Toth, "Lower Bounds and Reduction Procedures for the
Bin Packing Problem" (1990). Item set A *dominates* set B if B can be partitioned into groups that are each no
larger than a distinct item of A. A bin that dominates every other feasible bin containing a given one of its items
belongs to some optimal packing, so it can be fixed. The remaining items are packed with best-fit decreasing.

Identical bins are processed as a group, so time and memory scale with the capacity rather than the item count.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, repeat


@dataclass(frozen=True)
class Bins:
    """A group of ``count`` identical bins. ``content`` holds (size, items per bin) pairs in placement order."""

    count: int
    content: tuple[tuple[int, int], ...]
    room: int

    def adding(self, num_bins: int, size: int, items_per_bin: int) -> "Bins":
        """Return ``num_bins`` of these bins, each with ``items_per_bin`` more items of the given size."""
        return Bins(
            num_bins,
            (*self.content, (size, items_per_bin)) if items_per_bin else self.content,
            self.room - size * items_per_bin,
        )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Pack all items into bins, given item counts by size. Sizes must be between 1 and ``capacity``."""
    if not all(1 <= size <= capacity for size in histogram):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Bins], dict[int, int]]:
    """Return the bins of up to three items that can be fixed without losing optimality, and the remaining histogram."""
    unpacked = _UnpackedItems(histogram)
    fixed_bins = []
    while True:
        previous_count = len(fixed_bins)
        for size in unpacked.sizes[::-1]:
            while unpacked.counts[size] and (
                dominant_bin := _find_dominant_bin(size, unpacked, capacity)
            ):
                # Removing items only eliminates alternatives, so the bin stays dominant as long as it can be filled.
                content = Counter(dominant_bin)
                fixed_bins.append(
                    Bins(
                        unpacked.take_all(content),
                        tuple(content.items()),
                        capacity - sum(dominant_bin),
                    )
                )
        if len(fixed_bins) == previous_count:
            return fixed_bins, dict(+unpacked.counts)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    sorted_bins = [Bins(sum(histogram.values()), (), capacity)]
    for size, num_unpacked in sorted(histogram.items(), reverse=True):
        while num_unpacked:
            # The selected bin remains the best fit until it cannot hold another item of this size.
            bins = sorted_bins.pop(
                bisect_left(sorted_bins, size, key=_remaining_capacity)
            )
            items_per_bin = min(num_unpacked, bins.room // size)
            num_bins = min(bins.count, num_unpacked // items_per_bin)
            insort(
                sorted_bins,
                bins.adding(num_bins, size, items_per_bin),
                key=_remaining_capacity,
            )
            if num_bins < bins.count:
                insort(
                    sorted_bins,
                    bins.adding(bins.count - num_bins, size, 0),
                    key=_remaining_capacity,
                )
            num_unpacked -= num_bins * items_per_bin
    return [bins for bins in sorted_bins if bins.content]


class _UnpackedItems:
    """Multiset of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def largest(self, max_size: int, excluded: list[int]) -> int | None:
        candidates = (
            self.sizes[index]
            for index in reversed(range(bisect_right(self.sizes, max_size)))
        )
        return next(self._items(candidates, excluded), None)

    def can_fit(
        self, num_items: int, free_space: int, excluded: list[int], larger_than: int = 0
    ) -> bool:
        candidates = (
            self.sizes[index]
            for index in range(bisect_right(self.sizes, larger_than), len(self.sizes))
        )
        smallest = list(islice(self._items(candidates, excluded), num_items))
        return len(smallest) == num_items and sum(smallest) <= free_space

    def fullest_pair(self, free_space: int, excluded: list[int]) -> int:
        smaller_sizes = [
            size
            for size in self.sizes
            if 2 * size <= free_space and self.counts[size] > excluded.count(size)
        ]
        pairs = (
            (size, self.largest(free_space - size, [*excluded, size]))
            for size in smaller_sizes
        )
        return max(
            (size + other_size for size, other_size in pairs if other_size), default=0
        )

    def take_all(self, content: Counter) -> int:
        num_bins = min(
            self.counts[size] // items_per_bin
            for size, items_per_bin in content.items()
        )
        self.counts.subtract(
            {size: items_per_bin * num_bins for size, items_per_bin in content.items()}
        )
        self.sizes = [size for size in self.sizes if self.counts[size]]
        return num_bins

    def _items(self, sizes: Iterator[int], excluded: list[int]) -> Iterator[int]:
        return (
            item
            for size in sizes
            for item in repeat(size, self.counts[size] - excluded.count(size))
        )


def _find_dominant_bin(
    size: int, unpacked: _UnpackedItems, capacity: int
) -> list[int] | None:
    """Return the item sizes of a bin that provably dominates all others containing an item of ``size``, or None."""
    free_space = capacity - size
    first = unpacked.largest(free_space, [size])
    if first is None:
        return [size]
    if first == free_space:
        return [size, first]
    if unpacked.can_fit(3, free_space, [size]):
        return None
    if first >= unpacked.fullest_pair(free_space, [size]):
        return [size, first]
    second = unpacked.largest(free_space - first, [size, first])
    if second and not unpacked.can_fit(2, free_space, [size], larger_than=second):
        return [size, first, second]
    return None


def _remaining_capacity(bins: Bins) -> int:
    return bins.room
