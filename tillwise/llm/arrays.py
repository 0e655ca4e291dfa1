"""Flat NumPy views of ragged data, for the work that tasks do on whole batches."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs over which all ``keys`` stay the same."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of the last axis; an empty segment gives zero."""
    filled = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    reduced[..., filled] = operation.reduceat(values, offsets[filled], axis=-1)
    return reduced


def isin_hashes(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``np.isin`` for many hashes and few known ones: a table of their low bits rules out nearly all at once."""
    mask = (1 << 18) - 1
    table = np.zeros(1 << 18, bool)
    table[known & mask] = True
    found = table[hashes & mask]
    found[found] = np.isin(hashes[found], known)
    return found


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to ``roots``, which names for each index the smallest index connected to it."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots[:] = jumped


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and their offsets."""
    wide = strings.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists, end to end, and their offsets. A null list is empty."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        whole.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
