"""Vectorized extraction of hashed word features and structural statistics from full texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    flatten_strings,
    isin_hashes,
    reduce_segments,
    run_offsets,
    offsets_to_segment_ids,
)

HASH_BITS = 31
# Root length varies by word and language, so each word gets a prefix stem for each of these lengths, up to its own.
STEM_BYTES = (4, 5, 6, 7)
# A word or stem is frequent in a text if it is repeated and occurs at least once per this many words.
STRESS_WORDS = 200
STATISTICS = (
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "space_share",
    "line_break_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "distinct_pair_share",
)

_HASH_MASK = (1 << HASH_BITS) - 1
_CHUNK_BYTES = 1 << 18
_BASE = 0x100000001B3
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Byte classes. The first three are word characters.
_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _LINE_BREAK = range(7)
_ASCII_CLASSES = {
    _SMALL: b"abcdefghijklmnopqrstuvwxyz",
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _PUNCTUATION: b".,;:?'\"()-",
    _SPACE: b" \t\r",
    _LINE_BREAK: b"\n",
}
# UTF-8 lead bytes and sequence lengths for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
_MULTIBYTE_PUNCTUATION = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class BagsOfWords:
    """Distinct hashes in ascending order and their counts for each text, in segments delimited by ``offsets``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class Words:
    """A batch of texts tokenized into lowercase alphanumeric words.

    Each word has a length, a 64-bit hash, and a prefix hash in ``stems`` for each length in ``stem_bytes``.
    """

    def __init__(self, texts: pa.Array, stem_bytes: Sequence[int] = ()):
        data, text_offsets = flatten_strings(
            pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
        )
        starts, ends = (
            np.flatnonzero(np.diff(_classify_bytes(data) <= _DIGIT, prepend=False))
            .reshape(-1, 2)
            .T
        )
        self.lengths = ends - starts
        self.offsets = np.searchsorted(starts, text_offsets)
        self._text_bits = offsets_to_segment_ids(self.offsets) << HASH_BITS
        hashes = np.empty((1 + len(stem_bytes), len(starts)), np.uint64)
        # Hashing needs many times the input size in memory, so hash words in chunks, even within a single text.
        for first, last in pairwise(run_offsets(starts // _CHUNK_BYTES)):
            word_slice = slice(first, last)
            chunk = data[starts[first] : ends[last - 1]]
            hashes[:, word_slice] = _hash_words_and_stems(
                chunk,
                starts[word_slice] - starts[first],
                self.lengths[word_slice],
                stem_bytes,
            )
        self.hashes, *self.stems = hashes

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build a key for each word: its hash truncated to ``HASH_BITS``, with the text index in the upper bits."""
        return self._text_bits | (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)

    def bags(self, keys: np.ndarray) -> BagsOfWords:
        """Count occurrences per text for any subset of word keys. Sorts ``keys`` in place."""
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << HASH_BITS)
        return BagsOfWords((keys & _HASH_MASK).astype(np.int32), np.diff(runs), offsets)


def lexical_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened binary features of the texts, and their offsets.

    The features are the hash of each word and stem, plus its bitwise complement if the term is frequent in the text.
    Pass ``wanted`` to skip counting words and stems that cannot produce any of those features.
    """
    words = Words(texts, STEM_BYTES)
    stems = (
        words.keys(hashes)[words.lengths >= size]
        for size, hashes in zip(STEM_BYTES, words.stems)
    )
    keys = chain([words.keys(words.hashes)], stems)
    if wanted is not None:
        keys = (
            key_array[isin_hashes(key_array & _HASH_MASK, np.maximum(wanted, ~wanted))]
            for key_array in keys
        )
    bags = words.bags(np.concatenate(list(keys)))
    text_word_counts = np.repeat(np.diff(words.offsets), np.diff(bags.offsets))
    frequent_indices = np.flatnonzero(
        (bags.counts > 1) & (bags.counts * STRESS_WORDS >= text_word_counts)
    )
    features = np.insert(bags.hashes, frequent_indices, ~bags.hashes[frequent_indices])
    return features, bags.offsets + np.searchsorted(frequent_indices, bags.offsets)


def words_and_statistics(texts: pa.Array) -> tuple[BagsOfWords, np.ndarray]:
    """Return a bag of words and a row of ``STATISTICS`` for each text. Empty texts have all-zero statistics."""
    words = Words(texts)
    hashes = words.hashes
    word_count = np.diff(words.offsets)
    next_hashes = np.roll(hashes, -1)
    next_hashes[words.offsets[1:][word_count > 0] - 1] = 0
    bags = words.bags(words.keys(hashes))
    bigrams = words.bags(words.keys(_mix_hashes(hashes) + next_hashes))

    data, offsets = flatten_strings(texts)
    classes = _classify_bytes(data)
    counted_classes = range(_CAPITAL, _LINE_BREAK + 1)
    class_counts = np.column_stack(
        [
            np.diff(np.searchsorted(np.flatnonzero(classes == byte_class), offsets))
            for byte_class in counted_classes
        ]
    )
    # The square root helps distinguish a small ratio, such as one bad line in an otherwise clean text, from zero.
    byte_ratios = np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None])
    inv_word_count = 1 / np.maximum(word_count, 1)
    word_stats = [
        np.log1p(word_count),
        np.log1p(
            reduce_segments(np.add, words.lengths, words.offsets) * inv_word_count
        ),
        reduce_segments(np.add, (words.lengths <= 3).astype(np.int64), words.offsets)
        * inv_word_count,
        np.diff(bags.offsets) * inv_word_count,
        reduce_segments(np.maximum, bags.counts - 1, bags.offsets) * inv_word_count,
        np.diff(bigrams.offsets) * inv_word_count,
    ]
    return bags, np.column_stack([byte_ratios, *word_stats])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    class_lookup = np.repeat(np.array([_SYMBOL, _SMALL], np.uint8), 128)
    for byte_class, byte_values in _ASCII_CLASSES.items():
        class_lookup[list(byte_values)] = byte_class
    classes = class_lookup[data]
    for lead_byte, length in _MULTIBYTE_PUNCTUATION.items():
        classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _PUNCTUATION
        )
    return classes


def _hash_words_and_stems(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, stem_bytes: Sequence[int]
) -> list[np.ndarray]:
    """Compute polynomial rolling hashes of words and their stems as scaled differences of prefix sums."""
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    scales = powers[len(data) - starts] * np.uint64(pow(_BASE, -len(data), 1 << 64))
    start_sums = prefix_sums[starts]

    def hash_prefixes(sizes: np.ndarray, salt: int) -> np.ndarray:
        return _mix_hashes(
            (prefix_sums[starts + sizes] - start_sums) * scales + np.uint64(salt)
        )

    return [
        hash_prefixes(lengths, 0),
        *(hash_prefixes(np.minimum(lengths, size), size) for size in stem_bytes),
    ]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIXER
    return (values ^ values >> np.uint64(29)) * _MIXER
