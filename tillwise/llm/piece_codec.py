"""SentencePiece encoding and decoding as Spark column expressions, matching the output of the C++ library.

Each task splits a chunk of texts into words, encodes each distinct word once using the BPE merges in
``merges.py``, and gathers the token ids. No shuffle is needed, and only the vocabulary is sent to tasks.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillwise.llm.arrays import (
    binary_array,
    flatten_strings,
    flatten_lists,
    index_ranges,
    list_array,
    lengths_to_offsets,
)
from tillwise.llm.merges import MergeTable, merge_words
from tillwise.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    read_piece_model,
)
from tillwise.llm.tasks import map_batches, map_texts

SPACE_MARK = "▁"
# Larger than the default chunk size, which makes word deduplication more effective.
CHUNK_BYTES = 2 << 20

_SPACE = ord(" ")
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """Encodes and decodes with the SentencePiece BPE model at ``model_path``.

    Null or empty text has no token ids, and text is never truncated. Out-of-vocabulary characters use byte
    fallback. Rows are processed independently, so duplicates are preserved. The returned column expressions do
    not depend on other columns or their names.
    """

    def __init__(self, model_path: str):
        model = read_piece_model(model_path)
        normal = {
            piece_id: piece
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        vocab = {
            piece.text.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in normal.items()
        }
        if any(
            " " in text.lstrip(" ") or not set(text) <= vocab.keys() for text in vocab
        ):
            raise ValueError(
                f"{model_path} is not supported: its pieces span words or hold unlisted characters"
            )
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted({-piece.score for piece in normal.values()})
            )
        }
        self._merges = MergeTable(
            {
                (vocab[text[:split]], vocab[text[split:]]): (
                    ranks[-normal[piece_id].score],
                    piece_id,
                )
                for text, piece_id in vocab.items()
                for split in range(1, len(text))
                if text[:split] in vocab and text[split:] in vocab
            }
        )
        self._prefix = " " if model.dummy_prefix else ""
        self._size = len(model.pieces)
        self._characters = np.array(
            [
                (ord(text), piece_id)
                for text, piece_id in vocab.items()
                if len(text) == 1
            ]
        ).T
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        # One extra sentinel symbol represents all out-of-vocabulary characters.
        self._stands_alone = np.ones(self._size + 1, bool)
        self._stands_alone[
            [vocab[character] for text in vocab if len(text) > 1 for character in text]
        ] = False

        surfaces = [
            _surface_bytes(piece, model.unknown_surface) for piece in model.pieces
        ]
        byte_ids = {
            surfaces[i][0]: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._byte_ids = np.array([byte_ids[value] for value in range(256)], np.int32)
        # The second half of the table holds each piece's surface form at the start of a text.
        prefix = self._prefix.encode()
        initial_surfaces = [
            text.removeprefix(prefix) if i in normal else text
            for i, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens."""
        return map_texts(
            self.encode_batch, "array<int>", text, portion_bytes=CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. A null array gives empty text; a null or out-of-range id raises an error."""

        def decode_pieces(batch: pa.Array) -> pa.Array:
            return self.decode_batch(batch)

        return map_batches(decode_pieces, "string", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's token ``ids`` and the text ``decoded`` from them, using a single Python UDF."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode,
            "ids array<int>, decoded string",
            text,
            portion_bytes=CHUNK_BYTES,
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of non-null texts as lists of token ids."""
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(normalized, ""), "", self._prefix)
        data, text_offsets = flatten_strings(
            pc.binary_join_element_wise(prefixes, normalized, "")
        )
        # No piece has a space after a non-space character, so each run of spaces starts a new word.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return list_array(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        if not ((ids >= 0) & (ids < self._size)).all():
            raise ValueError(f"Ids must lie between 0 and {self._size - 1}")
        surface_idx = ids.astype(np.int32)
        non_control_idx = np.append(
            np.flatnonzero(~self._is_control[surface_idx]), len(surface_idx)
        )
        first_token_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        surface_idx[first_token_idx[first_token_idx < offsets[1:]]] += self._size
        data, byte_offsets = flatten_strings(self._surfaces.take(surface_idx))
        try:
            return binary_array(data, byte_offsets[offsets]).cast(pa.string())
        except pa.ArrowInvalid:
            raw = (
                data[start:end].tobytes()
                for start, end in pairwise(byte_offsets[offsets])
            )
            return pa.array(
                [
                    text.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                    for text in raw
                ]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        data, byte_offsets = flatten_strings(words)
        character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(character_offsets, byte_offsets)
        symbol_by_code_point = np.full(sys.maxunicode + 1, self._size, np.int32)
        symbol_by_code_point[self._characters[0]] = self._characters[1]
        symbols = symbol_by_code_point[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
        ]

        # Splitting at unmergeable characters keeps words short in scripts without spaces.
        is_unmergeable = self._stands_alone[symbols]
        is_boundary = np.append(is_unmergeable, True) | np.insert(
            is_unmergeable, 0, True
        )
        is_boundary[word_offsets] = True
        merged, positions = merge_words(
            symbols, np.flatnonzero(is_boundary), self._merges
        )

        oov_idx = np.flatnonzero(merged == self._size)
        token_counts = np.ones(len(merged), np.int64)
        token_counts[oov_idx] = np.diff(character_offsets)[positions[oov_idx]]
        ids = np.repeat(merged, token_counts)
        id_offsets = lengths_to_offsets(token_counts)
        oov_bytes = data[
            index_ranges(character_offsets[positions[oov_idx]], token_counts[oov_idx])
        ]
        ids[index_ranges(id_offsets[oov_idx], token_counts[oov_idx])] = self._byte_ids[
            oov_bytes
        ]
        return list_array(ids, id_offsets[np.searchsorted(positions, word_offsets)])


def _surface_bytes(piece: Piece, unknown_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: unknown_surface}
        .get(piece.kind, piece.text.replace(SPACE_MARK, " "))
        .encode()
    )
