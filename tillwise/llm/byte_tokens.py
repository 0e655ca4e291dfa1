"""Tokenization with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Byte-level BPE pre-tokenization regex. Grouping the branches without lookahead lets them run without backtracking.
SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


class ByteTokenizer:
    """Tokenizer that produces the same ids as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``.

    Plain byte-level vocabularies use ``tiktoken``, which is about seven times faster. All others fall back to
    ``tokenizers``. The file is read once at construction and its contents are serialized with the tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _byte_ranks(config) if _is_tiktoken_compatible(config) else None
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        if self._ranks:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass  # Fall back to tokenizers: tiktoken's regex engine fails on a run of a million spaces.
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        vocabulary = {"mergeable_ranks": self._ranks, "special_tokens": self._special}
        return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, **vocabulary)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_tiktoken_compatible(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the standard split regex and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported) and merged_ids == list(
        range(256, 256 + len(merged_ids))
    )


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids. The file stores printable bytes as is and the rest as code points from U+0100."""
    printable = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {256 + index: value for index, value in enumerate(non_printable)}
    vocab_size = 256 + len(config["model"]["merges"])
    tokens = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokens
        if rank < vocab_size
    }
