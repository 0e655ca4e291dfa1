"""Small corpus fixtures for testing the corpus operators."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the public tokenizer vocabularies."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with nulls, duplicates, empty and very long texts, and column names the operators also use."""
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), odd_corpus())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus whose tables are all empty."""
    tables = {name: table[:0] for name, table in odd_corpus().items()}
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), tables)
