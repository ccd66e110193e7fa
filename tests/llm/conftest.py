"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from blotter.llm.queries import TOKENIZER
from blotter.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes a whole text with the `tokenizers` library to get reference token ids."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
