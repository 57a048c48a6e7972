"""Fixtures for the corpus tests."""

import pytest

from wardflow.llm.encoding import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()
