"""Fixtures for the tests of the corpus operators."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from llm_docs import words


@pytest.fixture
def odd_texts() -> list:
    return [None, "", " ", "\n\n", "one", "The cat  is on\tthe mat.\n", "<|endoftext|> x", "é日本😀\x85 a", "a" * 30_000,
            "The cat  is on\tthe mat.\n", words(1, 5000)]
