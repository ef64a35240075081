"""Pretrained tokenizer fixtures for the token counting and sequence packing tests."""

import pytest
from tokenizers import Tokenizer

from cupel.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a reference encoder that maps a whole text to token ids using `tokenizers`."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
