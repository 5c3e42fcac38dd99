"""Fixtures that load the same vocabulary with footfall and the reference tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from footfall.llm.plans import VOCABULARY_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
