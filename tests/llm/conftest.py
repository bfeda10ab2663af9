"""The vocabulary files come from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
