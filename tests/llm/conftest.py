"""Settings shared by the tests of this folder."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
