import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the directory containing the public tokenizer vocabularies."""
    return Path(os.environ["TOKENIZER_DIR"])
