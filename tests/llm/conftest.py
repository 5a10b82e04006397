import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(given_tables) -> str:
    return str(given_tables / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
