import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return Path(os.environ["TOKENIZER_DIR"])
