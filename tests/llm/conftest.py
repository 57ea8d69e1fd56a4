"""The tokenizer model that the tests read."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
