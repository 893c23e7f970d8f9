from __future__ import annotations

import os

import pytest

from loadbay.llm.sentence_pieces import DEFAULT_MODEL, TOKENIZER_DIR_ENV_VAR
from loadbay.storage import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(frame):
    """Build a documents DataFrame from rows, backed by Parquet like real input."""
    return lambda rows, schema=DOCUMENT_SCHEMA: materialize(
        frame(rows, schema).coalesce(3)
    )


@pytest.fixture(scope="session")
def model_path() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.fail(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {DEFAULT_MODEL}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
