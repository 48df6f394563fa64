import os
from pathlib import Path

import pytest

from tarn.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def definition() -> str:
    """Return the contents of the default tokenizer's definition file."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")
