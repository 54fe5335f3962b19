import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillbook.llm.bpe import DEFAULT_TOKENIZER, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """The default tokenizer loaded with the `tokenizers` library, used as the reference implementation."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
