import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillworks.llm.words import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
