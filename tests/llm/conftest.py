import os

import pytest
from tokenizers import Tokenizer

from rostrum.llm.jobs import TOKENIZER_FILE, load_production_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="session")
def library(vocabulary):
    """Load the reference tokenizer whose output the encoder must match."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
