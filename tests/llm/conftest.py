import os

import pytest
from tokenizers import Tokenizer

from rowgate.llm.tokens import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_path):
    return load_tokenizer(spark, tokenizer_path)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that computes reference token IDs with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
