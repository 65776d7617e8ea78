import pytest

from spokewise.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()
