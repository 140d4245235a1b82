from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from shockframe.llm.queries import load_word_vocabulary
from shockframe.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a function that encodes an entire text to token IDs in a single tokenizer call."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
