from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from kennelworks.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def token_ids(tokenizer_path: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
