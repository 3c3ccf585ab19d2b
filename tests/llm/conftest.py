from __future__ import annotations

import pytest

from cohortkeep.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_tokenizer", "word_tokenizer"])
def any_tokenizer(request) -> str:
    return request.getfixturevalue(request.param)
