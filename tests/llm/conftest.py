"""Shared tokenizer fixture and an independent reference implementation to compare it with."""

import pytest
import tiktoken

from gustline.llm.bpe import Tokenizer, read_ranks
from gustline.llm.splitting import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(read_ranks())


@pytest.fixture(scope="session")
def encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "multilingual",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(),
        special_tokens={},
    )
